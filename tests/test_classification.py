"""ABC/XYZ classification against DuckDB statements over the same tables."""

import pytest
from support import assert_same_rows, sf_dir

from tillroll.operators import classification_sql as sql
from tillroll.plans import from_tables as ft

CASES = [
    ("item_totals", sql.ITEM_TOTALS, True),
    ("revenue_shares", sql.REVENUE_SHARES, False),
    ("demand_variability", sql.DEMAND_VARIABILITY, False),
    ("demand_variability_year_month", sql.DEMAND_VARIABILITY_YEAR_MONTH, False),
    ("abc_xyz_classify", sql.ABC_XYZ_CLASSIFY, False),
    ("abc_xyz_matrix", sql.ABC_XYZ_MATRIX, True),
    ("abc_xyz_matrix_monthly", sql.ABC_XYZ_MATRIX_MONTHLY, True),
    ("abc_xyz_examples", sql.ABC_XYZ_EXAMPLES, True),
    ("segment_top_ax", sql.SEGMENT_TOP_AX, True),
    ("segment_top_bx", sql.SEGMENT_TOP_BX, True),
    ("segment_top_cz", sql.SEGMENT_TOP_CZ, True),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf, name, statement, ordered):
    root = sf_dir(sf)
    assert_same_rows(getattr(ft, name)(spark, root), statement, root, ordered=ordered)


def test_matrix_total_equals_all_revenue(spark):
    root = sf_dir("0.01")
    matrix = ft.abc_xyz_matrix(spark, root).collect()
    totals = ft.item_totals(spark, root).collect()
    assert sum(r.total_sales for r in matrix) == pytest.approx(sum(r.sales for r in totals if r.sales))
    assert sum(r.number_of_items for r in matrix) == len(totals)


def test_many_buckets_give_the_same_classes(spark):
    # Forty-odd buckets over 2,000 items exercise the path used for large catalogs.
    from tillroll.operators import classification as cls
    from tillroll.operators import facts

    root = sf_dir("0.01")
    rows = facts.raw_measures(ft.tables.shop_sales(spark, root))
    one = cls.classified_items(rows).select(*cls.class_columns()).collect()
    many = cls.classified_items(rows, rows_per_bucket=50).select(*cls.class_columns()).collect()
    assert sorted(one, key=lambda r: (r.item_id is None, r.item_id)) == sorted(
        many, key=lambda r: (r.item_id is None, r.item_id)
    )


def test_exact_quartiles_with_many_buckets(spark):
    from tillroll.operators import pricing, ranking
    from tillroll.operators import facts

    rows = facts.raw_measures(ft.tables.shop_sales(spark, sf_dir("0.01")))
    means = pricing.item_avg_price(rows)
    n1, one = ranking.exact_quantiles(means, "avg_item_price", [0.25, 0.5, 0.95])
    n2, many = ranking.exact_quantiles(means, "avg_item_price", [0.25, 0.5, 0.95], rows_per_bucket=30)
    assert n1 == n2 and one == many

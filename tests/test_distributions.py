"""Price distributions: exact ones against DuckDB, approximate ones against their error bounds."""

import duckdb
import numpy as np
import pytest
from support import assert_same_rows, sf_dir

from tillroll.operators import distributions, ranking
from tillroll.operators import distributions_sql as sql
from tillroll.plans import from_tables as ft

CASES = [
    ("trim_price_outliers", sql.TRIM_PRICE_OUTLIERS, False, 1e-9),
    ("item_price_histogram", sql.ITEM_PRICE_HISTOGRAM, True, 1e-9),
    ("category_price_histogram", sql.CATEGORY_PRICE_HISTOGRAM, True, 1e-9),
    ("item_price_summary", sql.ITEM_PRICE_SUMMARY, True, 1e-9),
    ("category_price_summary", sql.CATEGORY_PRICE_SUMMARY, True, 1e-9),
    ("category_price_density", sql.CATEGORY_PRICE_DENSITY, True, 1e-7),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,statement,ordered,rel", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf, name, statement, ordered, rel):
    root = sf_dir(sf)
    assert_same_rows(getattr(ft, name)(spark, root), statement, root, ordered=ordered, rel=rel)


def test_approx_trim_within_one_percent(spark):
    root = sf_dir("0.01")
    exact = sorted(r.avg_item_price for r in ft.item_avg_price(spark, root).collect() if r.avg_item_price is not None)
    kept = ft.trim_price_outliers_approx(spark, root).collect()
    n = len(exact)
    lo, hi = np.quantile(exact, 0.94), np.quantile(exact, 0.96)
    assert all(r.avg_item_price <= hi for r in kept)
    assert sum(1 for v in exact if v <= lo) <= len(kept)


def test_approx_summary_ranks_within_bound(spark):
    root = sf_dir("0.01")
    values = sorted(r.avg_item_price for r in ft.item_avg_price(spark, root).collect() if r.avg_item_price is not None)
    (row,) = ft.item_price_summary_approx(spark, root).collect()
    n = len(values)
    assert row["count"] == n and row.min == values[0] and row.max == values[-1]
    assert row.mean == pytest.approx(np.mean(values), rel=1e-9)
    assert row.std == pytest.approx(np.std(values, ddof=1), rel=1e-9)
    for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_bucketed_quantiles_equal_numpy(spark, rows_per_bucket):
    # Small values made up for the test, with ties and a hot value.
    values = [5.0] * 40 + [float(i % 17) for i in range(300)] + [-3.5, 1e6, 0.0, 2.25]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 1.0]
    n, got = ranking.exact_quantiles(df, "v", qs, rows_per_bucket=rows_per_bucket)
    assert n == len(values)
    for q in qs:
        assert got[q] == pytest.approx(float(np.quantile(values, q)), rel=1e-12)


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1000])
def test_bucketed_running_total_equals_range_window(spark, rows_per_bucket):
    # Made-up revenues with ties, a negative and a NULL value.
    rows = [(1, 700), (2, 160), (3, 90), (4, 30), (5, 30), (6, 0), (7, -10), (8, None), (9, 160)]
    df = spark.createDataFrame(rows, "item_id int, revenue int").selectExpr(
        "item_id", "cast(revenue as decimal(20,2)) as revenue"
    )
    got = {r.item_id: r.run for r in ranking.running_total_from_top(df, "revenue", "run", rows_per_bucket).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t (item_id INT, revenue DECIMAL(20,2))")
    con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    expected = dict(
        con.execute(
            "SELECT item_id, CASE WHEN revenue IS NOT NULL THEN sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST "
            "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END FROM t"
        ).fetchall()
    )
    assert got == expected


def test_histogram_maximum_on_an_edge(spark):
    # Made-up values whose maximum falls exactly on a bin edge.
    df = spark.createDataFrame([(0.0,), (200.0,), (400.0,), (150.0,)], "p double")
    rows = distributions.histogram(df, "p", 200).collect()
    assert [(r.bin, r["count"]) for r in rows] == [(0, 2), (1, 2)]


def test_density_skips_single_value_groups(spark):
    # Made-up groups: one with a single value, one with no spread, one proper.
    df = spark.createDataFrame([(1, 5.0), (2, 3.0), (2, 3.0), (3, 1.0), (3, 2.0), (3, 4.0)], "g int, v double")
    rows = distributions.gaussian_density(df, "v", "g", grid=50).collect()
    assert {r.g for r in rows} == {3} and len(rows) == 50
    xs = [r.x for r in rows]
    area = np.trapezoid([r.density for r in rows], xs)
    assert area == pytest.approx(1.0, abs=0.01)


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.one_of(st.integers(-50, 200), st.none()), min_size=1, max_size=60),
    st.integers(1, 20),
)
def test_running_total_equals_brute_force(spark, revenues, rows_per_bucket):
    # Generated revenues with many ties, negatives and NULLs.
    rows = [(i, v) for i, v in enumerate(revenues)]
    df = spark.createDataFrame(rows, "item_id int, revenue int").selectExpr(
        "item_id", "cast(revenue as decimal(20,2)) as revenue"
    )
    got = {r.item_id: r.run for r in ranking.running_total_from_top(df, "revenue", "run", rows_per_bucket).collect()}
    for i, v in rows:
        expected = None if v is None else sum(w for w in revenues if w is not None and w >= v)
        assert (got[i] is None and expected is None) or got[i] == expected


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=80),
    st.integers(1, 30),
)
def test_exact_quantiles_equal_brute_force(spark, values, rows_per_bucket):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    qs = [0.0, 0.25, 0.5, 0.95, 1.0]
    n, got = ranking.exact_quantiles(df, "v", qs, rows_per_bucket=rows_per_bucket)
    assert n == len(values)
    ordered = sorted(values)
    for q in qs:
        p = q * (n - 1)
        lo = int(p)
        hi = min(lo + 1, n - 1)
        expected = ordered[lo] if p == lo else ordered[lo] + (p - lo) * (ordered[hi] - ordered[lo])
        assert got[q] == pytest.approx(expected, rel=1e-12, abs=1e-9)

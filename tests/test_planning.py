"""Class migration, split products, forecasts, shop scorecards, restated reports and the compact fact table."""

import datetime as dt
import glob
import os
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from support import assert_same_rows, duckdb_rows, sf_dir

from tillroll.functions import measures
from tillroll.operators import classification, classification_sql, distributions, facts, facts_sql, forecast, pricing
from tillroll.operators import growth, growth_sql, products, ranking, shops_sql, timeseries_sql
from tillroll.plans import from_tables as ft
from tillroll.plans import reports
from tillroll.sources import drops_sql, schemas, text

CASES = [
    ("class_migration", classification_sql.CLASS_MIGRATION),
    ("shop_scorecard", shops_sql.SHOP_SCORECARD),
    ("restate_daily_reports", drops_sql.RESTATE_DAILY_REPORTS),
    ("compact_sales_table", drops_sql.COMPACT_SALES_TABLE),
    ("build_sales_ledger", drops_sql.BUILD_SALES_LEDGER),
    ("assortment_gaps", shops_sql.ASSORTMENT_GAPS),
    ("launch_cohorts", growth_sql.LAUNCH_COHORTS),
    ("revenue_bridge", growth_sql.REVENUE_BRIDGE),
    ("category_seasonal_profile_labelled", timeseries_sql.CATEGORY_SEASONAL_PROFILE_LABELLED),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf, name, statement):
    assert_same_rows(getattr(ft, name)(spark, sf_dir(sf)), statement, sf_dir(sf))


def measure_rows(spark, *rows):
    """Measure rows of (date, item, price, units)."""
    schema = "record_date date, item_id long, item_price decimal(12,2), item_count_day int"
    dated = spark.createDataFrame([(d, i, None if p is None else round(p, 2), u) for d, i, p, u in rows], schema)
    return measures.fact_measures(dated.selectExpr("*", "year(record_date) AS year", "month(record_date) AS month"))


def test_items_move_between_classes_from_year_to_year(spark):
    day = dt.date
    rows = measure_rows(
        spark,
        # 2021: item 1 has 70 %, item 2 25 %, a NULL item 5 % of the revenue, each in one month only.
        (day(2021, 1, 5), 1, Decimal(70), 1),
        (day(2021, 2, 5), 2, Decimal(25), 1),
        (day(2021, 2, 5), None, Decimal(5), 1),
        # 2022: item 2 is alone, with steady and then with doubled demand.
        (day(2022, 1, 5), 2, Decimal(10), 1),
        (day(2022, 2, 5), 2, Decimal(10), 3),
        # 2024 follows no year with sales; undated rows count nowhere.
        (day(2024, 1, 5), 1, Decimal(10), 1),
        (None, 3, Decimal(1000), 1),
    )
    got = {tuple(r) for r in classification.class_migration(rows).collect()}
    assert got == {
        (2021, "AX", "none", 1, 70.0, None),
        (2021, "CX", "CZ", 1, 25.0, 40.0),
        (2021, "CX", "none", 1, 5.0, None),
    }


def test_years_are_ranked_alike_over_many_buckets(spark):
    rows = facts.raw_measures(ft.tables.shop_sales(spark, sf_dir("0.001")))
    one = classification.class_migration(rows).collect()
    assert len(one) > 5 and classification.class_migration(rows, rows_per_bucket=40).collect() == one


def test_one_product_under_several_names(spark):
    cafe = "Café"
    names = [(5, cafe), (3, unicodedata.normalize("NFD", " CAFÉ  ")), (9, "cafe"), (4, "Tea, green"), (8, "tea,\tGreen")]
    names += [(1, None), (2, " "), (6, " "), (7, "Tea green"), (5, cafe), (10, "never sold"), (11, "Never sold")]
    items = spark.createDataFrame([(n, i, 1) for i, n in names], schemas.ITEMS_RAW)
    d = dt.date(2022, 3, 1)
    rows = measure_rows(spark, (d, 3, Decimal(40), 1), (d, 5, Decimal(30), 1), (d, 8, Decimal(20), 1), (d, 7, Decimal(10), 1))
    got = {r.product_id: tuple(r)[1:] for r in products.consolidate(rows, items).collect()}
    assert got == {
        3: ([3, 5], unicodedata.normalize("NFD", " CAFÉ  "), 70.0, 2, "A", "X"),
        4: ([4, 8], "Tea, green", 20.0, 1, "B", "X"),
        10: ([10, 11], "never sold", None, None, None, None),
    }


@pytest.mark.parametrize("sf", ["0.001", "0.01", "odd"])
def test_forecasts_beat_the_mean(spark, sf):
    root = sf_dir(sf)
    sums = facts_sql.FACTS_CTE + """SELECT item_id, year * 12 + month AS m, sum(item_count_day) AS u
        FROM facts_full WHERE record_date IS NOT NULL GROUP BY ALL"""
    units = defaultdict(dict)
    for item, month, u in duckdb_rows(sums, root)[1]:
        units[item][month] = u or 0
    months = {m for own in units.values() for m in own}
    last, span = max(months), max(months) - min(months)
    earlier = {i: own for i, own in units.items() if min(own) < last}
    got = {r.item_id: r for r in ft.forecast_item_demand(spark, root).collect()}
    assert got.keys() == earlier.keys()
    assert all(r.actual_units == earlier[i].get(last, 0) and r.backtest_units >= 0 and r.next_units >= 0 for i, r in got.items())
    error = sum(abs(r.backtest_units - r.actual_units) for r in got.values())
    mean_error = sum(abs(sum(u for m, u in own.items() if m < last) / span - own.get(last, 0)) for own in earlier.values())
    assert error <= 0.9 * mean_error


def test_the_backtest_knows_nothing_of_the_last_month(spark):
    history = [(dt.date(2022, m, 9), i, Decimal(1), i * m % 7) for m in range(1, 9) for i in range(1, 9)]
    results = []
    for last in (1, 500):
        rows = measure_rows(spark, *history, (dt.date(2022, 9, 1), 1, Decimal(1), last), (dt.date(2022, 9, 1), 99, Decimal(1), 1))
        results.append({r.item_id: r for r in forecast.item_demand(rows).collect()})
    assert {i: r.backtest_units for i, r in results[0].items()} == {i: r.backtest_units for i, r in results[1].items()}
    assert results[0][1].next_units != results[1][1].next_units and 99 not in results[0]
    assert forecast.item_demand(measure_rows(spark).limit(0)).count() == 0


def test_shares_of_a_month_sum_to_one(spark):
    months = defaultdict(float)
    for r in ft.shop_scorecard(spark, sf_dir("0.01")).collect():
        months[r.year, r.month] += r.share_of_month or 0
        assert (r.growth is None) == (r.sales_year_ago is None or r.sales is None)
    assert all(abs(total - 1) < 1e-9 for total in months.values())


def test_only_reports_of_touched_days_are_rewritten(spark, scratch_dir):
    known = spark.createDataFrame([("Cable", 1, 7, "Hardware"), ("Mug", 2, 8, "Gifts")], schemas.ITEMS)
    first, second, third = (dt.date(2023, 10, d) for d in (1, 2, 3))
    history = measure_rows(spark, (first, 1, Decimal(10), 1), (first, 2, Decimal(3), 1), (second, 1, Decimal(10), 2))
    all_days = measure_rows(spark, (first, 1, Decimal(1), 1), (second, 2, Decimal(1), 1))
    reports.restate_daily_reports(history, all_days, known, scratch_dir)

    def files():
        return {f: open(f).read() for f in glob.glob(f"{scratch_dir}/*/part-*")}

    before = files()
    # Sales after the history's last day and of unknown items touch no report.
    late = measure_rows(spark, (first, 1, Decimal(5), 2), (third, 1, Decimal(5), 1), (second, 99, Decimal(5), 1))
    changes = reports.restate_daily_reports(history, late, known, scratch_dir)
    assert {tuple(r) for r in changes.collect()} == {
        (first, 7, "Hardware", 10.0, 20.0, 1, 3),
        (first, 8, "Gifts", 3.0, 3.0, 1, 1),
    }
    after = files()
    assert {os.path.dirname(f)[-10:] for f in after} == {"2023-10-01", "2023-10-02"} and len(after) == 2
    kept = [f for f in before if f.endswith(".csv") and "2023-10-02" in f]
    assert [after[f] for f in kept] == [before[f] for f in kept]
    reports.restate_daily_reports(history, late, known, scratch_dir)
    assert sorted(files().values()) == sorted(after.values())


def test_a_failed_rerun_leaves_the_earlier_report(spark, scratch_dir):
    path = f"{scratch_dir}/report"
    report = spark.range(5).selectExpr("id", "string(id) AS name")
    text.write_report_csv(report, path)
    with pytest.raises(Exception, match="broken"):
        text.write_report_csv(report.selectExpr("id", "if(id = 4, raise_error('broken'), name) AS name"), path)
    assert sorted(text.read_report_csv(spark, path, report.schema).collect()) == report.collect()


def stored_files(spark):
    return set(glob.glob(ft.storage.ensure_checkpoint_dir(spark).removeprefix("file:") + "/rdd-*"))


def test_the_cumulative_job_leaves_nothing_stored(spark, scratch_dir, monkeypatch):
    root = sf_dir("0.001")
    rows, known = facts.raw_measures(ft.tables.shop_sales(spark, root)), ft.known_items(spark, root)
    before = stored_files(spark)
    reports.run_cumulative_report(spark, rows, known, f"{scratch_dir}/reports").collect()
    assert stored_files(spark) == before
    monkeypatch.setattr(reports.pricing, "category_stats", None)
    with pytest.raises(TypeError):
        reports.run_cumulative_report(spark, rows, known, f"{scratch_dir}/reports")
    assert stored_files(spark) == before


def test_the_cumulative_job_joins_days_to_categories_once(spark, scratch_dir, monkeypatch):
    root, calls, joined = sf_dir("0.001"), [], reports.timeseries.category_daily_revenue
    monkeypatch.setattr(reports.timeseries, "category_daily_revenue", lambda *a: calls.append(a) or joined(*a))
    rows = facts.raw_measures(ft.tables.shop_sales(spark, root))
    reports.run_cumulative_report(spark, rows, ft.known_items(spark, root), f"{scratch_dir}/reports")
    assert len(calls) == 1


def test_text_with_line_breaks_keeps_its_rows_when_split(spark, scratch_dir):
    raw = spark.createDataFrame([("01.01.2021", i % 2, 1, 1, 1.5, f"{i}\n", "a\nb", None) for i in range(6)], schemas.RAW_SALES)
    text.split_by_key(raw, scratch_dir, "date_block_num")
    assert sorted(text.read_split(spark, scratch_dir, schemas.RAW_SALES).collect()) == sorted(raw.collect())


def test_very_high_prices_are_averaged_exactly(spark):
    high = [(dt.date(2022, 1, 1), 1, Decimal("9900000000.00"), 1)] * 3
    rows = measure_rows(spark, *high, (dt.date(2022, 1, 1), 1, Decimal("0.03"), 1))
    many = rows.crossJoin(spark.range(50_000)).drop("id")
    assert pricing.item_mean_prices(many).first()[1] == (3 * 9_900_000_000 + 0.03) / 4


def test_quartiles_of_many_columns_take_no_more_jobs(spark, monkeypatch):
    df = spark.range(1000).selectExpr("id AS a", "id % 7 AS b", "if(id % 2 = 0, NULL, id * 0.5) AS c", "CAST(NULL AS int) AS d")
    found = ranking.exact_quantiles_of(df, df.columns, [0.25, 0.5], rows_per_bucket=60)
    assert found["a"] == (1000, {0.25: 249.75, 0.5: 499.5}) and found["b"][1][0.5] == 3.0
    assert found["c"] == (500, {0.25: 125.25, 0.5: 250.0}) and found["d"] == (0, {0.25: None, 0.5: None})
    calls = []
    monkeypatch.setattr(ranking, "in_buckets", lambda *a: calls.append(a) or ranking_in_buckets(*a))
    distributions.describe(df, df.columns)
    assert len(calls) == 1


ranking_in_buckets = ranking.in_buckets


def test_revenue_changes_have_causes(spark):
    then, now, d = dt.date(2021, 3, 5), dt.date(2022, 3, 9), Decimal
    rows = measure_rows(
        spark,
        # Item 1: 10 pieces at 2 become 15 at 3. Item 2 is dropped, item 3 new, item 4 was only returned.
        (then, 1, d(2), 10), (now, 1, d(3), 15),
        (then, 2, d(7), 1), (now, 3, d(4), 2),
        (then, 4, d(5), -1), (now, 4, d(5), 1),
        # No category, no price, and a month without sales a year earlier.
        (now, 9, d(5), 1), (now, 1, None, 1), (dt.date(2022, 4, 1), 1, d(3), 1), (None, 1, d(3), 1),
    )
    known = spark.createDataFrame([(i, "n", 5, "Tea") for i in (1, 2, 3, 4)], "item_id long, item_name string, item_category_id long, item_category_name string")
    got = [tuple(r) for r in growth.revenue_bridge(rows, known).collect()]
    assert got == [(2022, 3, 5, "Tea", 22.0, 15.0, 20.0, 8.0, -7.0, 58.0)]
    assert growth.revenue_bridge(rows.limit(0), known).count() == 0


def test_sales_are_not_sorted_to_find_their_items(spark, monkeypatch, capsys):
    monkeypatch.setattr(facts, "BROADCAST_VALUES", 0)
    root = sf_dir("0.001")
    assert_same_rows(ft.enrich_sales(spark, root), facts_sql.ENRICH_SALES, root)
    ft.enrich_sales(spark, root).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_revenue_changes_skip_years_without_sales(spark, monkeypatch, capsys):
    monkeypatch.setattr(facts, "BROADCAST_VALUES", 0)
    years = [(2020, 1, 2), (2021, 1, 3), (2023, 1, 5), (2021, 2, 7), (2022, 2, 7), (2023, 2, 8)]
    rows = measure_rows(spark, *[(dt.date(y, 3, 1), i, Decimal(p), 1) for y, i, p in years], (dt.date(2021, 4, 1), 1, Decimal(9), 1))
    known = spark.createDataFrame([(i, "n", 5, "Tea") for i in (1, 2)], "item_id long, item_name string, item_category_id long, item_category_name string")
    bridge = growth.revenue_bridge(rows, known)
    assert [tuple(r)[:2] + tuple(r)[4:] for r in bridge.collect()] == [
        (2021, 3, 2.0, 1.0, 0.0, 7.0, 0.0, 10.0), (2022, 3, 10.0, 0.0, 0.0, 0.0, -3.0, 7.0), (2023, 3, 7.0, 1.0, 0.0, 5.0, 0.0, 13.0)
    ]
    bridge.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_checked_rows_are_stored_without_sorting_them_by_outcome(spark, scratch_dir):
    root = sf_dir("0.001")
    failing = ft.load_checked_sales(spark, root, scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/checked")
    assert not glob.glob(f"{scratch_dir}/checked/passed=*")
    assert failing.count() == stored.filter("passed = 0").count() > 0
    assert stored.count() == ft.tables.shop_sales(spark, root).count()


def test_copies_are_counted_after_rows_are_dealt_to_small_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 2, raising=False)
    values = [0.0, -0.0, float("nan"), float("nan"), None, None, 1.5]
    rows = spark.createDataFrame([(v, t) for v in values for t in ("a", "A", "a ", None)], "price float, units string").repartition(5)
    found = facts.duplicate_rows(rows)
    found.explain()
    plan = capsys.readouterr().out
    # Below the shuffle, a task would gather all distinct rows of its part of a file.
    assert "hashpartitioning(price" in plan and "HashAggregate" not in plan[plan.index("hashpartitioning(price"):]
    assert [r.copies for r in found.collect()] == [2] * 12


def test_new_items_fade_by_age(spark):
    d = Decimal
    rows = measure_rows(
        spark,
        (dt.date(2021, 11, 5), 1, d(2), 3), (dt.date(2021, 11, 6), None, d(1), None), (dt.date(2022, 1, 1), 1, None, 2),
        (dt.date(2022, 1, 31), 2, d(5), 1), (dt.date(2022, 1, 31), 1, d(5), -1), (None, 2, d(9), 9),
    )
    assert [tuple(r) for r in growth.launch_cohorts(rows).collect()] == [
        (2021, 11, 0, 2, 3, 6.0), (2021, 11, 2, 1, 1, -5.0), (2022, 1, 0, 1, 1, 5.0)
    ]

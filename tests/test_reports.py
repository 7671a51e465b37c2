"""Daily, price, timeline and seasonal reports against DuckDB statements."""

import pytest
from support import assert_same_rows, sf_dir

from tillroll.operators import daily_sql, pricing_sql, timeseries_sql
from tillroll.plans import from_tables as ft

CASES = [
    ("daily_by_category", daily_sql.DAILY_BY_CATEGORY, True),
    ("daily_top_units", daily_sql.DAILY_TOP_UNITS, True),
    ("daily_top_revenue", daily_sql.DAILY_TOP_REVENUE, True),
    ("daily_top_movers", daily_sql.DAILY_TOP_MOVERS, True),
    ("daily_top_movers_with_stopped", daily_sql.DAILY_TOP_MOVERS_WITH_STOPPED, True),
    ("daily_category_backfill", daily_sql.DAILY_CATEGORY_BACKFILL, False),
    ("daily_top_revenue_backfill", daily_sql.DAILY_TOP_REVENUE_BACKFILL, False),
    ("item_avg_price", pricing_sql.ITEM_AVG_PRICE, True),
    ("top_items_by_price", pricing_sql.TOP_ITEMS_BY_PRICE, True),
    ("category_stats", pricing_sql.CATEGORY_STATS, False),
    ("top_categories_by_units", pricing_sql.TOP_CATEGORIES_BY_UNITS, True),
    ("top_categories_by_price", pricing_sql.TOP_CATEGORIES_BY_PRICE, True),
    ("category_avg_price", pricing_sql.CATEGORY_AVG_PRICE, False),
    ("top_category_item_prices", pricing_sql.TOP_CATEGORY_ITEM_PRICES, False),
    ("timeline_daily", timeseries_sql.TIMELINE_DAILY, True),
    ("timeline_weekly", timeseries_sql.TIMELINE_WEEKLY, True),
    ("timeline_monthly", timeseries_sql.TIMELINE_MONTHLY, True),
    ("seasonal_day_of_week", timeseries_sql.SEASONAL_DAY_OF_WEEK, True),
    ("seasonal_day_of_month", timeseries_sql.SEASONAL_DAY_OF_MONTH, True),
    ("seasonal_week_of_year", timeseries_sql.SEASONAL_WEEK_OF_YEAR, True),
    ("seasonal_month_of_year", timeseries_sql.SEASONAL_MONTH_OF_YEAR, True),
    ("category_seasonal_day_of_week", timeseries_sql.CATEGORY_SEASONAL_DAY_OF_WEEK, True),
    ("category_seasonal_day_of_month", timeseries_sql.CATEGORY_SEASONAL_DAY_OF_MONTH, True),
    ("category_seasonal_week_of_year", timeseries_sql.CATEGORY_SEASONAL_WEEK_OF_YEAR, True),
    ("category_seasonal_month_of_year", timeseries_sql.CATEGORY_SEASONAL_MONTH_OF_YEAR, True),
    ("label_categories", timeseries_sql.LABEL_CATEGORIES, True),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf, name, statement, ordered):
    root = sf_dir(sf)
    assert_same_rows(getattr(ft, name)(spark, root), statement, root, ordered=ordered)


def test_seasonal_profiles_share_one_total(spark):
    root = sf_dir("0.01")
    totals = [
        sum(r.sales for r in getattr(ft, f"seasonal_{c}")(spark, root).collect())
        for c in ("day_of_week", "day_of_month", "week_of_year", "month_of_year")
    ]
    assert max(totals) == pytest.approx(min(totals), rel=1e-12)


def test_category_profiles_share_one_total(spark):
    root = sf_dir("0.01")
    totals = [
        sum(r.sales for r in getattr(ft, f"category_seasonal_{c}")(spark, root).collect())
        for c in ("day_of_week", "day_of_month", "week_of_year", "month_of_year")
    ]
    assert max(totals) == pytest.approx(min(totals), rel=1e-12)


def test_backfill_day_equals_the_daily_report(spark):
    root = sf_dir("0.01")
    day = ft.HISTORY_REPORT_DATE
    backfill = {
        r.item_category_id: (r.sales, r.items_sold)
        for r in ft.daily_category_backfill(spark, root).filter(f"record_date = DATE'{day}'").collect()
    }
    report = {r.item_category_id: (r.sales, r.items_sold) for r in ft.daily_by_category(spark, root).collect()}
    assert backfill == report


def test_timeline_total_equals_matrix_total(spark):
    root = sf_dir("0.01")
    timeline = sum(r.sales for r in ft.timeline_daily(spark, root).collect() if r.sales is not None)
    matrix = sum(r.total_sales for r in ft.abc_xyz_matrix(spark, root).collect())
    assert timeline == pytest.approx(matrix, rel=1e-12)

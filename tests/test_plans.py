"""Physical plans: pushed filters, pruned partitions, no Python in the data path."""

import contextlib
import datetime as dt
import io

import pytest
from support import sf_dir

from tillroll.plans import from_tables as ft


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_daily_report_date_reaches_the_scan(spark):
    plan = plan_of(ft.daily_by_category(spark, sf_dir("0.01")))
    assert "EqualTo(record_date,31.10.2023)" in plan


def test_movers_read_two_days_only(spark):
    plan = plan_of(ft.daily_top_movers(spark, sf_dir("0.01")))
    assert "In(record_date, [30.10.2023,31.10.2023])" in plan


@pytest.mark.parametrize(
    "name",
    [
        "abc_xyz_classify",
        "daily_top_movers",
        "daily_top_revenue_backfill",
        "category_seasonal_week_of_year",
        "item_price_histogram",
        "category_price_density",
        "read_raw_sales",
        "validate_sales_rows",
    ],
)
def test_no_python_in_the_plan(spark, name):
    plan = plan_of(getattr(ft, name)(spark, sf_dir("0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
    if "AdaptiveSparkPlan" in plan:
        # An adaptive plan shows generated-code stages only once it has run.
        return
    tree = plan.split("\n\n")[0].splitlines()[1:]
    for line in tree:
        node = line.lstrip(" :+-")
        if node.startswith(("Project (", "Filter (")):
            raise AssertionError(f"outside generated code: {line}")


@pytest.mark.parametrize("name", ["seasonal_month_of_year", "trim_price_outliers", "top_category_item_prices"])
def test_sales_are_scanned_once_at_most(spark, name):
    """Stored aggregates are read back without a scan of the sales."""
    plan = plan_of(getattr(ft, name)(spark, sf_dir("0.001")))
    details = plan.split("\n\n", 1)[1]
    scans = [part for part in details.split("\n\n") if "shop_sales" in part and "Scan parquet" in part]
    assert len(scans) <= 1

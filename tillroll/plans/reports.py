"""The daily and cumulative report jobs.

Both compute from shared intermediates that are materialized once and
released at the end, also when a step fails, and write every report as a
headed CSV folder, replacing the previous run's. They return a manifest,
``report`` and ``row_count``, counted by reading the written files back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators import classification as cls
from tillroll.operators import daily, pricing, timeseries
from tillroll.plans import warehouse
from tillroll.sources import text
from tillroll.sources.storage import discard, materialize
from tillroll.streaming import drops as streams


def _manifest(spark: SparkSession, written: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    counts = [
        text.read_delimited(spark, path, df.schema, ",", multi_line=True)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count")
        for name, (path, df) in written.items()
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest


# Reports written at the same time; each is a small job over shared
# intermediates, so several together keep the cluster busy.
CONCURRENT_WRITES = 4


def _write_all(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str, large: set[str]) -> DataFrame:
    """Write every report (a few at a time) and return the read-back manifest.

    Any failed write raises once the others have finished.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in reports}

    def write(name: str) -> None:
        text.write_report_csv(reports[name], paths[name], single_file=name not in large)

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [pool.submit(write, name) for name in reports]
    for future in futures:
        future.result()
    return _manifest(spark, {name: (paths[name], df) for name, df in reports.items()})


def _on_days(df: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows of the given days; the year and month test prunes partitions."""
    months = F.lit(False)
    for d in days:
        months = months | ((F.col("year") == d.year) & (F.col("month") == d.month))
    return df.filter(months & F.col("record_date").isin([F.lit(d) for d in days]))


def run_daily_report(
    spark: SparkSession,
    history: DataFrame,
    drop_landing: str,
    known_items: DataFrame,
    warehouse_root: str,
    out_dir: str,
    report_date: dt.date,
) -> DataFrame:
    """Reload the fact table, ingest new drop files and write the four daily reports.

    ``history`` holds the raw history rows; drop files are read from
    ``drop_landing``, a folder of Parquet files or one file. The
    reports cover the valid history and drop rows of ``report_date``
    (``by_category``, ``top_units``, ``top_revenue``, ``top_movers``). The two
    days needed are aggregated once per item and kept while the four reports
    are written. Any failure raises, and no manifest is returned.
    """
    sales_path = f"{warehouse_root.rstrip('/')}/sales"
    drops_target = f"{warehouse_root.rstrip('/')}/drops"
    # The history reload and the drop ingest are independent; run them together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        steps = [
            pool.submit(warehouse.load_sales_history, history, sales_path),
            pool.submit(streams.run_ingest, spark, drop_landing, drops_target),
        ]
    for step in steps:
        step.result()
    days = [report_date - dt.timedelta(days=1), report_date]
    history_rows = _on_days(warehouse.read_sales_table(spark, sales_path), days)
    drop_rows = _on_days(streams.drop_facts(spark, drops_target), days).drop("file_name")
    totals = measures.day_item_totals(measures.fact_measures(history_rows.unionByName(drop_rows))).persist()
    try:
        reports = {
            "by_category": daily.by_category(totals, known_items, report_date),
            "top_units": daily.top_items(totals, known_items, report_date, "items_sold"),
            "top_revenue": daily.top_items(totals, known_items, report_date, "sales"),
            "top_movers": daily.top_movers(totals, known_items, report_date),
        }
        return _write_all(spark, reports, out_dir, large=set())
    finally:
        totals.unpersist()


def restate_daily_reports(history: DataFrame, late: DataFrame, known_items: DataFrame, out_dir: str) -> DataFrame:
    """Reissue the category report of every past day that late sales touch, and return what changed.

    ``history`` and ``late`` are measure rows. Each touched day gets one headed CSV
    file in ``out_dir``/record_date=<day>, which takes the place of an earlier one
    once all are written; the reports of other days stay as they are. Running it
    again with the same rows gives the same reports.
    """
    changes = materialize(daily.restated_categories(history, late, known_items))
    columns = ["record_date", "item_category_id", "item_category_name", "sales", "items_sold"]
    order = ["record_date", F.desc_nulls_last("sales"), "item_category_id"]
    report = changes.select(*columns).repartition("record_date").sortWithinPartitions(*order)
    text.write_delimited(report, out_dir, ",", partition_by=["record_date"], replace_partitions_only=True)
    return changes


# Calendar cycles of the seasonal reports and the report name suffix of each.
SEASONAL_REPORTS = {
    "day_of_week": "days_of_week",
    "day": "days_of_month",
    "week_of_year": "week_of_year",
    "month": "month_of_year",
}
# Reports whose size grows with the catalog; they keep one file per task.
CATALOG_SIZED = {"avg_price", "avg_price_biggest_5_cats"}


def cumulative_reports(
    items: DataFrame,
    days: DataFrame,
    category_days: DataFrame,
    known_items: DataFrame,
    classes: DataFrame,
    stats: DataFrame,
    top5: DataFrame,
) -> dict[str, DataFrame]:
    """The 22 history-wide reports from the results that they share.

    ``items`` and ``days`` are measure rows summed per item (or finer) and per
    day, ``category_days`` the daily revenue of the categories ``top5``,
    ``classes`` the classified items and ``stats`` the category statistics.
    """
    reports = {
        "abc_xyz_table": cls.class_matrix(classes),
        "abc_xyz_examples": cls.class_examples(classes, known_items),
        "avg_price": pricing.item_avg_price(items),
        "top_10_avg_price": pricing.top_items_by_price(items, known_items),
        "biggest_5_cats": top5,
        "avg_price_biggest_5_cats": pricing.category_item_prices(items, known_items, top5),
        "top_10_cats": pricing.top_categories(stats, "avg_item_price", 10),
        "avg_price_by_cats": pricing.category_avg_price(stats),
        "top_10_ax": cls.segment_top(classes, known_items, "A", "X"),
        "top_10_bx": cls.segment_top(classes, known_items, "B", "X"),
        "top_10_cz": cls.segment_top(classes, known_items, "C", "Z"),
        "sales_by_day": timeseries.timeline_daily(days),
        "sales_by_week": timeseries.timeline_weekly(days),
        "sales_by_month": timeseries.timeline_monthly(days),
    }
    for cycle, suffix in SEASONAL_REPORTS.items():
        reports[f"sales_by_{suffix}"] = timeseries.seasonal_profile(days, cycle)
    for cycle, suffix in SEASONAL_REPORTS.items():
        reports[f"sales_5_cats_by_{suffix}"] = timeseries.category_seasonal_profile(
            days, known_items, top5, cycle, per_day=category_days
        )
    return reports


def run_cumulative_report(
    spark: SparkSession, measure_rows: DataFrame, known_items: DataFrame, out_dir: str
) -> DataFrame:
    """Write the 22 history-wide reports from one scan of the fact rows.

    ``measure_rows`` are the facts as additive measures
    (``facts.raw_measures`` or ``measures.fact_measures``). They are reduced
    once to totals per day and item. Those are nearly as many as the facts, so
    they are read only to sum them per item and month, per day, and per day and
    big category; the reports read these sums. Everything shared is computed once,
    kept while reports are written and released at the end, also after a failure.
    """
    sums = [F.sum(m).alias(m) for m in measures.MEASURES]
    kept = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist())
        return kept[-1]

    profile = None
    try:
        rows, known = keep(measures.day_item_totals(measure_rows)), keep(known_items)
        items = keep(rows.groupBy("item_id", "month").agg(*sums))
        days = keep(rows.groupBy("record_date").agg(*sums))
        profile = materialize(cls.item_profile(items))
        classes = keep(cls.classified_items(items, profile=profile))
        stats = keep(pricing.category_stats(items, known))
        top5 = keep(pricing.top_categories(stats, "items_sold", 5))
        category_days = keep(timeseries.category_daily_revenue(timeseries.dated_item_revenue(rows), known, top5))
        reports = cumulative_reports(items, days, category_days, known, classes, stats, top5)
        return _write_all(spark, reports, out_dir, CATALOG_SIZED)
    finally:
        for shared in kept:
            shared.unpersist()
        if profile is not None:
            discard(profile)

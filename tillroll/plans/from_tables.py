"""Every analysis run over a folder of source tables.

Each function takes a session and the folder holding the retailer's Parquet
tables (``shop_sales``, ``catalog_items``, ``item_categories``, ``shops``,
``sales_text_files``) and returns the result as a DataFrame. Functions that
store tables or reports write under a fresh folder of the session's shared
root (see ``tillroll.sources.storage``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators import classification as cls
from tillroll.operators import daily, distributions, forecast, growth, pricing, products, shops, timeseries
from tillroll.operators import facts as fx
from tillroll.plans import reports, warehouse
from tillroll.sources import drops, schemas, storage, tables, text
from tillroll.streaming import drops as streams

# Default report date of the daily reports over the history.
HISTORY_REPORT_DATE = dt.date(2023, 10, 31)
# Default report date of the daily job that also loads the drop files.
DROP_REPORT_DATE = dt.date(2023, 11, 30)
# Thresholds of the ABC and XYZ classes.
ABC_BOUNDS = cls.DEFAULT_ABC
XYZ_BOUNDS = cls.DEFAULT_XYZ
# Compressed bytes of drop lines in one micro-batch of a stream, about ten million lines.
STREAM_BATCH = 128 * 2**20


def facts(spark: SparkSession, root: str) -> DataFrame:
    """Typed fact rows of the sales history."""
    return fx.normalize_sales(tables.shop_sales(spark, root))


def _rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows as additive measures, the input of the analyses."""
    return fx.raw_measures(tables.shop_sales(spark, root))


def known_items(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items whose category exists, with the category name."""
    return fx.build_item_dimension(tables.catalog_items(spark, root), tables.item_categories(spark, root))


# ---- fact rows and dimensions -------------------------------------------------


def normalize_sales(spark: SparkSession, root: str) -> DataFrame:
    return facts(spark, root)


def build_item_dimension(spark: SparkSession, root: str) -> DataFrame:
    return known_items(spark, root)


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    return fx.enrich_sales(facts(spark, root), known_items(spark, root))


# ---- ABC/XYZ classification -----------------------------------------------------


def item_totals(spark: SparkSession, root: str) -> DataFrame:
    return cls.item_totals(_rows(spark, root))


def _classified(spark: SparkSession, root: str, monthly: bool = False) -> DataFrame:
    return cls.classified_items(_rows(spark, root), ABC_BOUNDS, XYZ_BOUNDS, monthly_variation=monthly)


def revenue_shares(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).select(*cls.class_columns()[:6])


def demand_variability(spark: SparkSession, root: str) -> DataFrame:
    return cls.pooled_month_variation(cls.item_profile(_rows(spark, root)))


def demand_variability_year_month(spark: SparkSession, root: str) -> DataFrame:
    return cls.calendar_month_variation(_rows(spark, root))


def abc_xyz_classify(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).select(*cls.class_columns())


def abc_xyz_matrix(spark: SparkSession, root: str) -> DataFrame:
    return cls.class_matrix(_classified(spark, root))


def abc_xyz_matrix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return cls.class_matrix(_classified(spark, root, monthly=True))


def abc_xyz_examples(spark: SparkSession, root: str) -> DataFrame:
    return cls.class_examples(_classified(spark, root), known_items(spark, root))


def _segment(spark: SparkSession, root: str, abc: str, xyz: str) -> DataFrame:
    return cls.segment_top(_classified(spark, root), known_items(spark, root), abc, xyz)


def segment_top_ax(spark: SparkSession, root: str) -> DataFrame:
    return _segment(spark, root, "A", "X")


def segment_top_bx(spark: SparkSession, root: str) -> DataFrame:
    return _segment(spark, root, "B", "X")


def segment_top_cz(spark: SparkSession, root: str) -> DataFrame:
    return _segment(spark, root, "C", "Z")


def class_migration(spark: SparkSession, root: str) -> DataFrame:
    return cls.class_migration(_rows(spark, root), ABC_BOUNDS, XYZ_BOUNDS)


def consolidate_products(spark: SparkSession, root: str) -> DataFrame:
    return products.consolidate(_rows(spark, root), tables.catalog_items(spark, root))


def forecast_item_demand(spark: SparkSession, root: str) -> DataFrame:
    return forecast.item_demand(_rows(spark, root))


def shop_scorecard(spark: SparkSession, root: str) -> DataFrame:
    rows = fx.raw_measures(tables.shop_sales(spark, root), keep=["shop_id"])
    return shops.scorecard(rows, tables.shops(spark, root))


def assortment_gaps(spark: SparkSession, root: str) -> DataFrame:
    # Classes, shops and items all roll up from one stored aggregate per item, shop and month.
    rows = fx.raw_measures(tables.shop_sales(spark, root), keep=["shop_id"])
    sums = [F.sum(m).alias(m) for m in measures.MEASURES]
    months = storage.materialize(rows.groupBy("item_id", "shop_id", "year", "month").agg(*sums))
    classes = cls.classified_items(months, ABC_BOUNDS, XYZ_BOUNDS)
    return shops.assortment_gaps(months, classes, known_items(spark, root), tables.shops(spark, root))


def launch_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return growth.launch_cohorts(_rows(spark, root))


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    return growth.revenue_bridge(_rows(spark, root), known_items(spark, root))


# ---- daily reports --------------------------------------------------------------


def _facts_on(spark: SparkSession, root: str, *dates: dt.date) -> DataFrame:
    """Fact rows of the given days only; the date test reaches the Parquet scan."""
    return fx.raw_measures(fx.raw_rows_on(tables.shop_sales(spark, root), dates))


def daily_by_category(spark: SparkSession, root: str, report_date: dt.date = HISTORY_REPORT_DATE) -> DataFrame:
    return daily.by_category(_facts_on(spark, root, report_date), known_items(spark, root), report_date)


def daily_top_units(spark: SparkSession, root: str, report_date: dt.date = HISTORY_REPORT_DATE) -> DataFrame:
    return daily.top_items(_facts_on(spark, root, report_date), known_items(spark, root), report_date, "items_sold")


def daily_top_revenue(spark: SparkSession, root: str, report_date: dt.date = HISTORY_REPORT_DATE) -> DataFrame:
    return daily.top_items(_facts_on(spark, root, report_date), known_items(spark, root), report_date, "sales")


def daily_top_movers(spark: SparkSession, root: str, report_date: dt.date = HISTORY_REPORT_DATE) -> DataFrame:
    day_before = report_date - dt.timedelta(days=1)
    return daily.top_movers(
        _facts_on(spark, root, report_date, day_before), known_items(spark, root), report_date
    )


def daily_top_movers_with_stopped(
    spark: SparkSession, root: str, report_date: dt.date = HISTORY_REPORT_DATE
) -> DataFrame:
    day_before = report_date - dt.timedelta(days=1)
    return daily.top_movers(
        _facts_on(spark, root, report_date, day_before),
        known_items(spark, root),
        report_date,
        include_stopped=True,
    )


def daily_category_backfill(spark: SparkSession, root: str) -> DataFrame:
    return daily.category_backfill(_rows(spark, root), known_items(spark, root))


def daily_top_revenue_backfill(spark: SparkSession, root: str) -> DataFrame:
    return daily.top_revenue_backfill(_rows(spark, root), known_items(spark, root))


# ---- prices and categories ------------------------------------------------------


def _category_stats(spark: SparkSession, root: str) -> DataFrame:
    return pricing.category_stats(_rows(spark, root), known_items(spark, root))


def _top_categories(spark: SparkSession, root: str) -> DataFrame:
    return pricing.top_categories(_category_stats(spark, root), "items_sold", 5)


def item_avg_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.item_avg_price(_rows(spark, root))


def top_items_by_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.top_items_by_price(_rows(spark, root), known_items(spark, root))


def category_stats(spark: SparkSession, root: str) -> DataFrame:
    return _category_stats(spark, root)


def top_categories_by_units(spark: SparkSession, root: str) -> DataFrame:
    return _top_categories(spark, root)


def top_categories_by_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.top_categories(_category_stats(spark, root), "avg_item_price", 10)


def category_avg_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.category_avg_price(_category_stats(spark, root))


def top_category_item_prices(spark: SparkSession, root: str) -> DataFrame:
    # The top categories and their items' prices roll up from one stored aggregate per item.
    sums = [F.sum(m).alias(m) for m in ("price_sum", "price_wide", "price_rows", "units")]
    per_item = storage.materialize(_rows(spark, root).groupBy("item_id").agg(*sums))
    known = known_items(spark, root)
    top = pricing.top_categories(pricing.category_stats(per_item, known), "items_sold", 5)
    return pricing.category_item_prices(per_item, known, top)


# ---- timelines and seasonal profiles -------------------------------------------


def timeline_daily(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.timeline_daily(_rows(spark, root))


def timeline_weekly(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.timeline_weekly(_rows(spark, root))


def timeline_monthly(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.timeline_monthly(_rows(spark, root))


def seasonal_day_of_week(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.seasonal_profile(_rows(spark, root), "day_of_week")


def seasonal_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.seasonal_profile(_rows(spark, root), "day")


def seasonal_week_of_year(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.seasonal_profile(_rows(spark, root), "week_of_year")


def seasonal_month_of_year(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.seasonal_profile(_rows(spark, root), "month")


def _top_category_days(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Measures per day and item, the known items and the five biggest categories."""
    # The top categories, the cutoff year and the profiles all roll up from one
    # aggregate per day and item, written once so the facts are scanned once.
    base = storage.materialize(measures.day_item_totals(_rows(spark, root)))
    known = known_items(spark, root)
    return base, known, pricing.top_categories(pricing.category_stats(base, known), "items_sold", 5)


def _category_seasonal(spark: SparkSession, root: str, cycle: str) -> DataFrame:
    return timeseries.category_seasonal_profile(*_top_category_days(spark, root), cycle)


def category_seasonal_day_of_week(spark: SparkSession, root: str) -> DataFrame:
    return _category_seasonal(spark, root, "day_of_week")


def category_seasonal_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return _category_seasonal(spark, root, "day")


def category_seasonal_week_of_year(spark: SparkSession, root: str) -> DataFrame:
    return _category_seasonal(spark, root, "week_of_year")


def category_seasonal_month_of_year(spark: SparkSession, root: str) -> DataFrame:
    return _category_seasonal(spark, root, "month")


def label_categories(spark: SparkSession, root: str) -> DataFrame:
    profile = _category_seasonal(spark, root, "month")
    return timeseries.label_categories(profile, tables.item_categories(spark, root)).orderBy(
        "month", "item_category_id"
    )


def category_seasonal_profile_labelled(spark: SparkSession, root: str) -> DataFrame:
    profiles = timeseries.category_seasonal_profiles(*_top_category_days(spark, root))
    labelled = timeseries.label_categories(profiles, tables.item_categories(spark, root))
    columns = ["cycle", "position", "item_category_id", "item_category_name", "sales"]
    return labelled.select(*columns).orderBy(*columns[:3])


# ---- price distributions --------------------------------------------------------

# Bin widths of the item and category mean-price histograms.
ITEM_PRICE_BIN_WIDTH = 200
CATEGORY_PRICE_BIN_WIDTH = 500
# Share of items kept by the price trim.
TRIM_QUANTILE = 0.95


def trim_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return distributions.trim_upper_quantile(
        pricing.item_mean_prices(_rows(spark, root)), "avg_item_price", TRIM_QUANTILE
    )


def trim_price_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    return distributions.trim_upper_quantile_approx(
        pricing.item_mean_prices(_rows(spark, root)), "avg_item_price", TRIM_QUANTILE
    )


def item_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distributions.histogram(trim_price_outliers(spark, root), "avg_item_price", ITEM_PRICE_BIN_WIDTH)


def category_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distributions.histogram(category_avg_price(spark, root), "avg_item_price", CATEGORY_PRICE_BIN_WIDTH)


def item_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return distributions.describe(pricing.item_mean_prices(_rows(spark, root)), ["item_id", "avg_item_price"])


def category_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return distributions.describe(category_avg_price(spark, root), ["item_category_id", "avg_item_price"])


def item_price_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return distributions.describe_approx(pricing.item_mean_prices(_rows(spark, root)), ["avg_item_price"])


def category_price_density(spark: SparkSession, root: str) -> DataFrame:
    return distributions.gaussian_density(
        top_category_item_prices(spark, root), "avg_item_price", "item_category_id"
    )


# ---- data checks ------------------------------------------------------------------


def duplicate_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return fx.duplicate_rows(tables.shop_sales(spark, root))


def validate_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Checks every history row; loads the passing ones and returns the quarantined others."""
    return load_checked_sales(spark, root, storage.fresh_dir(spark, "checked-sales"))


def load_checked_sales(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Stores passing history rows under ``folder``/sales and failing ones, returned, under /quarantine."""
    checked = fx.check_sales_rows(tables.shop_sales(spark, root), tables.catalog_items(spark, root))
    # Every row is checked and written once, in the order it is read: a folder for each outcome would need a sort.
    fx.with_reasons(checked).write.parquet(f"{folder}/checked")
    stored = spark.read.parquet(f"{folder}/checked")
    stored.filter("passed = 0").drop("passed").write.parquet(f"{folder}/quarantine")
    warehouse.load_sales_history(stored.filter("passed = 1"), f"{folder}/sales")
    return spark.read.parquet(f"{folder}/quarantine")


# ---- delimited text -----------------------------------------------------------------


def read_raw_sales(spark: SparkSession, root: str) -> DataFrame:
    return drops.parse_lines(tables.sales_text_files(spark, root))


def _round_trip(spark: SparkSession, df: DataFrame, schema, sep: str, purpose: str) -> DataFrame:
    path = storage.fresh_dir(spark, purpose)
    text.write_delimited(df, path, sep)
    return text.read_delimited(spark, path, schema, sep, multi_line=True)


def read_raw_items(spark: SparkSession, root: str) -> DataFrame:
    return _round_trip(spark, tables.catalog_items(spark, root).distinct(), schemas.ITEMS_RAW, "|", "items-text")


def read_raw_categories(spark: SparkSession, root: str) -> DataFrame:
    return _round_trip(spark, tables.item_categories(spark, root), schemas.CATEGORIES_RAW, "|", "categories-text")


def read_raw_shops(spark: SparkSession, root: str) -> DataFrame:
    return _round_trip(spark, tables.shops(spark, root), schemas.SHOPS_RAW, ",", "shops-text")


def convert_delimiter(spark: SparkSession, root: str) -> DataFrame:
    base = storage.fresh_dir(spark, "convert")
    text.write_delimited(tables.catalog_items(spark, root).distinct(), f"{base}/comma", ",")
    text.convert_delimiter(spark, f"{base}/comma", f"{base}/pipe", ",", "|")
    return text.read_delimited(spark, f"{base}/pipe", schemas.ITEMS_RAW, "|", multi_line=True)


def split_by_block(spark: SparkSession, root: str) -> DataFrame:
    path = storage.fresh_dir(spark, "sales-by-block")
    text.split_by_key(tables.shop_sales(spark, root), path, "date_block_num")
    return (
        text.read_split(spark, path, schemas.RAW_SALES)
        .groupBy("date_block_num")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.asc_nulls_last("date_block_num"))
    )


def write_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the class examples as one headed CSV twice (the second replaces the first) and reads it back."""
    report = abc_xyz_examples(spark, root)
    path = storage.fresh_dir(spark, "report") + "/abc_xyz_examples"
    text.write_report_csv(report, path)
    text.write_report_csv(report, path)
    return text.read_report_csv(spark, path, report.schema)


# ---- warehouse ------------------------------------------------------------------------


def warehouse_load_sales(spark: SparkSession, root: str) -> DataFrame:
    path = storage.fresh_dir(spark, "warehouse") + "/sales"
    warehouse.load_sales_history(tables.shop_sales(spark, root), path)
    warehouse.read_sales_table(spark, path).createOrReplaceTempView("sales")
    return warehouse.partition_summary(spark.table("sales"))


def warehouse_load_items(spark: SparkSession, root: str) -> DataFrame:
    path = storage.fresh_dir(spark, "warehouse") + "/items"
    warehouse.write_items_table(known_items(spark, root), path)
    warehouse.read_items_table(spark, path).createOrReplaceTempView("items")
    return spark.table("items")


def write_items_table(spark: SparkSession, root: str) -> DataFrame:
    path = storage.fresh_dir(spark, "warehouse") + "/items"
    items = known_items(spark, root)
    warehouse.write_items_table(items, path)
    warehouse.write_items_table(items, path)
    return warehouse.read_items_table(spark, path)


def write_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes 2021-2022, then 2022-2023, into one table; returns rows per partition."""
    path = storage.fresh_dir(spark, "warehouse") + "/sales"
    dated = fx.normalize_sales(tables.shop_sales(spark, root), keep=["source_file"]).filter(
        F.col("record_date").isNotNull()
    )
    warehouse.write_sales_table(dated.filter(F.col("year").isin(2021, 2022)), path)
    warehouse.write_sales_table(dated.filter(F.col("year").isin(2022, 2023)), path)
    return (
        warehouse.read_sales_table(spark, path)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("year", "month")
    )


def compact_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Appends each drop file to the loaded history, then merges small files; rows and files per partition."""
    path = storage.fresh_dir(spark, "warehouse") + "/sales"
    warehouse.load_sales_history(tables.shop_sales(spark, root), path)
    late = streams.drop_facts(spark, _ingest(spark, root))
    warehouse.append_sales_files(late.withColumnRenamed("file_name", "source_file"), path)
    warehouse.compact_sales_table(spark, path)
    rows = warehouse.partition_summary(warehouse.read_sales_table(spark, path))
    files = warehouse.table_files(spark, path).select(F.struct("year", "month").alias("part"), "files")
    joined = rows.join(files, F.struct("year", "month").eqNullSafe(F.col("part")))
    return joined.select(*rows.columns, "files").orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def register_tables(spark: SparkSession, root: str) -> DataFrame:
    base = storage.fresh_dir(spark, "warehouse")
    warehouse.load_sales_history(tables.shop_sales(spark, root), f"{base}/sales")
    warehouse.write_items_table(known_items(spark, root), f"{base}/items")
    warehouse.register_tables(spark, f"{base}/sales", f"{base}/items")
    names = warehouse.register_tables(spark, f"{base}/sales", f"{base}/items")
    counts = [
        spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}") for name in names
    ]
    return counts[0].unionByName(counts[1])


# ---- drop files ---------------------------------------------------------------------------

def _ingest(spark: SparkSession, root: str, with_items: bool = False, batch_bytes: int | None = None) -> str:
    target = storage.fresh_dir(spark, "drops")
    streams.run_ingest(
        spark,
        tables.table_path(root, tables.SALES_TEXT_FILES),
        target,
        known_items=known_items(spark, root) if with_items else None,
        max_bytes_per_trigger=batch_bytes,
    )
    return target


def ingest_sales_drops(spark: SparkSession, root: str) -> DataFrame:
    return streams.drop_facts(spark, _ingest(spark, root))


def stream_ingest_drops(spark: SparkSession, root: str) -> DataFrame:
    return streams.drop_facts(spark, _ingest(spark, root, batch_bytes=STREAM_BATCH))


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return streams.daily_totals(spark, _ingest(spark, root, batch_bytes=STREAM_BATCH))


def stream_daily_category_report(spark: SparkSession, root: str) -> DataFrame:
    return streams.category_daily_totals(spark, _ingest(spark, root, with_items=True, batch_bytes=STREAM_BATCH))


def ingest_delivery_folder(spark: SparkSession, root: str) -> DataFrame:
    """Lands every delivery as a text file, ingests the folder as a stream and returns the delivery ledger."""
    base = storage.fresh_dir(spark, "deliveries")
    streams.land_deliveries(tables.sales_text_files(spark, root), f"{base}/landing")
    streams.run_ingest(spark, f"{base}/landing", f"{base}/drops", text_files=True)
    return streams.delivery_ledger(spark, f"{base}/drops")


def build_sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the drop files and publishes one ledger of history and drops without copies."""
    ledger = warehouse.sales_ledger(tables.shop_sales(spark, root), streams.drop_facts(spark, _ingest(spark, root)))
    return warehouse.publish_sales_ledger(ledger, storage.fresh_dir(spark, "warehouse") + "/ledger")


def reload_months(spark: SparkSession, root: str) -> DataFrame:
    """Loads the history, then merges the valid drop rows into their months; rows per partition."""
    sales = storage.fresh_dir(spark, "warehouse") + "/sales"
    warehouse.load_sales_history(tables.shop_sales(spark, root), sales)
    target = _ingest(spark, root)
    warehouse.merge_drop_rows(spark, sales, streams.drop_facts(spark, target))
    return warehouse.partition_summary(warehouse.read_sales_table(spark, sales))


# ---- report jobs ----------------------------------------------------------------------------


def restate_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the drop files and reissues the category report of each past day that they touch."""
    late = measures.fact_measures(streams.drop_facts(spark, _ingest(spark, root)))
    folder = storage.fresh_dir(spark, "restated-reports")
    return reports.restate_daily_reports(_rows(spark, root), late, known_items(spark, root), folder)


def daily_report(spark: SparkSession, root: str, report_date: dt.date = DROP_REPORT_DATE) -> DataFrame:
    base = storage.fresh_dir(spark, "daily-report")
    return reports.run_daily_report(
        spark,
        tables.shop_sales(spark, root),
        tables.table_path(root, tables.SALES_TEXT_FILES),
        known_items(spark, root),
        f"{base}/warehouse",
        f"{base}/reports",
        report_date,
    )


def cumulative_report(spark: SparkSession, root: str) -> DataFrame:
    base = storage.fresh_dir(spark, "cumulative-report")
    return reports.run_cumulative_report(spark, _rows(spark, root), known_items(spark, root), f"{base}/reports")

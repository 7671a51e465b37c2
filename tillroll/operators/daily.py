"""Daily sales reports: by category, best sellers and biggest movers.

Each report aggregates the day's fact rows per item before joining the item
dimension, so a hot item contributes one row to the join, not all its sales.
Inputs are measure rows (``tillroll.functions.measures.fact_measures``) or
a pre-aggregate of them. Callers that read raw history should first narrow
it with ``facts.raw_rows_on`` so the date filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures


def _per_item(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(*measures.revenue_sums(), F.sum("units").alias("items_sold"))
        .select(*keys, measures.summed_revenue().alias("revenue"), "items_sold")
    )


def by_category(rows: DataFrame, known_items: DataFrame, date: dt.date) -> DataFrame:
    """The day's revenue and units per category, highest revenue first."""
    day = _per_item(rows.filter(F.col("record_date") == F.lit(date)), ["item_id"])
    return (
        day.join(known_items.select("item_id", "item_category_id", "item_category_name"), "item_id")
        .groupBy("item_category_id", "item_category_name")
        .agg(F.sum("revenue").alias("revenue"), F.sum("items_sold").alias("items_sold"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("item_category_id"))
        .select(
            "item_category_id",
            "item_category_name",
            measures.to_double("revenue").alias("sales"),
            "items_sold",
        )
    )


def top_items(
    rows: DataFrame, known_items: DataFrame, date: dt.date, by: str = "items_sold", n: int = 10
) -> DataFrame:
    """The day's ``n`` known items with the most units (``by='items_sold'``) or revenue (``by='sales'``)."""
    key = {"sales": "revenue", "items_sold": "items_sold"}[by]
    day = _per_item(rows.filter(F.col("record_date") == F.lit(date)), ["item_id"])
    order = [F.desc_nulls_last(key), F.asc_nulls_last("item_id")]
    return (
        day.join(known_items.select("item_id", "item_name"), "item_id")
        .orderBy(*order)
        .limit(n)
        .select("item_id", measures.to_double("revenue").alias("sales"), "items_sold", "item_name")
    )


def top_movers(
    rows: DataFrame, known_items: DataFrame, date: dt.date, n: int = 10, include_stopped: bool = False
) -> DataFrame:
    """Known items whose units changed most against the day before, with sign.

    One scan of the two days with a conditional sum per day replaces a full
    outer join of two aggregates. By default an item needs a row on ``date``;
    ``include_stopped`` also ranks items sold only the day before.
    """
    before = date - dt.timedelta(days=1)
    rd = F.col("record_date")
    two_days = rows.filter(rd.isin(F.lit(date), F.lit(before))).groupBy("item_id").agg(
        F.sum(F.when(rd == F.lit(date), F.col("units"))).alias("today"),
        F.sum(F.when(rd == F.lit(before), F.col("units"))).alias("yesterday"),
        F.max(rd == F.lit(date)).alias("sold_today"),
    )
    if not include_stopped:
        two_days = two_days.filter("sold_today")
    diff = (F.coalesce("today", F.lit(0)) - F.coalesce("yesterday", F.lit(0))).cast("bigint")
    return (
        two_days.select("item_id", diff.alias("daily_difference"))
        .join(known_items.select("item_id", "item_name"), "item_id")
        .orderBy(F.desc(F.abs("daily_difference")), F.asc_nulls_last("item_id"))
        .limit(n)
        .select("item_id", "daily_difference", "item_name")
    )


def category_backfill(rows: DataFrame, known_items: DataFrame) -> DataFrame:
    """The daily category report for every dated day at once."""
    per_item = _per_item(rows.filter(F.col("record_date").isNotNull()), ["record_date", "item_id"])
    return (
        per_item.join(known_items.select("item_id", "item_category_id", "item_category_name"), "item_id")
        .groupBy("record_date", "item_category_id", "item_category_name")
        .agg(F.sum("revenue").alias("revenue"), F.sum("items_sold").alias("items_sold"))
        .select(
            "record_date",
            "item_category_id",
            "item_category_name",
            measures.to_double("revenue").alias("sales"),
            "items_sold",
        )
    )


def restated_categories(history: DataFrame, late: DataFrame, known_items: DataFrame) -> DataFrame:
    """The category report of every past day that late rows touch, with its values before and after.

    ``history`` and ``late`` are measure rows. A day is touched when it isn't
    after the last day of the history and has a late row of a known item. All
    its categories are listed; ``sales_before`` and ``items_sold_before`` are NULL
    for those that the history has no row of.
    """
    last = history.agg(F.max("record_date")).first()[0]
    late = late.join(known_items.select("item_id"), "item_id", "left_semi")
    touched = late.filter(F.col("record_date") <= F.lit(last)).select("record_date").distinct()
    rows = history.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
    per_item = _per_item(rows.join(touched, "record_date", "left_semi"), ["record_date", "item_id", "late"])
    before = [F.when(~F.col("late"), F.col(c)) for c in ("revenue", "items_sold")]
    return (
        per_item.join(known_items.select("item_id", "item_category_id", "item_category_name"), "item_id")
        .groupBy("record_date", "item_category_id", "item_category_name")
        .agg(
            measures.to_double(F.sum(before[0])).alias("sales_before"),
            measures.to_double(F.sum("revenue")).alias("sales"),
            F.sum(before[1]).alias("items_sold_before"),
            F.sum("items_sold").alias("items_sold"),
        )
    )


def top_revenue_backfill(rows: DataFrame, known_items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` known items with the highest revenue on every dated day.

    The per-day limit is applied inside each task before the shuffle by date.
    """
    per_item = _per_item(rows.filter(F.col("record_date").isNotNull()), ["record_date", "item_id"])
    w = Window.partitionBy("record_date").orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("item_id"))
    return (
        per_item.join(known_items.select("item_id", "item_name"), "item_id")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "record_date",
            "rank",
            "item_id",
            measures.to_double("revenue").alias("sales"),
            "items_sold",
            "item_name",
        )
    )

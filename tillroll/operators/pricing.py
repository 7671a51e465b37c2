"""Mean sale prices per item and per category, and category rankings.

A mean price is a plain mean over fact rows (not weighted by units), carried
as an exact decimal sum and a count so that pre-aggregating by item and then
rolling up to categories gives the same answer as averaging all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures


def item_price_sums(rows: DataFrame) -> DataFrame:
    """Per item: exact price sum (``decimal``), priced-row count and units, from measure rows."""
    return rows.groupBy("item_id").agg(
        measures.summed_revenue(F.sum("price_sum"), F.sum("price_wide")).alias("price_sum"),
        F.sum("price_rows").alias("price_rows"),
        F.sum("units").alias("items_sold"),
    )


def item_mean_prices(rows: DataFrame) -> DataFrame:
    """Mean price per item (unknown items and NULL ids included), in no order."""
    return item_price_sums(rows).select(
        "item_id", measures.exact_mean("price_sum", "price_rows").alias("avg_item_price")
    )


def item_avg_price(rows: DataFrame) -> DataFrame:
    """Mean price per item (unknown items and NULL ids included), highest first."""
    return item_mean_prices(rows).orderBy(F.desc_nulls_last("avg_item_price"), F.asc_nulls_last("item_id"))


def top_items_by_price(rows: DataFrame, known_items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` known items with the highest mean price, with names."""
    return (
        item_price_sums(rows)
        .join(known_items.select("item_id", "item_name"), "item_id")
        .select("item_id", measures.exact_mean("price_sum", "price_rows").alias("avg_item_price"), "item_name")
        .orderBy(F.desc_nulls_last("avg_item_price"), F.asc_nulls_last("item_id"))
        .limit(n)
    )


def category_stats(rows: DataFrame, known_items: DataFrame) -> DataFrame:
    """Mean price and units per category over sales of known items.

    Sums are taken per item first and rolled up after the join, which keeps
    one row per item on the join instead of one per sale.
    """
    return (
        item_price_sums(rows)
        .join(known_items.select("item_id", "item_category_id", "item_category_name"), "item_id")
        .groupBy("item_category_id", "item_category_name")
        .agg(
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_rows").alias("price_rows"),
            F.sum("items_sold").alias("items_sold"),
        )
        .select(
            "item_category_id",
            "item_category_name",
            measures.exact_mean("price_sum", "price_rows").alias("avg_item_price"),
            "items_sold",
        )
    )


def top_categories(stats: DataFrame, by: str = "items_sold", n: int = 5) -> DataFrame:
    """The ``n`` categories highest in ``by``; ties by lower id."""
    return stats.orderBy(F.desc_nulls_last(by), F.asc_nulls_last("item_category_id")).limit(n)


def category_avg_price(stats: DataFrame) -> DataFrame:
    """Mean price per category id."""
    return stats.select("item_category_id", "avg_item_price")


def category_item_prices(rows: DataFrame, known_items: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean price of every known, sold item in ``categories`` (a small id table)."""
    chosen = known_items.join(
        categories.select("item_category_id"), "item_category_id", "left_semi"
    )
    return (
        item_price_sums(rows)
        .join(chosen.select("item_id", "item_category_id", "item_category_name"), "item_id")
        .select(
            "item_id",
            "item_category_id",
            "item_category_name",
            measures.exact_mean("price_sum", "price_rows").alias("avg_item_price"),
        )
    )

"""Fact rows, the item dimension and row-level data checks.

``normalize_sales`` is a narrow per-row projection (no shuffle), so it fuses
with the scan and with whatever aggregation follows it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures, parsing
from tillroll.sources.schemas import FACT_COLUMNS


def normalize_sales(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fact rows from raw sales rows; every row is kept.

    ``record_date`` is parsed from ``dd.MM.yyyy`` (NULL otherwise), the float
    price is rounded to cents as ``decimal(12,2)``, the units text is read as
    a whole number, and year, month and day come from the date. Columns named
    in ``keep`` (such as the source file) pass through unchanged at the end.
    """
    keep = list(keep or [])
    record_date = parsing.parse_day_month_year("record_date")
    return raw.select(
        record_date.alias("record_date"),
        F.col("date_block_num").cast("int").alias("date_block_num"),
        F.col("shop_id").cast("bigint").alias("shop_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        parsing.price_to_cents("item_price").alias("item_price"),
        parsing.parse_units("item_count_day").alias("item_count_day"),
        *keep,
    ).select(
        *FACT_COLUMNS[:6],
        F.year("record_date").alias("year"),
        F.month("record_date").alias("month"),
        F.dayofmonth("record_date").alias("day"),
        *keep,
    )


def raw_measures(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Additive measures straight from raw rows, parsed as ``normalize_sales`` does.

    Columns named in ``keep`` (such as the shop) pass through unchanged.

    The price goes from the float to whole cents without a decimal on the
    way, which keeps the per-row work in plain integer arithmetic.
    """
    record_date = parsing.parse_day_month_year("record_date")
    cents = parsing.float_price_cents("item_price")
    units = parsing.parse_units("item_count_day")
    return raw.select(
        record_date.alias("record_date"),
        F.col("item_id").cast("bigint").alias("item_id"),
        cents.alias("_cents"),
        units.alias("_units"),
        *(keep or []),
    ).select(
        "record_date",
        F.year("record_date").alias("year"),
        F.month("record_date").alias("month"),
        "item_id",
        *measures.measure_columns(F.col("_cents"), F.col("_units")),
        *(keep or []),
    )


def raw_rows_on(raw: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Raw rows whose date text is exactly one of ``dates``.

    A row parses to a date only when its text is exactly ``dd.MM.yyyy``, so
    this equality on the raw text selects the same rows as a filter on the
    parsed date, but it reaches the Parquet reader as a pushed filter and skips
    row groups of other days.
    """
    texts = sorted({parsing.format_day_month_year(d) for d in dates})
    return raw.filter(F.col("record_date").isin(texts))


def build_item_dimension(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Catalog items with their category name; items without a known category drop out.

    Catalog rows with the same ``item_id`` are copies, so keeping one row per
    id equals keeping distinct rows and shuffles on the join key alone. The
    category table is a small fixed dimension; Spark broadcasts it by size.
    """
    cats = categories.select("item_category_id", "item_category_name").dropDuplicates(
        ["item_category_id"]
    )
    return (
        items.select("item_name", "item_id", "item_category_id")
        .dropDuplicates(["item_id"])
        .join(cats, "item_category_id", "inner")
        .select("item_name", "item_id", "item_category_id", "item_category_name")
    )


# Up to so many values (rows times columns), a table that sales are joined with is copied to every executor.
BROADCAST_VALUES = 1_000_000


def looked_up(table: DataFrame) -> DataFrame:
    """``table``, with one row per key, marked so that a join with the sales sorts nothing.

    A small table is broadcast. A large one is dealt by its key, and each task holds
    its part of the table in memory while the sales stream past. Sorting would
    hold a task's sales instead, which are many times as many.
    """
    small = table.count() * len(table.columns) <= BROADCAST_VALUES
    return F.broadcast(table) if small else table.hint("shuffle_hash")


def enrich_sales(facts: DataFrame, known_items: DataFrame) -> DataFrame:
    """Each fact row of a known item with its name and category.

    A row-level join (see ``looked_up``). Spark splits a hot item's partition (adaptive
    skew join), so one popular item does not land in one task.
    """
    return facts.join(
        looked_up(known_items.select("item_id", "item_name", "item_category_id", "item_category_name")),
        "item_id",
        "inner",
    ).select(*FACT_COLUMNS, "item_name", "item_category_id", "item_category_name")


# Rows that a task holds to find copies among them, as far as MOST_TASKS allows.
ROWS_PER_TASK = 500_000
# Up to so many tasks, Spark writes a shuffle's rows straight to one file for each. For more, it gathers them in memory first.
MOST_TASKS = 200


def tasks_for(*tables: DataFrame) -> int:
    """To how many tasks to deal the rows of ``tables`` together, so that each holds few of them."""
    return min(MOST_TASKS, sum(t.count() for t in tables) // ROWS_PER_TASK + 1)


def count_copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of its ``copies``.

    Grouping treats NULL as equal to NULL and compares text exactly. Most rows
    have no copy, so counting before the shuffle would only gather a whole part of a
    file in memory. Rows are dealt first instead, to as many tasks as
    their number asks for; of rows sent very often, a task holds one.
    """
    return rows.repartition(tasks_for(rows), *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows equal in every column that occur more than once, with their count."""
    return count_copies(raw).filter("copies > 1")


# Reasons a raw sales row is quarantined, in sorted order.
REASONS = ["bad_block", "bad_date", "bad_price", "bad_units", "missing_key", "unknown_item"]


def check_sales_rows(
    raw: DataFrame, catalog_items: DataFrame, first_year: int = 2021
) -> DataFrame:
    """Every raw row with one boolean column per check (``bad_date``, ...).

    ``bad_block`` compares ``date_block_num`` with the month count from
    January of ``first_year``. The catalog lookup is a left join on the item
    ids present in the catalog, one row per id (see ``looked_up``).
    """
    ids = looked_up(catalog_items.select(F.col("item_id").alias("_known_id")).dropDuplicates())
    d = parsing.parse_day_month_year("record_date")
    units = parsing.parse_units("item_count_day")
    price = parsing.float_price_cents("item_price")
    expected_block = (F.year(d) - first_year) * 12 + F.month(d) - 1
    checks = {
        "bad_date": d.isNull(),
        "bad_units": units.isNull(),
        "bad_price": price.isNull() | (price <= 0),
        "missing_key": F.col("shop_id").isNull() | F.col("item_id").isNull(),
        "unknown_item": F.col("item_id").isNotNull() & F.col("_known_id").isNull(),
        "bad_block": F.col("date_block_num").isNull() | (d.isNotNull() & (F.col("date_block_num") != expected_block)),
    }
    return raw.join(ids, raw["item_id"] == ids["_known_id"], "left").select(
        *raw.columns, *[F.coalesce(c, F.lit(False)).alias(f"_{n}") for n, c in checks.items()]
    )


def with_reasons(checked: DataFrame) -> DataFrame:
    """The rows of ``check_sales_rows`` with the sorted ``reasons`` they fail for and ``passed``, 1 if there are none."""
    reasons = F.array_compact(F.array(*[F.when(F.col(f"_{n}"), F.lit(n)) for n in REASONS]))
    data = [c for c in checked.columns if c[1:] not in REASONS]
    return checked.select(*data, reasons.alias("reasons")).withColumn("passed", (F.size("reasons") == 0).cast("int"))

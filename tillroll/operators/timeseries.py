"""Revenue timelines and seasonal profiles.

Everything here rolls up from one aggregate per day (or per day and
category): the scan of fact rows and its shuffle happen once, and weeks,
months and calendar cycles are computed from at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures

# Calendar cycles of the seasonal profiles: output column and how it is
# derived from a date. Day of week counts from Sunday = 1.
CYCLES = {
    "day_of_week": F.dayofweek,
    "day": F.dayofmonth,
    "week_of_year": F.weekofyear,
    "month": F.month,
}


def daily_revenue(rows: DataFrame) -> DataFrame:
    """Exact revenue per ``record_date`` from measure rows; undated rows form the NULL date."""
    return (
        rows.groupBy("record_date")
        .agg(*measures.revenue_sums())
        .select("record_date", measures.summed_revenue().alias("revenue"))
    )


def timeline_daily(rows: DataFrame) -> DataFrame:
    """Revenue per sale date, in date order (the undated row last)."""
    return (
        daily_revenue(rows)
        .orderBy(F.asc_nulls_last("record_date"))
        .select("record_date", measures.to_double("revenue").alias("sales"))
    )


def timeline_weekly(rows: DataFrame, iso_year: bool = False) -> DataFrame:
    """Revenue per year and ISO week number, labelled ``year-week``.

    By default the year is the calendar year of the day, so the last days of
    December that belong to week 1 add to week 1 of their own year;
    ``iso_year=True`` uses the week-based year instead.
    """
    d = F.col("record_date")
    year = F.extract(F.lit("YEAROFWEEK"), d) if iso_year else F.year(d)
    return (
        daily_revenue(rows)
        .groupBy(year.cast("int").alias("year"), F.weekofyear(d).alias("week_of_year"))
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("week_of_year"))
        .select(
            "year",
            "week_of_year",
            measures.to_double("revenue").alias("sales_per_week"),
            F.concat(F.col("year").cast("string"), F.lit("-"), F.col("week_of_year").cast("string")).alias(
                "year-week"
            ),
        )
    )


def timeline_monthly(rows: DataFrame) -> DataFrame:
    """Revenue per year and month, labelled ``year-month``."""
    d = F.col("record_date")
    return (
        daily_revenue(rows)
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
        .select(
            "year",
            "month",
            measures.to_double("revenue").alias("sales_by_month"),
            F.concat(F.col("year").cast("string"), F.lit("-"), F.col("month").cast("string")).alias("year-month"),
        )
    )


def complete_years(daily: DataFrame) -> DataFrame:
    """The dated days of ``daily`` (one row per day) that fall in complete years.

    A year counts when it is before the last year among valid dates, or when
    that last year reaches 31 December. The last date is a window maximum
    over the per-day table, whose size is bounded by the calendar (one row
    per day), not by the number of sales.
    """
    dated = daily.filter(F.col("record_date").isNotNull()).withColumn(
        "_last", F.max("record_date").over(Window.partitionBy())
    )
    last = F.col("_last")
    cutoff = F.when((F.month(last) == 12) & (F.dayofmonth(last) == 31), F.year(last) + 1).otherwise(F.year(last))
    return dated.filter(F.year("record_date") < cutoff).drop("_last")


def _before(per_day: DataFrame, before_year: int | None) -> DataFrame:
    return per_day.filter(F.col("record_date").isNotNull() & (F.year("record_date") < before_year))


def seasonal_profile(rows: DataFrame, cycle: str, before_year: int | None = None) -> DataFrame:
    """Revenue summed per position in a calendar ``cycle`` over complete years."""
    daily = daily_revenue(rows)
    position: Column = CYCLES[cycle](F.col("record_date"))
    days = complete_years(daily) if before_year is None else _before(daily, before_year)
    return (
        days.groupBy(position.alias(cycle))
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(cycle)
        .select(cycle, measures.to_double("revenue").alias("sales"))
    )


def dated_item_revenue(rows: DataFrame) -> DataFrame:
    """Exact revenue per dated day and item."""
    return (
        rows.filter(F.col("record_date").isNotNull())
        .groupBy("record_date", "item_id")
        .agg(*measures.revenue_sums())
        .select("record_date", "item_id", measures.summed_revenue().alias("revenue"))
    )


def category_daily_revenue(per_item: DataFrame, known_items: DataFrame, categories: DataFrame) -> DataFrame:
    """Exact revenue per dated day and category, for known items in ``categories``."""
    chosen = known_items.join(
        categories.select("item_category_id"), "item_category_id", "left_semi"
    ).select("item_id", "item_category_id")
    return (
        per_item.join(chosen, "item_id")
        .groupBy("record_date", "item_category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )


def category_seasonal_profile(
    rows: DataFrame,
    known_items: DataFrame,
    categories: DataFrame,
    cycle: str,
    before_year: int | None = None,
    per_day: DataFrame | None = None,
) -> DataFrame:
    """Revenue per cycle position and category, for the given categories.

    The cutoff year comes from all dated facts, not only these categories. A
    caller that wants several cycles can pass the ``category_daily_revenue`` that
    they share as ``per_day``; ``rows`` may then be totals per day.
    """
    if per_day is None:
        per_day = category_daily_revenue(dated_item_revenue(rows), known_items, categories)
    position = CYCLES[cycle](F.col("record_date"))
    if before_year is None:
        days = per_day.join(complete_years(daily_revenue(rows)), "record_date", "left_semi")
    else:
        days = _before(per_day, before_year)
    return (
        days.groupBy(position.alias(cycle), "item_category_id")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(cycle, "item_category_id")
        .select(cycle, "item_category_id", measures.to_double("revenue").alias("sales"))
    )


def label_categories(profile: DataFrame, categories: DataFrame) -> DataFrame:
    """Adds ``item_category_name`` to each row; rows without a category keep NULL."""
    names = categories.select("item_category_id", "item_category_name").dropDuplicates(["item_category_id"])
    return profile.join(names, "item_category_id", "left").select(*profile.columns, "item_category_name")


# Names of the cycles where several stand in one table.
CYCLE_NAMES = {"day_of_week": "day_of_week", "day": "day_of_month", "week_of_year": "week_of_year", "month": "month_of_year"}


def category_seasonal_profiles(rows: DataFrame, known_items: DataFrame, categories: DataFrame) -> DataFrame:
    """The profiles of all four cycles in one table of (cycle, position, item_category_id, sales).

    All cycles come from one table of at most one row per day and category.
    """
    per_day = category_daily_revenue(dated_item_revenue(rows), known_items, categories)
    days = per_day.join(complete_years(daily_revenue(rows)), "record_date", "left_semi")
    places = [
        F.struct(F.lit(CYCLE_NAMES[c]).alias("cycle"), position(F.col("record_date")).alias("position"))
        for c, position in CYCLES.items()
    ]
    return (
        days.select("item_category_id", "revenue", F.inline(F.array(*places)))
        .groupBy("cycle", "position", "item_category_id")
        .agg(measures.to_double(F.sum("revenue")).alias("sales"))
    )

"""Money and statistics expressions.

Money stays ``decimal`` until the last step, so sums are exact whatever the
partitioning, and is turned into ``double`` once, at the output. Ratios divide
two exact sums once, with ``try_divide`` so a zero denominator gives NULL under
ANSI mode too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(price: Column | str = "item_price", units: Column | str = "item_count_day") -> Column:
    """Exact revenue of a fact row, ``price * units``; NULL when either is NULL."""
    return _col(price) * _col(units)


def to_double(c: Column | str) -> Column:
    """An exact decimal turned into the nearest double."""
    return _col(c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(to_double(num), to_double(den))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact sum and a count, as double; NULL for a zero count."""
    return F.try_divide(to_double(total), _col(count).cast("double"))


def variation_from_moments(n: Column | str, s1: Column | str, s2: Column | str) -> Column:
    """Population coefficient of variation from integer moments.

    With ``n`` periods, ``s1 = sum(u)`` and ``s2 = sum(u * u)``, the population
    standard deviation over the mean is ``sqrt(n * s2 - s1 ** 2) / s1``. The
    radicand is computed exactly in ``decimal(38,0)``; the sign of ``s1`` carries
    into the result, so a negative mean gives a negative coefficient, and a
    zero mean (or no period) gives NULL.
    """
    n_, s1_, s2_ = (_col(x).cast("decimal(38,0)") for x in (n, s1, s2))
    radicand = n_ * s2_ - s1_ * s1_
    return F.when(n_ > 0, F.try_divide(F.sqrt(radicand.cast("double")), s1_.cast("double")))


# Additive measures of a fact row. Money is in whole cents: ``revenue`` is a
# bigint for rows of less than 2^31 cents (billions of them fit a bigint sum)
# and ``revenue_wide`` an exact decimal for the rest, so the
# common case sums as plain integers. ``price_sum`` and ``price_wide`` likewise.
MEASURES = ["revenue", "revenue_wide", "units", "price_sum", "price_wide", "price_rows"]
_SAFE_CENTS = 2**31


def measure_columns(cents: Column, units: Column) -> list[Column]:
    """The measure columns of one row from its price in cents and its units."""
    # Prices below the bound can't overflow the product; products below it can't overflow a sum.
    small = F.abs(cents) < _SAFE_CENTS
    safe = F.when(small, F.abs(cents * units.cast("bigint")) < _SAFE_CENTS).otherwise(cents.isNull())
    return [
        F.when(safe, cents * units.cast("bigint")).alias("revenue"),
        F.when(~safe, cents.cast("decimal(20,0)") * units.cast("decimal(10,0)")).alias("revenue_wide"),
        units.alias("units"),
        F.when(small, cents).alias("price_sum"),
        F.when(~small, cents.cast("decimal(20,0)")).alias("price_wide"),
        cents.isNotNull().cast("bigint").alias("price_rows"),
    ]


def revenue_sums() -> list[Column]:
    """Aggregates of measure rows that ``summed_revenue`` turns into exact revenue."""
    return [F.sum("revenue").alias("revenue"), F.sum("revenue_wide").alias("revenue_wide")]


def summed_revenue(long: Column | str = "revenue", wide: Column | str = "revenue_wide") -> Column:
    """Exact money as ``decimal(38,2)`` from summed cents; NULL when both sums are NULL."""
    long, wide = _col(long), _col(wide)
    total = F.coalesce(long.cast("decimal(38,0)"), F.lit(0)) + F.coalesce(wide.cast("decimal(38,0)"), F.lit(0))
    cents = F.lit(0.01).cast("decimal(2,2)")
    return F.when(long.isNull() & wide.isNull(), F.lit(None)).otherwise(
        (total * cents).cast("decimal(38,2)")
    )


def fact_measures(facts: DataFrame) -> DataFrame:
    """Typed fact rows as additive measures, keyed by date and item.

    The measures add up under any grouping, so every analysis can take
    either these row-level measures or any pre-aggregate of them (see
    ``day_item_totals``) and give the same result.
    """
    cents = (F.col("item_price") * 100).cast("bigint")
    return facts.select("record_date", "year", "month", "item_id", *measure_columns(cents, F.col("item_count_day")))


def day_item_totals(measure_rows: DataFrame) -> DataFrame:
    """Measures summed per sale date and item: the shared input of the history reports."""
    return (
        measure_rows.groupBy("record_date", "item_id")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
        .select(
            "record_date",
            F.year("record_date").alias("year"),
            F.month("record_date").alias("month"),
            "item_id",
            *MEASURES,
        )
    )

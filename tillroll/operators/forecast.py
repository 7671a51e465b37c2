"""Demand forecasts for every item at once.

The forecast is an exponentially smoothed mean of an item's monthly units, times
a factor that allows for falling demand. A smoothed mean is a weighted sum whose
weights depend on a month's age only, so one aggregation gives it for all items
and for every smoothing that is tried; no history is walked through item by item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize

#: Weights of the latest month that are tried.
SMOOTHINGS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
#: Factors that are tried with each.
FACTORS = (0.5, 0.7, 0.85, 1.0)


def _best(items: DataFrame, forecast: dict[float, Column], actual: Column) -> tuple[float, float]:
    """The smoothing and factor whose forecasts of ``actual`` have the least absolute error."""
    tries = [(s, f) for s in SMOOTHINGS for f in FACTORS]
    errors = items.agg(*[F.sum(F.abs(f * F.greatest(forecast[s], F.lit(0.0)) - actual)) for s, f in tries]).first()
    return tries[min(range(len(tries)), key=lambda i: (errors[i] or 0.0, i))]


def item_demand(rows: DataFrame) -> DataFrame:
    """Each item's units in the last month, their forecast from earlier months, and next month's forecast.

    ``rows`` are measure rows. An item is forecast when it has a dated row before
    the last month; a NULL item counts as one. Months without units count as 0.
    Each forecast uses the smoothing and factor that would have forecast the month
    before it best, so ``backtest_units`` knows nothing of the last month.
    """
    index = (F.col("year") * 12 + F.col("month")).alias("at")
    months = rows.filter(F.col("year").isNotNull()).groupBy("item_id", index).agg(F.sum("units").alias("units"))
    months = materialize(months)
    last = months.agg(F.max("at")).first()[0] or 0
    age, units = F.lit(last) - F.col("at"), F.coalesce("units", F.lit(0))

    def in_month(back: int) -> Column:
        return F.coalesce(F.sum(F.when(age == back, units)), F.lit(0))

    def smoothed(s: float) -> Column:
        """The forecast of the month before the last, from the months before that."""
        weight = s * F.pow(F.lit(1 - s), age - 2)
        return F.coalesce(F.sum(F.when(age >= 2, units * weight)), F.lit(0.0))

    sums = [smoothed(s).alias(f"s{i}") for i, s in enumerate(SMOOTHINGS)]
    items = months.groupBy("item_id").agg(
        in_month(0).alias("last"), in_month(1).alias("before"), (F.max(age) >= 1).alias("known"), *sums
    )
    items = materialize(items.filter("known"))
    first = {s: F.col(f"s{i}") for i, s in enumerate(SMOOTHINGS)}
    # One month on, the newest month gets its weight and all earlier ones lose some.
    second = {s: first[s] * (1 - s) + F.col("before") * s for s in SMOOTHINGS}
    third = {s: second[s] * (1 - s) + F.col("last") * s for s in SMOOTHINGS}

    def forecast(by: tuple[float, float], means: dict[float, Column]) -> Column:
        return by[1] * F.greatest(means[by[0]], F.lit(0.0))

    return items.select(
        "item_id",
        F.col("last").cast("bigint").alias("actual_units"),
        forecast(_best(items, first, F.col("before")), second).alias("backtest_units"),
        forecast(_best(items, second, F.col("last")), third).alias("next_units"),
    )

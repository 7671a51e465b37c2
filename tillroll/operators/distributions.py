"""Distribution statistics of mean prices: trimming, histograms, summaries, densities.

These are the numbers behind price charts, computed on the cluster. Exact
quantiles use the bucketed ranking in ``tillroll.operators.ranking``, which
never gathers all values in one task; the ``approx`` variants use
``percentile_approx``, a bounded-memory sketch, in a single lazy pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import ranking
from tillroll.sources.storage import materialize

# Relative accuracy parameter of percentile_approx: rank error is about
# count / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def trim_upper_quantile(df: DataFrame, column: str, q: float = 0.95) -> DataFrame:
    """Rows whose ``column`` is at or below its exact ``q`` quantile (linear interpolation).

    The input is written to the checkpoint folder once, so the quantile and
    the filter see the same rows.
    """
    frozen = materialize(df)
    _, quantiles = ranking.exact_quantiles(frozen, column, [q])
    t = quantiles[q]
    if t is None:
        return frozen.filter(F.lit(False))
    return frozen.filter(F.col(column) <= F.lit(t))


def trim_upper_quantile_approx(
    df: DataFrame, column: str, q: float = 0.95, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Rows at or below an approximate ``q`` quantile of ``column``.

    The quantile sketch has bounded memory whatever the number of rows; the
    input is written once so the threshold and the filter see the same rows.
    """
    frozen = materialize(df)
    t = frozen.agg(F.percentile_approx(column, q, accuracy)).first()[0]
    if t is None:
        return frozen.filter(F.lit(False))
    return frozen.filter(F.col(column) <= F.lit(t))


def histogram(df: DataFrame, column: str, width: float) -> DataFrame:
    """Fixed-width bins from the minimum; the last bin also holds its upper edge.

    ``k = max(1, ceil((max - min) / width))`` bins, empty ones included with a
    count of 0. The input is written once; its range is read as two numbers,
    and bin counts are partially aggregated before their shuffle.
    """
    w = float(width)
    spark = df.sparkSession
    values = materialize(df.select(F.col(column).cast("double").alias("_x")).filter(F.col("_x").isNotNull()))
    low, high = values.agg(F.min("_x"), F.max("_x")).first()
    schema = "bin int, bin_start double, bin_end double, count bigint"
    if low is None:
        return spark.createDataFrame([], schema)
    k = max(1, math.ceil((high - low) / w))
    counts = (
        values.select(F.least(F.floor((F.col("_x") - F.lit(low)) / w).cast("int"), F.lit(k - 1)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    bins = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    return (
        bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(low) + F.col("bin") * w).alias("bin_start"),
            (F.lit(low) + F.col("bin") * w + w).alias("bin_end"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


_SUMMARY_QS = (0.25, 0.5, 0.75)


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """A row for each value, and one NULL for each column, so that empty input has its columns too."""
    named = df.sparkSession.createDataFrame([(c, None) for c in columns], "column string, value double")
    return named.unionByName(_values(df, columns))


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_kv")
    ).select("_kv.column", "_kv.value")


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column.

    One pass gives the moments for all columns; quartiles are exact order
    statistics, found for all columns together.
    """
    frozen = materialize(df.select(*columns))
    found = ranking.exact_quantiles_of(frozen, columns, list(_SUMMARY_QS))
    quartiles = {c: own for c, (_, own) in found.items()}

    def pick(q: float):
        expr = F.lit(None).cast("double")
        for c in columns:
            v = quartiles[c][q]
            expr = F.when(F.col("column") == c, F.lit(v).cast("double")).otherwise(expr)
        return expr

    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return (
        _moments(_long(frozen, columns))
        .orderBy(order[F.col("column")])
        .select(
            "column", "count", "mean", "std", "min",
            pick(0.25).alias("p25"), pick(0.5).alias("p50"), pick(0.75).alias("p75"),
            "max",
        )
    )


def describe_approx(df: DataFrame, columns: list[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``describe`` with approximate quartiles; a single lazy aggregation."""
    long = _long(df, columns)
    qs = long.groupBy("column").agg(
        F.percentile_approx("value", list(_SUMMARY_QS), accuracy).alias("_q")
    )
    return _moments(long).join(qs, "column").select(
        "column", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def gaussian_density(
    df: DataFrame, column: str, by: str, grid: int = 200, cut: float = 3.0
) -> DataFrame:
    """Gaussian kernel density of ``column`` per ``by`` group on ``grid`` points.

    Bandwidth is Scott's rule, ``h = s * n ** (-1/5)`` with ``s`` the sample
    deviation; the grid runs from ``min - cut*h`` to ``max + cut*h``, both
    ends included. Groups with fewer than two values or no spread give no
    rows. Each value is expanded to the ``grid`` points of its group and the
    kernel sums are partially aggregated straight away, so the shuffle
    carries ``groups * grid`` rows per task, not ``values * grid``.
    """
    values = df.select(by, F.col(column).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    params = (
        values.groupBy(by)
        .agg(
            F.count("_x").alias("_n"),
            F.stddev_samp("_x").alias("_s"),
            F.min("_x").alias("_lo_x"),
            F.max("_x").alias("_hi_x"),
        )
        .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .withColumn("_lo", F.col("_lo_x") - cut * F.col("_h"))
        .withColumn("_hi", F.col("_hi_x") + cut * F.col("_h"))
        .withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(grid - 1))
    )
    point = F.when(F.col("grid_index") == grid - 1, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("grid_index") * F.col("_step")
    )
    kernel = F.exp(-0.5 * F.pow((F.col("x") - F.col("_x")) / F.col("_h"), 2))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return (
        values.join(params, by)
        .withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
        .withColumn("x", point)
        .groupBy(by, "grid_index")
        .agg(F.first("x").alias("x"), F.sum(kernel).alias("_k"), F.first(norm).alias("_norm"))
        .select(by, F.col("grid_index").cast("int").alias("grid_index"), "x", (F.col("_k") / F.col("_norm")).alias("density"))
        .orderBy(by, "grid_index")
    )

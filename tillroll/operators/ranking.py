"""Order statistics that stay distributed: running sums from the top and exact quantiles.

A plain ``Window.orderBy`` without ``partitionBy`` sorts every row in one
task. Both operators here instead range-partition the values into buckets of
bounded size, each a window partition of its own. Per-bucket totals form a
table of one row per ``ROWS_PER_BUCKET`` values, whose prefix sums are
broadcast back as offsets.

Ties are collapsed first (one row per distinct value with its total), so a
value shared by a third of all rows is one row in its bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize

# Most values per window partition, about.
ROWS_PER_BUCKET = 250_000


def in_buckets(
    values: DataFrame, columns: str | list[str], n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """``values`` with ``_bucket``, which numbers ranges of ``columns`` in ascending order.

    The rows are stored with their bucket, so that it stays the same in every
    later read. Each value of ``columns`` occurs once and none is NULL.
    """
    columns = [columns] if isinstance(columns, str) else columns
    buckets = math.ceil(n_rows / max(1, rows_per_bucket))
    if buckets <= 1:
        return values.withColumn("_bucket", F.lit(0))
    return materialize(values.repartitionByRange(buckets, *columns).withColumn("_bucket", F.spark_partition_id()))


def running_total_from_top(
    df: DataFrame,
    value: str,
    out: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    n_rows: int | None = None,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over every row whose value is at least this one's.

    Rows with equal values share one result that includes all of them, as a
    ``RANGE`` frame ordered by ``value`` descending would give. Rows with a
    NULL value get NULL. ``df`` should be materialized. ``n_rows``, the
    number of non-NULL values, is counted when not given.
    """
    non_null = df.filter(F.col(value).isNotNull())
    if n_rows is None:
        n_rows = non_null.count()
    ties = non_null.groupBy(value).agg(F.sum(value).alias("_tie_total"))
    bucketed = in_buckets(ties, value, n_rows, rows_per_bucket)
    per_bucket = bucketed.groupBy("_bucket").agg(F.sum("_tie_total").alias("_bucket_total"))
    above = per_bucket.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_above"),
    )
    within = Window.partitionBy("_bucket").orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = (
        bucketed.withColumn("_within", F.sum("_tie_total").over(within))
        .join(F.broadcast(above), "_bucket")
        .select(value, (F.col("_above") + F.col("_within")).alias(out))
    )
    return df.join(running, value, "left")


def running_totals_by_group(
    df: DataFrame, group: str, value: str, out: str, n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """As ``running_total_from_top``, for all values of ``group`` at once.

    Buckets are ranges of group and value together, so a large group spreads
    over many of them and small ones share one; there is no pass for each group.
    ``df`` should be materialized; ``n_rows`` counts its non-NULL values.
    """
    ties = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum(value).alias("_tie_total"))
    bucketed = in_buckets(ties, [group, value], n_rows, rows_per_bucket)
    # One row for each group in each bucket, which is small: a bucket holds many rows.
    per_bucket = bucketed.groupBy(group, "_bucket").agg(F.sum("_tie_total").alias("_bucket_total"))
    higher = Window.partitionBy(group).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bucket.select(
        group, "_bucket", F.coalesce(F.sum("_bucket_total").over(higher), F.lit(0)).alias("_above")
    )
    within = Window.partitionBy("_bucket", group).orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = (
        bucketed.withColumn("_within", F.sum("_tie_total").over(within))
        .join(above, ["_bucket", group])
        .select(group, value, (F.col("_above") + F.col("_within")).alias(out))
    )
    return df.join(running, [group, value], "left")


def exact_quantiles(
    df: DataFrame, column: str, qs: list[float], rows_per_bucket: int = ROWS_PER_BUCKET
) -> tuple[int, dict[float, float | None]]:
    """(count, {q: quantile}) of the non-NULL values of one column; see ``exact_quantiles_of``."""
    return exact_quantiles_of(df, [column], qs, rows_per_bucket)[column]


def exact_quantiles_of(
    df: DataFrame, columns: list[str], qs: list[float], rows_per_bucket: int = ROWS_PER_BUCKET
) -> dict[str, tuple[int, dict[float, float | None]]]:
    """{column: (count, {q: quantile})} of the non-NULL values of each column, exactly.

    Quantiles interpolate linearly between the sorted values at positions
    ``floor(q * (n - 1))`` and the next one. All columns are partitioned into
    buckets together, so the number of jobs doesn't grow with them. Only the
    buckets holding those positions are ranked, and only within themselves; the
    driver receives the bucket counts and at most two values per quantile. ``df``
    should be materialized.
    """
    pairs = [F.struct(F.lit(i).alias("_of"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)]
    values = df.select(F.inline(F.array(*pairs))).filter(F.col("_v").isNotNull())
    counted = values.groupBy("_of", "_v").agg(F.count(F.lit(1)).alias("_c"))
    bucketed = in_buckets(counted, ["_of", "_v"], values.count(), rows_per_bucket)
    sizes: dict[int, list[tuple[int, int]]] = {i: [] for i in range(len(columns))}
    for of, bucket, n in sorted(map(tuple, bucketed.groupBy("_of", "_bucket").agg(F.sum("_c")).collect())):
        sizes[of].append((bucket, n))

    # The positions wanted of each column, and the buckets that hold them with the values before each.
    totals = {of: sum(n for _, n in own) for of, own in sizes.items()}
    ranks = {of: set() for of in sizes}
    for of, n in totals.items():
        for q in qs if n else []:
            low = math.floor(q * (n - 1))
            ranks[of] |= {low, min(low + 1, n - 1)}
    starts = {}
    for of, own in sizes.items():
        before = 0
        for bucket, n in own:
            if any(before <= r < before + n for r in ranks[of]):
                starts[of, bucket] = before
            before += n
    held: dict[int, list[tuple[int, int, float]]] = {of: [] for of in sizes}
    if starts:
        before = F.create_map(*[x for (of, b), n in starts.items() for x in (F.lit(f"{of}/{b}"), F.lit(n))])
        window = Window.partitionBy("_bucket", "_of").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = bucketed.withColumn("_before", before[F.concat_ws("/", "_of", "_bucket")]).filter("_before IS NOT NULL")
        ranked = ranked.withColumn("_end", F.col("_before") + F.sum("_c").over(window))
        start = F.col("_end") - F.col("_c")
        hit = F.lit(False)
        for of, own in ranks.items():
            for r in own:
                hit |= (F.col("_of") == of) & (start <= r) & (F.col("_end") > r)
        for row in ranked.filter(hit).select("_of", start.alias("_start"), "_end", "_v").collect():
            held[row["_of"]].append((row["_start"], row["_end"], row["_v"]))

    def quantile(of: int, q: float) -> float | None:
        n = totals[of]
        if not n:
            return None
        place = q * (n - 1)
        low = math.floor(place)
        at = {r: next(v for s, e, v in held[of] if s <= r < e) for r in {low, min(low + 1, n - 1)}}
        return at[low] if place == low else at[low] + (place - low) * (at[low + 1] - at[low])

    return {c: (totals[i], {q: quantile(i, q) for q in qs}) for i, c in enumerate(columns)}

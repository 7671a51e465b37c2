"""Clusters of vectors around centroids, in whole numbers.

Components become small integers, so a dimension takes few different values.
For these, the squared difference to every centroid is tabulated once a batch;
a vector's distances are then looked up and summed, without any multiplication.
All results are exact and don't depend on how the vectors are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize

#: Up to this size of a component, squared distances over 64 dimensions fit 64 bits.
_MOST = 2**27


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, parts): ``floor(scale * x)`` of each component, for the usable vectors."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), dims))
            # Missing components read as NaN.
            x = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            with np.errstate(over="ignore"):
                x = np.floor(scale * x)
            usable = (np.abs(x) < _MOST).all(axis=1)
            parts = pa.array(x[usable].astype(np.int32).ravel())
            ends = pa.array(np.arange(0, len(parts) + 1, dims, dtype=np.int32))
            ids = batch["vec_id"].filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, parts)], names=["vec_id", "parts"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(quantise, "vec_id long, parts array<int>")


def distances(parts: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``parts`` to each centroid, from tables of squared differences."""
    out = np.zeros((len(parts), len(centroids)), np.int64)
    for own, centres in zip(parts.T, centroids.T):
        low, span = int(own.min()), int(own.max()) - int(own.min()) + 1
        if span <= len(own):
            values, at = np.arange(low, low + span), own - low
        else:
            values, at = np.unique(own, return_inverse=True)
        out += ((values[:, None] - centres) ** 2)[at]
    return out


def _rows(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch["parts"].flatten().to_numpy().reshape(-1, dims).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: rounded-down means of their vectors; empty ones stay."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = _rows(batch, dims)
                nearest = distances(parts, centroids).argmin(axis=1)
                np.add.at(total, nearest, parts)
                count += np.bincount(nearest, minlength=k)
        cluster, dim = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
        columns = [cluster, dim, total[cluster, dim], count[cluster]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "dim", "total", "n"])

    parts = vectors.mapInArrow(sums, "cluster long, dim long, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    out = centroids.copy()
    for r in parts.groupBy("cluster", "dim").agg(*exact).collect():  # k * dims rows
        out[r.cluster, r.dim] = int(r.total) // int(r.n)
    return out


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of each vector's nearest centroid; of equally near ones, the first."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = distances(_rows(batch, centroids.shape[1]), centroids)
                near = [pa.array(far.argmin(axis=1).astype(np.int32)), pa.array(far.min(axis=1))]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], *near], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: str = "1"
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance, cluster_inertia, inertia) for each usable vector, and the centroids.

    ``vectors`` has vec_id and embedding. A vector is usable with exactly
    ``dims`` components, none null, infinite, NaN or so large that ``scale``
    times it reaches 2^27; others give no row. The first centroids are the ``k``
    vectors with the smallest SHA-256 of ``seed:vec_id``; with fewer vectors
    there are fewer centroids, with none the result is empty. Rows with equal
    vec_ids are vectors of their own; those with a null vec_id take part, but
    only become first centroids when others run out. Inertia is the sum of
    squared distances over a cluster or over all. Other columns are ignored.
    """
    whole = materialize(whole_vectors(vectors, dims, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "parts").select("parts").limit(k).collect()
    centroids = np.array([r.parts for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        nothing = [F.lit(0).cast("long").alias(c) for c in ("cluster_inertia", "inertia")]
        return whole.selectExpr("vec_id", "0 AS cluster", "0L AS distance").select("*", *nothing), centroids
    for _ in range(rounds):
        centroids = _moved(whole, centroids)
    assigned = materialize(_assigned(whole, centroids))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()
    inertia = {r.cluster: int(r.d) for r in sums}  # k rows
    by_cluster = F.array(*[F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centroids))])
    return assigned.select(
        "*",
        F.element_at(by_cluster, F.col("cluster") + 1).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
    ), centroids

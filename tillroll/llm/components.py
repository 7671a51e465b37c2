"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import discard, free_shuffles, materialize


#: About so many edges make a task; a graph of fewer needs no shuffle at all.
EDGES_PER_TASK = 200_000


def components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in ``links`` (a, b); a component is named by its smallest id.

    Alternating large and small stars: each round ties all neighbours of an id
    to the smallest one near it, first those above the id, then those below.
    The number of rounds grows with the logarithm of the longest path. Minima
    are pre-aggregated, so an id with very many links is no bottleneck. Links
    with a null end and links of an id to itself are ignored. What a round
    replaces is removed at once; the result is stored, for the caller to discard.
    """
    links = links.where("a != b")  # also drops links with a null end
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.distinct())
    n_edges, before = edges.count(), None
    while True:
        # Rounds are many and edges few beside the texts, so tasks are sized by their number.
        tasks = 1 + n_edges // EDGES_PER_TASK
        both = edges.union(edges.select("b", "a")).coalesce(tasks)
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges, old = materialize(small.union(nearest).coalesce(tasks).distinct()), edges
        discard(old)
        free_shuffles(edges.sparkSession)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        n_edges, before = after[0], after
    named = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    named = named.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
    stored = materialize(named)
    discard(edges)
    return stored

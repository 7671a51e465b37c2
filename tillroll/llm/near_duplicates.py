"""Near-duplicate documents, by a multi-index Hamming join of MinHash signatures.

A signature holds the lowest eight bits of 48 MinHash values in eight chunks of
six. Signatures that differ in up to 15 places have a chunk with one difference
at most (pigeonhole), so each signature is listed once for every place left out
of every chunk, and two that are so close always meet under a common key.

A group of n similar documents would meet in n * n / 2 pairs. Only their links
matter, so documents of a key are first compared with one of them, in a few
rounds; after each, documents that are already connected need no comparison.
What is still apart under a common key is then paired by its rarest shingles,
which loses no link. Links are confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.components import components
from tillroll.sources.storage import discard, free_shuffles, materialize

CHUNKS, PLACES = 8, 6

_PROFILE = "doc_id long, version long, n_shingles long, set_a long, set_b long, keys array<long>"
_SEEDS = words.mix(np.arange(1, CHUNKS * PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 48 bytes for each non-empty set of hashes: MinHash values' top eight bits."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    flat = np.concatenate(sets)
    out = np.empty((len(sets), len(_SEEDS)), np.uint8)
    for i, seed in enumerate(_SEEDS):
        spread = flat * seed
        spread ^= spread >> np.uint64(32)
        spread *= seed
        least = np.minimum.reduceat(spread, starts)
        out[:, i] = words.mix(least) >> np.uint64(56)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """The 48 keys of each signature: every chunk with each of its places left out."""
    chunks = signature.reshape(-1, CHUNKS, PLACES).astype(np.uint64)
    keys = np.empty((len(signature), CHUNKS, PLACES), np.uint64)
    for left_out in range(PLACES):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(PLACES) + np.uint64(left_out)
        key = np.broadcast_to(key, (len(signature), CHUNKS))
        for place in range(PLACES):
            if place != left_out:
                key = (key << np.uint64(8)) | chunks[:, :, place]
        keys[:, :, left_out] = words.mix(key)
    return keys.reshape(len(signature), -1)


def _profiles(docs: DataFrame, shingle: int) -> DataFrame:
    """Set size, a 128-bit name of the set and keys of each document."""

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = words.WordHashes()
        for f in frames:
            for a in range(0, len(f), 512):
                own = f.iloc[a : a + 512]
                sets = [words.shingles(hashes.of(t), shingle) for t in own["text"]]
                full = np.flatnonzero([len(s) > 0 for s in sets])
                named = np.zeros((len(sets), 2), np.int64)
                keys = [None] * len(sets)
                if len(full):
                    for i in full:
                        named[i] = np.frombuffer(xxhash.xxh3_128_digest(sets[i].tobytes()), "<i8")
                    for i, k in zip(full, chunk_keys(signatures([sets[i] for i in full])).view(np.int64)):
                        keys[i] = k
                yield pd.DataFrame(
                    {
                        "doc_id": own["doc_id"].to_numpy(),
                        "version": own["version"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_a": named[:, 0],
                        "set_b": named[:, 1],
                        "keys": keys,
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    return rows.mapInPandas(profile, _PROFILE)


def _sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The full shingle sets (id, shingles) of the wanted documents."""

    @F.pandas_udf("array<long>")
    def shingled(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = words.WordHashes()
        for texts in frames:
            yield pd.Series([words.shingles(hashes.of(t), shingle).view(np.int64) for t in texts], dtype=object)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"), "text")
    own = texts.join(wanted, "id", "left_semi").dropDuplicates(["id", "version"])
    return own.select("id", shingled("text").alias("shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share ``percent`` of their union or more."""
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    met = pairs.join(a, "a").join(b, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return met.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _alike(m: Column, n: Column, percent: int) -> Column:
    """Whether sets of m and n shingles can share ``percent`` of their union."""
    return 100 * F.least(m, n) >= percent * F.greatest(m, n)


def _pairs_by_rare_shingles(apart: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(a, b) of all ids in ``apart`` that may be linked though no links connect them yet, and what they are read from.

    All sets are read in one order, rarest shingle first. Behind the first
    shingle that two sets share, each must have room for all others that they
    need to share. A text with many words of its own runs out of room before it
    meets anything common, so a large group of such texts forms few pairs.
    """
    ids = apart.groupBy("id").agg(F.min("component").alias("component"))
    own = ["id", "component", "version", "size"]  # rows with equal ids can have different sets
    left = sets.join(ids, "id").withColumn("version", F.xxhash64("shingles")).withColumn("size", F.size("shingles"))
    listed = left.select(*own, F.explode("shingles").alias("shingle"))
    seen = listed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    held = F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("held")
    ranked = listed.join(seen, "shingle").groupBy(*own).agg(held)
    # Shingles that no other set has come first and need no rows.
    room = F.size("held")
    reach = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - (F.col("size") - room)
    front = F.posexplode(F.slice("held", 1, F.greatest(F.lit(0), reach))).alias("place", "at")
    front = ranked.select("id", "component", "size", room.alias("room"), front)
    front = front.select("id", "component", "size", (F.col("room") - F.col("place")).alias("room"), "at.shingle")
    front = materialize(front)
    # Most ids of a frequent shingle are connected already; only the others look for partners.
    usual = F.max_by("component", F.xxhash64("id")).alias("usual")
    mixed = front.groupBy("shingle").agg(F.min("component").alias("m"), F.max("component").alias("n"), usual)
    seeking = front.join(mixed.where("m < n").select("shingle", "usual"), "shingle").where("component != usual")
    enough = (100 + percent) * F.least("a.room", "b.room") >= percent * (F.col("a.size") + F.col("b.size"))
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & enough
    pairs = seeking.alias("a").join(front.alias("b"), met)
    return pairs.select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")), front


def connect(members: DataFrame, sets: DataFrame, percent: int, rounds: int = 3) -> DataFrame:
    """(id, component) of all ids that confirmed links connect.

    ``members`` (key, id, n_shingles, n_met) lists ids under the keys that may
    join them, with the number of ids that each key has; ``sets`` (id,
    shingles) describes them. Once all ids of a key are connected, the key is
    done with. The result is stored; what each round replaces is removed.
    """
    links = known = apart = None
    # The text that others were made from meets them most often, and is closer to each than they are to each other.
    company = members.groupBy("id").agg(F.sum("n_met").alias("company"))
    members = members.drop("n_met").join(company, "id")
    for turn in range(rounds + 1):
        if known is None:
            named = members.withColumn("component", F.col("id"))
        else:
            named = members.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
        # One id meets the others of its key: first the one with the most company, then any, by a hash.
        order = F.struct(F.col("company") if turn == 0 else F.lit(0), F.xxhash64(F.lit(turn), "id"))
        picked = F.max_by(F.struct("id", "n_shingles", "component"), order).alias("picked")
        split = named.groupBy("key").agg(F.min("component").alias("m"), F.max("component").alias("n"), picked)
        used = [x for x in (apart, known) if x is not None]
        apart = materialize(named.join(split.where("m < n").select("key", "picked"), "key"))
        discard(*used)
        used = []
        members = apart.select("key", "id", "n_shingles", "company")
        if turn < rounds:
            pairs = apart.where("component != picked.component")
            pairs = pairs.where(_alike(F.col("n_shingles"), F.col("picked.n_shingles"), percent))
            pairs = pairs.select(F.greatest("id", "picked.id").alias("a"), F.least("id", "picked.id").alias("b"))
        else:
            pairs, front = _pairs_by_rare_shingles(apart, sets, percent)
            used = [apart, front]
        found = _confirmed(pairs.distinct(), sets, percent)
        if links is not None:
            found, used = links.union(found), [*used, links]
        links = materialize(found)
        discard(*used)
        known = components(links)
        found = pairs = named = split = front = None
        free_shuffles(known.sparkSession)
    discard(links)
    return known


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, rounds: int = 3) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, version) for each row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``shingle``-word runs share
    ``percent`` of their union or more. ``component_id`` is the smallest doc_id
    that links lead to; ``kept`` marks that document. Words are runs of
    anything but ASCII white space, with A-Z as a-z. A document with fewer
    words has them all as its one run; a null or blank text has none and is
    linked with nothing. Rows with a null doc_id are linked with nothing and
    kept. Rows with equal doc_ids are each judged by their own text, of which
    ``version`` is the ``xxhash64``. Other columns are ignored.
    """
    profiles = materialize(_profiles(docs, shingle))
    full = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one class, which its smallest document stands for.
    head = F.min_by(F.struct(F.col("doc_id").alias("id"), "n_shingles", "keys"), "doc_id")
    classes = materialize(full.groupBy("set_a", "set_b").agg(head.alias("head")))
    heads = classes.select("head.*")
    keyed = heads.select(F.explode("keys").alias("key"), "id", "n_shingles")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n_met")).where("n_met > 1")
    members = materialize(keyed.join(shared, "key"))
    sets = materialize(_sets(docs, members.select("id").distinct(), shingle))
    known = connect(members, sets, percent, rounds)
    discard(members, sets)

    named = classes.select("set_a", "set_b", F.col("head.id").alias("id")).join(known, "id", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    out = profiles.select("doc_id", "version", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == component, F.lit(True))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), "version")

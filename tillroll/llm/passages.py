"""Passages that several documents share, also inside running text.

Of every seven neighbouring runs of six words, the one with the lowest hash is a
fingerprint. The choice depends on these words only, so two documents that have
twelve words in a row in common also have a fingerprint in common. Each
fingerprint is compared with its first document, so a large group of copies
needs no more comparisons than it has members. From there a match is extended
word by word to the whole stretch that both documents have, also over edits.
Where the first document has other words around the fingerprint, the twelve-word
windows on it that stay unmatched are looked up whole, in all other documents.
Shorter lines are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.sources.storage import free_shuffles, fresh_dir, remove_folder

#: Words of a fingerprint, and neighbouring runs of which one at least is a fingerprint.
RUN, CHOICE = 6, 7
#: Every run of so many words that two documents share is found.
SURE = RUN + CHOICE - 1
#: Words read on either side of matched fingerprints, and the longest part of a match compared at once.
_MARGIN, _BLOCK = SURE + 4, 256

_UNIT = "doc_id long, at int, n_words int, name long"
_SLICE = "doc_id long, at int, n_words int, codes binary"
_WINDOW = "doc_id long, at int, name long"
_MATCH = "doc_id long, at int, n_words int, edits int, first_doc long, first_at int, first_words int, whole boolean"
_FACTORS = words.mix(np.arange(1, SURE + 1, dtype=np.uint64)) | np.uint64(1)


class Match(NamedTuple):
    """Words ``a`` to ``b`` of a text that are words ``c`` to ``d`` of another, but for ``edits``."""

    a: int
    b: int
    c: int
    d: int
    edits: int = 0
    whole: bool = False  # a whole line


def _run_hashes(coded: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    n = max(0, len(coded) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS[:size]):
        runs += coded[i : i + n] * factor
    return words.mix(runs)


def fingerprints(coded: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the fingerprints of texts that follow each other and end at ``ends``."""
    n = len(coded) - RUN + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    top = np.iinfo(np.uint64).max
    runs = _run_hashes(coded, RUN)
    for i in range(1, RUN):  # these reach into the next text
        over = ends - i
        runs[over[(over >= 0) & (over < n)]] = top
    padded = np.pad(runs, CHOICE - 1, constant_values=top)
    lowest = padded[: n + CHOICE - 1].copy()
    for i in range(1, CHOICE):
        np.minimum(lowest, padded[i : i + n + CHOICE - 1], out=lowest)
    highest = lowest[:n].copy()
    for i in range(1, CHOICE):
        np.maximum(highest, lowest[i : i + n], out=highest)
    at = np.flatnonzero((highest == runs) & (runs != top))
    return at, runs[at]


def _short_lines(text: str, coded: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first word, words, name) of each line too short to be sure of a fingerprint."""
    first = 0
    for line in text.encode().split(b"\n"):
        n = len(line.split())
        if 0 < n < SURE:
            yield first, n, xxhash.xxh3_64_intdigest(coded[first : first + n].tobytes()) - (1 << 63)
        first += n


def _units(docs: DataFrame) -> DataFrame:
    """All fingerprints (with 0 words) and short lines of the documents."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = words.WordHashes()
        for frame in frames:
            for begin in range(0, len(frame), 200):
                own = frame.iloc[begin : begin + 200]
                coded = [hashes.of(t) for t in own["text"]]
                ids, ends = own["doc_id"].to_numpy(), np.cumsum([len(c) for c in coded])
                at, names = fingerprints(np.concatenate(coded), ends)
                of = np.searchsorted(ends, at, side="right")
                starts = ends - [len(c) for c in coded]
                yield pd.DataFrame({"doc_id": ids[of], "at": at - starts[of], "n_words": 0, "name": names.view(np.int64)})
                lines = [(i, *x) for i, t, c in zip(ids, own["text"], coded) if t for x in _short_lines(t, c)]
                yield pd.DataFrame(lines, columns=["doc_id", "at", "n_words", "name"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(cut, _UNIT)


def _slices(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of each stretch in ``wanted`` (doc_id, at, n_words), four bytes each; 0 before a text's start."""
    places = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("at", "n_words")).alias("places"))

    def sliced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = words.WordHashes()
        for f in frames:
            found = []
            for doc, text, stretches in zip(f["doc_id"], f["text"], f["places"]):
                coded = np.maximum(hashes.of(text).astype(np.uint32), 1)
                for x in stretches:
                    a, n = x["at"], x["n_words"]
                    found.append((doc, a, n, bytes(4 * max(0, -a)) + coded[max(0, a) : a + n].tobytes()))
            yield pd.DataFrame(found, columns=["doc_id", "at", "n_words", "codes"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id")
    return texts.mapInPandas(sliced, _SLICE)


def equal_runs(own: np.ndarray, other: np.ndarray, a: int, c: int, least: int = 3) -> list[Match]:
    """Runs of ``least`` or more words that are equal at the same place; the texts start at a and c."""
    n = min(len(own), len(other))
    same = (own[:n] == other[:n]) & (own[:n] > 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    return [Match(a + i, a + j, c + i, c + j) for i, j in edges.reshape(-1, 2).tolist() if j - i >= least]


def join_matches(matches: list[Match], most_edits: float) -> list[Match]:
    """Join matches that follow each other in both texts with few edits between them.

    What lies between two matches may be no longer than either, and the edits
    of the whole no more than ``most_edits`` of its words.
    """
    # First those without insertions before them, then over insertions.
    for order in (lambda m: (m.c - m.a, m.a), lambda m: (m.a, m.c)):
        joined: list[Match] = []
        for m in sorted(matches, key=order):
            if joined:
                x = joined[-1]
                b, d = max(x.b, m.b), max(x.d, m.d)
                between = max(m.a - x.b, m.c - x.d, abs((m.c - m.a) - (x.d - x.b)))
                edits = x.edits + m.edits + max(0, between)
                follows = m.a >= x.a and m.c >= x.c
                if follows and between <= min(x.b - x.a, m.b - m.a) and edits <= most_edits * (b - x.a):
                    joined[-1] = Match(x.a, b, x.c, d, edits, x.whole or m.whole)
                    continue
            joined.append(m)
        matches = joined
    return matches


def _compared(pairs: DataFrame, most_edits: float) -> DataFrame:
    """Matches between the stretches of each pair."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for doc, at, codes, other, place, there in f[f["doc_id"] != f["first_doc"]].itertuples(index=False, name=None):
                runs = equal_runs(np.frombuffer(codes, np.uint32), np.frombuffer(there, np.uint32), at, place)
                for m in join_matches(runs, most_edits):
                    if m.b - m.a >= RUN:
                        found.append((doc, m.a, m.b - m.a, m.edits, other, m.c, m.d - m.c, False))
            yield pd.DataFrame(found, columns=_columns(_MATCH))

    return pairs.select("doc_id", "at", "codes", "first_doc", "first_at", "first_codes").mapInPandas(compare, _MATCH)


def unmatched_windows(own: list[bytes], other: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretches, places, hashes) of windows of ``SURE`` words on the fingerprints of ``own`` that differ in ``other``.

    Each stretch starts ``_MARGIN`` words before its first fingerprint, with 0 where its text hasn't begun.
    """
    flat = np.frombuffer(b"".join(own), np.uint32)
    there = np.frombuffer(b"".join(t[: len(x)].ljust(len(x), b"\0") for x, t in zip(own, other)), np.uint32)
    sizes = np.array([len(x) // 4 for x in own], np.int64)
    starts = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(own)), sizes)[: max(0, len(flat) - SURE + 1)]
    place = np.arange(len(of)) - starts[of]

    def none_in_window(marked: np.ndarray) -> np.ndarray:
        count = np.concatenate([[0], np.cumsum(marked)])
        return count[SURE:] == count[:-SURE]

    chosen = (place > _MARGIN - CHOICE) & (place + SURE <= sizes[of])
    if len(of):
        chosen &= none_in_window(flat == 0) & ~none_in_window(flat != there)
    return of[chosen], place[chosen], _run_hashes(flat.astype(np.uint64), SURE)[chosen]


def _unmatched(pairs: DataFrame) -> DataFrame:
    """The windows on shared fingerprints that the fingerprint's first document doesn't have there."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for begin in range(0, len(f), 5000):
                part = f.iloc[begin : begin + 5000]
                # The last window starts at the last fingerprint.
                own = [c[: 4 * (n - _MARGIN + CHOICE - 1)] for c, n in zip(part["codes"], part["n_words"])]
                of, place, names = unmatched_windows(own, part["first_codes"].tolist())
                docs, at = part["doc_id"].to_numpy()[of], part["at"].to_numpy()[of] + place
                yield pd.DataFrame({"doc_id": docs, "at": at, "name": names.view(np.int64)}).drop_duplicates()

    return pairs.select("doc_id", "at", "n_words", "codes", "first_codes").mapInPandas(search, _WINDOW)


def _columns(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _whole(matches: DataFrame, most_edits: float) -> DataFrame:
    """Each document's matches joined, without those that are part of others."""
    held = F.collect_set(F.struct("first_doc", "at", "n_words", "first_at", "first_words", "edits", "whole"))

    def settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for doc, own in zip(f["doc_id"], f["held"]):
                by_first: dict[int, list[Match]] = {}
                for x in own:
                    a, c = x["at"], x["first_at"]
                    m = Match(a, a + x["n_words"], c, c + x["first_words"], x["edits"], x["whole"])
                    by_first.setdefault(x["first_doc"], []).append(m)
                every = [(m, first) for first, ms in by_first.items() for m in join_matches(ms, most_edits)]
                every = [(m, first) for m, first in every if m.whole or m.b - m.a - m.edits >= SURE]
                reached = -1
                for m, first in sorted(every, key=lambda x: (x[0].a, -x[0].b, x[1], x[0].c)):
                    if m.b > reached:
                        reached = m.b
                        found.append((doc, m.a, m.b - m.a, m.edits, first, m.c, m.d - m.c, m.whole))
            yield pd.DataFrame(found, columns=_columns(_MATCH))

    return matches.groupBy("doc_id").agg(held.alias("held")).mapInPandas(settle, _MATCH)


def _sources(matches: DataFrame) -> DataFrame:
    """For each stretch that was copied: the stretch of all copies that overlap it."""
    schema = "first_doc long, first_at int, first_words int, from_word int, from_words int"

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for doc, held in zip(f["first_doc"], f["held"]):
                group, reached = [], -1
                for a, n in [*sorted((x["first_at"], x["first_words"]) for x in held), (None, 0)]:
                    if group and (a is None or a >= reached):
                        found += [(doc, *x, group[0][0], reached - group[0][0]) for x in group]
                        group, reached = [], -1
                    if a is not None:
                        group.append((a, n))
                        reached = max(reached, a + n)
            yield pd.DataFrame(found, columns=_columns(schema))

    held = F.collect_set(F.struct("first_at", "first_words")).alias("held")
    return matches.groupBy("first_doc").agg(held).mapInPandas(merge, schema)


def shared_passages(docs: DataFrame, most_edits: float = 0.2) -> DataFrame:
    """(doc_id, first_word, n_words, cluster, removed) of passages that other documents have too.

    Found are all runs of ``SURE`` words or more that two documents share, and
    whole lines of any length. A passage goes on over words that were changed,
    added or left out, as long as they are ``most_edits`` of its words or fewer.
    A cluster holds a passage of the smallest doc_id that has it, and its copies
    in other documents, which are marked ``removed``. A document's passages can
    overlap when they come from several others. Words are runs of anything but
    ASCII white space, with A-Z as a-z, counted from 0. Rows with a null doc_id
    or without words have no passages; rows with equal doc_id are one document.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "fingerprints")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def done_with(*names: str) -> None:
        """Each step is removed as soon as the next ones are stored."""
        for name in names:
            remove_folder(spark, f"{folder}/{name}")
        free_shuffles(spark)

    units = stored("units", _units(docs))
    own = ["name", "n_words"]
    seen = units.groupBy(*own).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    # Most fingerprints are of one document only.
    seen = stored("seen", seen.where("first_doc < last_doc").drop("last_doc"))
    free_shuffles(spark)
    met = stored("met", units.join(seen, own))
    done_with("units", "seen")
    firsts = met.where("doc_id = first_doc").groupBy(*own).agg(F.min("at").alias("first_at"))
    # Other places of a fingerprint in its first document are compared too, as what stands there may differ.
    hits = met.join(firsts, own).where("doc_id > first_doc OR (n_words = 0 AND at > first_at)")
    hits = stored("hits", hits.drop("name"))
    done_with("met")

    ahead = F.col("first_at") - F.col("at")
    near = hits.where("n_words = 0").groupBy("doc_id", "first_doc", ahead.alias("ahead"), F.floor(F.col("at") / _BLOCK))
    near = near.agg(F.min("at").alias("a"), F.max("at").alias("b"))
    near = near.withColumn("at", F.col("a") - _MARGIN).withColumn("n_words", F.col("b") - F.col("at") + RUN + _MARGIN)
    near = near.select("doc_id", "at", "n_words", "first_doc", (F.col("at") + F.col("ahead")).alias("first_at"))
    near = stored("near", near)
    theirs = near.select(F.col("first_doc").alias("doc_id"), F.col("first_at").alias("at"), "n_words")
    slices = stored("slices", _slices(docs, near.select("doc_id", "at", "n_words").union(theirs)))
    free_shuffles(spark)
    there = slices.toDF("first_doc", "first_at", "n_words", "first_codes")
    pairs = near.join(slices, ["doc_id", "at", "n_words"]).join(there, ["first_doc", "first_at", "n_words"])
    lines = hits.where("n_words > 0").select(
        "doc_id", "at", "n_words", F.lit(0).alias("edits"), "first_doc", "first_at",
        F.col("n_words").alias("first_words"), F.lit(True).alias("whole"),
    )
    windows = stored("windows", _unmatched(pairs))
    first = F.min(F.struct("doc_id", "at")).alias("first")
    held = windows.groupBy("name").agg(first, F.max("doc_id").alias("last")).where("first.doc_id < last")
    # Equal windows that overlap make up the whole stretch, so they need no further comparison.
    others = windows.join(held, "name").where("doc_id > first.doc_id").select(
        "doc_id", "at", F.lit(SURE).alias("n_words"), F.lit(0).alias("edits"), F.col("first.doc_id").alias("first_doc"),
        F.col("first.at").alias("first_at"), F.lit(SURE).alias("first_words"), F.lit(False).alias("whole"),
    )
    found = _compared(pairs, most_edits).union(lines).union(others)
    matches = stored("matches", _whole(found, most_edits))
    done_with("hits", "near", "slices", "windows")

    known = matches.join(_sources(matches), ["first_doc", "first_at", "first_words"])
    cluster = F.xxhash64("first_doc", "from_word").alias("cluster")
    copies = known.select("doc_id", F.col("at").alias("first_word"), "n_words", cluster, F.lit(True).alias("removed"))
    kept = known.select(
        F.col("first_doc").alias("doc_id"), F.col("from_word").alias("first_word"),
        F.col("from_words").alias("n_words"), cluster, F.lit(False).alias("removed"),
    )
    return copies.union(kept.distinct())

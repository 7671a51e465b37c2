"""Dropping lines that many documents repeat.

A line's hash and place are range-partitioned by hash and sorted by document
and position, so each task streams over whole groups of equal lines. A group
that reaches over several tasks is settled with a short note on each task's
first and last group, so no line is too common. What comes back for a document
is a compressed bitmap of the lines it keeps, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize

#: A document whose id is null counts as one with this id.
_NO_ID = np.iinfo(np.int64).min

_LINE = "hash_a long, hash_b long, doc long, version long, line int"
_EDGE = "part int, last boolean, hash_a long, hash_b long, docs array<long>"
_DROPPED = "doc long, version long, line int"


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line whose key has ``min_chars`` code points or more.

    The key is the line without ASCII white space at its ends, with A-Z as a-z.
    ``version`` is a hash of the whole text: it tells rows with the same doc_id
    and other texts apart.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, doc, version, line = [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                if not text or len(text) < min_chars:
                    continue
                before = len(found)
                for at, raw in enumerate(text.encode().split(b"\n")):
                    key = raw.strip()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        found.append(xxhash.xxh3_128_digest(key.lower()))
                        line.append(at)
                doc += [i] * (len(found) - before)
            hashes = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            at = pa.array(doc, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[:, 0]),
                    pa.array(hashes[:, 1]),
                    batch["doc_id"].take(at),
                    batch["version"].take(at),
                    pa.array(line, pa.int32()),
                ],
                names=["hash_a", "hash_b", "doc", "version", "line"],
            )

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("string"),
    )
    return rows.mapInArrow(keys, _LINE)


def _groups(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted rows: where each group of equal lines starts, and which rows start a document in one."""
    a, b, doc = (rows[c].to_numpy() for c in ("hash_a", "hash_b", "doc"))
    first = np.ones(len(rows), bool)
    first[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return first, first | np.concatenate([[True], doc[1:] != doc[:-1]])


def dropped_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The places (doc, version, line) of repeated lines, but those of the largest doc.

    A line is repeated when ``min_docs`` documents or more hold it.
    """
    order = ["hash_a", "hash_b", F.desc("doc"), "version", "line"]
    ordered = materialize(lines.repartitionByRange(*order).sortWithinPartitions(*order))

    def edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first documents of a task's first and last groups: as many as decide."""
        part, held, ends = TaskContext.get().partitionId(), None, []
        for rows in frames:
            first, starts = _groups(rows)
            at = np.flatnonzero(first)
            for g in sorted({0, len(at) - 1}):
                own = rows.iloc[at[g] : at[g + 1] if g + 1 < len(at) else None]
                top = own["doc"].to_numpy()[starts[at[g] : at[g] + len(own)]][:min_docs].tolist()
                key = (int(own["hash_a"].iloc[0]), int(own["hash_b"].iloc[0]))
                if held and held[0] == key:
                    held[1].extend(d for d in top if d not in held[1] and len(held[1]) < min_docs)
                else:
                    held = (key, top)
                    ends = [*ends[:1], held]
        yield pd.DataFrame(
            [(part, i > 0, *key, docs) for i, (key, docs) in enumerate(ends)],
            columns=["part", "last", "hash_a", "hash_b", "docs"],
        )

    # A group in several tasks is the last of one and the first of the next: its documents in order.
    shared: dict[tuple[int, int], list[int]] = {}
    tasks: dict[tuple[int, int], int] = {}
    for r in sorted(ordered.mapInPandas(edges, _EDGE).collect(), key=lambda r: (r.part, r.last)):
        held = shared.setdefault((r.hash_a, r.hash_b), [])
        held.extend(d for d in r.docs if d not in held and len(held) < min_docs)
        tasks[r.hash_a, r.hash_b] = tasks.get((r.hash_a, r.hash_b), 0) + 1
    known = {key: (docs[0], len(docs) >= min_docs) for key, docs in shared.items() if tasks[key] > 1}

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Settle each group when it is whole; only the open one is carried over."""
        rest = None
        for rows in frames:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            key = (int(rows["hash_a"].iloc[-1]), int(rows["hash_b"].iloc[-1]))
            last = int(np.flatnonzero(_groups(rows)[0])[-1]) if key not in known else len(rows)
            rest = rows.iloc[last:].reset_index(drop=True)
            yield settle(rows.iloc[:last])
        if rest is not None and len(rest):
            yield settle(rest)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return rows[["doc", "version", "line"]]
        first, starts = _groups(rows)
        at, group = np.flatnonzero(first), np.cumsum(first) - 1
        keeper, often = rows["doc"].to_numpy()[at].copy(), np.add.reduceat(starts.astype(np.int64), at) >= min_docs
        for g in sorted({0, len(at) - 1}):
            told = known.get((int(rows["hash_a"].iloc[at[g]]), int(rows["hash_b"].iloc[at[g]])))
            if told:
                keeper[g], often[g] = told
        return rows.loc[often[group] & (rows["doc"].to_numpy() != keeper[group]), ["doc", "version", "line"]]

    return ordered.mapInPandas(stream, _DROPPED)


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """A compressed bitmap for each document that loses lines: bit i is 0 if line i goes.

    Lines beyond the bitmap's end are kept.
    """

    @F.pandas_udf("binary")
    def bitmap(lines: pd.Series) -> pd.Series:
        def one(at: np.ndarray) -> bytes:
            bits = np.ones(int(max(at)) + 1, bool)
            bits[at] = False
            return zlib.compress(np.packbits(bits).tobytes() + bytes([-len(bits) % 8]))

        return lines.map(one)

    lists = dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines"))
    return lists.select("doc", "version", bitmap("lines").alias("keep"))


def unpack(bitmap: bytes) -> np.ndarray:
    """Which lines a compressed bitmap keeps."""
    raw = zlib.decompress(bitmap)
    return np.unpackbits(np.frombuffer(raw[:-1], np.uint8))[: (len(raw) - 1) * 8 - raw[-1]].astype(bool)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, and ``n_lines`` and ``n_dropped``.

    Lines end at newline characters. Where ``min_docs`` documents or more hold
    a line of ``min_chars`` code points or more (compared without white space
    at its ends and with A-Z as a-z), only the document with the largest doc_id
    keeps it, as often as it has it; the other lines stay, in order. A null or
    empty text is one empty line. Rows with a null doc_id count as one document
    below all others; rows with equal doc_id count as one document. Other
    columns stay as they are; ``n_lines`` and ``n_dropped`` replace any there.
    """
    bitmaps = keep_bitmaps(dropped_lines(line_keys(docs, min_chars), min_docs))

    @F.pandas_udf("string")
    def kept(text: pd.Series, keep: pd.Series) -> pd.Series:
        def one(text: str | None, keep: bytes | None) -> str | None:
            if keep is None:
                return None
            bits = unpack(keep)
            lines = text.split("\n")
            return "\n".join([x for x, k in zip(lines, bits) if k] + lines[len(bits) :])

        return pd.Series([one(t, k) for t, k in zip(text, keep)], dtype=object)

    @F.pandas_udf("long")
    def gone(keep: pd.Series) -> pd.Series:
        return keep.map(lambda k: 0 if k is None else int((~unpack(k)).sum())).astype("int64")

    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.withColumns(
        {"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "_version": F.xxhash64("text")}
    )
    joined = rows.join(bitmaps.toDF("_doc", "_version", "_keep"), ["_doc", "_version"], "left")
    lost = F.col("_keep").isNotNull()
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    return joined.select(
        *[F.coalesce(kept(F.when(lost, F.col("text")), "_keep"), "text").alias(c) if c == "text" else c for c in names],
        (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"),
        gone("_keep").alias("n_dropped"),
    )

"""Packing tokenized documents into training sequences of fixed capacity.

Vector best fit: a sequence has room for so many tokens, so many documents and
so much attention cost (the sum of squared piece lengths). Pieces are placed
from the longest down, each into the open sequence that scores best among
those with room in every dimension.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import tokens

#: A task packs so many tokens at a time, which bounds its memory.
BLOCK_TOKENS = 20_000_000

_PIECE = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how a sequence is chosen for a piece.

    Without ``documents`` and ``attention`` only tokens limit a sequence.
    ``rule`` is "norm" (least weighted norm of what would stay free) or "dot"
    (largest weighted product of a piece's needs and the free room).
    ``weights`` are those of tokens, documents and attention cost, each taken
    as a share of its capacity.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    rule: str = "norm"
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, given in order of falling length.

    Open sequences are kept by free tokens; of those with equally many, the one
    with most room for documents, then for attention, stands for the rest. So a
    piece looks at no more sequences than there are token counts.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    if len(lengths) and (lengths[0] > limits[0] or float(lengths[0]) ** 2 > limits[2]):
        raise ValueError("a piece is larger than a sequence")
    heaps: list[list[tuple[float, float, int]]] = [[] for _ in range(capacity.tokens + 1)]
    room = np.full((capacity.tokens + 1, 3), -1.0)  # of each heap's first sequence
    room[:, 0] = np.arange(capacity.tokens + 1)
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        free = room[length:]
        fits = np.flatnonzero((free[:, 1] >= 1) & (free[:, 2] >= need[2]))
        if len(fits):
            if capacity.rule == "dot":
                at = length + int(fits[np.argmax((free[fits] * need / limits**2) @ weights)])
            else:
                at = length + int(fits[np.argmin((((free[fits] - need) / limits) ** 2) @ weights)])
            documents, attention, chosen = heapq.heappop(heaps[at])
            room[at, 1:] = (-heaps[at][0][0], -heaps[at][0][1]) if heaps[at] else -1.0
        else:
            at, documents, attention, chosen, opened = capacity.tokens, -limits[1], -limits[2], opened, opened + 1
        sequence[i], offset[i] = chosen, capacity.tokens - at
        left = at - length
        heapq.heappush(heaps[left], (documents + 1, attention + need[2], chosen))
        room[left, 1:] = -heaps[left][0][0], -heaps[left][0][1]
    return sequence, offset


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, most_tokens: int) -> DataFrame:
    """The token ids of each document (doc_id, text), cut where it is too long.

    Each document is followed by ``end_id``. One of more than ``most_tokens``
    ids is cut into pieces of that many, the first of which may be shorter.
    ``start`` is the number of its ids before the piece; ``ids`` are
    little-endian unsigned 32-bit integers. A null text is an empty one, a null
    doc_id stays null, and equal rows are kept; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        for batch in batches:
            for a, b in tokens.in_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"].slice(a, b - a))
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                pieces = -(-sizes // most_tokens)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = sizes[row] - (pieces[row] - 1 - piece) * most_tokens
                start = np.maximum(end - most_tokens, 0)
                ends = np.concatenate([[0], np.cumsum(end - start)]) * 4
                held = pa.Array.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(ends.astype("<i8")), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(a, b - a).take(pa.array(row)),
                        "piece": piece.astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": held.cast(pa.binary()),
                    }
                )
        encoder.rest()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECE)


def pack(pieces: DataFrame, capacity: Capacity, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Each task packs its share of the pieces, about ``block_tokens`` at a time, so a
    sequence's pieces lie in one block and only a few sequences of each stay
    part-filled. Only pieces are moved; leave out the ids where their place is
    all that is needed. Any other
    columns are carried along, except earlier ones of the two names.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tokens_held, opened = [], 0, TaskContext.get().partitionId() << 40
        for f in frames:
            held, tokens_held = [*held, f], tokens_held + f["length"].sum()
            if tokens_held >= block_tokens:
                yield (packed := place_block(held, opened))
                held, tokens_held, opened = [], 0, int(packed["sequence_id"].max()) + 1
        if tokens_held:
            yield place_block(held, opened)

    def place_block(held: list[pd.DataFrame], opened: int) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        order = [c for c in ("doc_id", "piece") if c in names]
        rows = rows.sort_values(["length", *order], ascending=[False, *(True for _ in order)], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence + opened, offset=offset)

    plain = [F.col(f.name) for f in pieces.schema.fields if f.dataType.typeName() in ("long", "integer", "string")]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields]
    schema = ", ".join([*fields, "sequence_id long", "offset long"])
    return pieces.repartition(F.xxhash64(*plain)).mapInPandas(place, schema)

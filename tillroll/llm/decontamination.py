"""Finding benchmark items inside documents, also with some words changed.

Item-sized windows of a document are compared with the items through a random
walk that turns edit distance into Hamming distance: two sequences read by the
same walk step forward together until an edit, and soon fall into step again.
Sampled places of the walk form keys; windows that share a key with an item are
checked for their exact edit distance. All distances count words.

Only windows near a short run of words that some item has too are read: when an
item with k edits is cut into k + 1 runs, one of them is whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words

_LEAK = "doc_id long, item_id long, edits int, end_word long"


def _within(numbers: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each number is one of the sorted ``known``."""
    return known[np.searchsorted(known, numbers).clip(max=len(known) - 1)] == numbers


class _Codes(dict):
    """Numbers of known words; 0 for any other."""

    def __missing__(self, word: bytes) -> int:
        return 0


@dataclass(frozen=True)
class _Size:
    """Items of about one length, with the keys of their walks."""

    items: list[int]
    shortest: int
    reach: int  # words that hold any of the items with all its edits
    run: int
    runs: np.ndarray  # sorted codes of runs, one of which each edited item keeps
    keys: np.ndarray  # those of the items, a row for each walk


class ItemIndex:
    """Keys of benchmark items, for finding them in texts.

    An item is found where a stretch of text becomes the item with at most
    ``most_edits`` (a share of its words) words put in, left out or replaced.
    The number of walks is set so that an item with all those edits is met
    with chance ``recall``; one without edits always is.
    """

    def __init__(self, items: pd.DataFrame, most_edits: float, recall: float, min_words: int, samples: int = 2):
        split = [words.split_words(t) for t in items["text"]]
        chosen = [i for i, w in enumerate(split) if len(w) >= min_words]
        self.ids = items["item_id"].to_numpy()[chosen]
        self.codes = _Codes()
        for w in (w for i in chosen for w in split[i]):
            self.codes.setdefault(w, len(self.codes) + 1)
        self.items = [np.array([self.codes[w] for w in split[i]], np.int64) for i in chosen]
        self.edits = [int(most_edits * len(x)) for x in self.items]
        self.samples = samples
        # Measured: a sampled place still agrees with about this chance under that many edits.
        agree = max(0.1, 1 - 3.5 * most_edits) ** samples
        self.walks = max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree))) if most_edits else 1
        by_size: dict[int, list[int]] = {}
        for i, x in enumerate(self.items):
            by_size.setdefault(int(math.log(len(x), 1.25)), []).append(i)
        self.sizes = [self._size(own) for own in by_size.values()]
        self.runs = {r: np.unique(np.concatenate([s.runs for s in self.sizes if s.run == r])) for r in {s.run for s in self.sizes}}

    def _size(self, own: list[int]) -> _Size:
        shortest = min(len(self.items[i]) for i in own)
        reach = max(len(self.items[i]) + self.edits[i] for i in own)
        run = min(len(self.items[i]) // (self.edits[i] + 1) for i in own)
        cut = [self._runs(self.items[i], run)[:: len(self.items[i]) // (self.edits[i] + 1)] for i in own]
        flat = np.concatenate([np.append(self.items[i], np.zeros(3 * reach, np.int64)) for i in own])
        starts = np.cumsum([0] + [len(self.items[i]) + 3 * reach for i in own])[:-1]
        keys = self._walk(flat, starts, shortest)
        return _Size(own, shortest, reach, run, np.unique(np.concatenate(cut)), keys)

    def _runs(self, coded: np.ndarray, run: int) -> np.ndarray:
        """A number for each run of words; 0 where one of them is in no item."""
        n = max(0, len(coded) - run + 1)
        number, known = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(run):
            number = number * (len(self.codes) + 1) + coded[i : i + n]
            known &= coded[i : i + n] > 0
        return np.where(known, number, 0)

    def _walk(self, coded: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Keys of each start, a row for each walk: the words met at its sampled steps."""
        chance, steps = np.random.default_rng(length), max(self.samples, int(1.2 * length))
        sampled = chance.random((self.walks, steps)).argsort(axis=1).argsort(axis=1) < self.samples
        # Whether a word lets a walk move on is drawn anew for each step.
        odds = chance.integers(1 << 62, size=(self.walks, steps), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        at = np.tile(starts, (self.walks, 1))
        key = np.zeros(at.shape, np.uint64)
        coded = coded.astype(np.uint64)
        for step in range(steps):
            seen = coded[np.minimum(at, len(coded) - 1)]
            taken = sampled[:, step]
            key[taken] = words.mix(key[taken] + seen[taken])
            at += (words.mix(seen * odds[:, step, None]) >> np.uint64(63)).astype(np.int64)
        return key

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, edits, last word) of each stretch of a text that holds an item."""
        own = words.split_words(text)
        coded = np.fromiter(map(self.codes.__getitem__, own), np.int64, len(own))
        met = {}
        for run, known in self.runs.items():
            numbers = self._runs(coded, run)
            at = np.flatnonzero(numbers)
            at = at[_within(numbers[at], known)]
            met[run] = at, numbers[at]
        found = []
        for size in self.sizes:
            at, numbers = met[size.run]
            at = at[_within(numbers, size.runs)] if len(at) else at
            if not len(at):
                continue
            starts = np.unique((at[:, None] - np.arange(size.reach)).clip(0))
            near: dict[int, set[int]] = {}
            for part in np.split(starts, range(20_000, len(starts), 20_000)):
                for keys, own_keys in zip(self._walk(coded, part, size.shortest), size.keys):
                    for i, at in zip(*np.nonzero(own_keys[:, None] == keys)):
                        near.setdefault(size.items[i], set()).add(int(part[at]))
            for item, places in near.items():
                found += self._verify(item, sorted(places), coded)
        return found

    def _verify(self, item: int, places: list[int], coded: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Check the stretches around the places, each once."""
        length, edits = len(self.items[item]), self.edits[item]
        first = 0
        for i, place in enumerate(places):
            if i + 1 == len(places) or places[i + 1] > place + length:
                begin = max(0, places[first] - length)
                distance, end = least_edits(self.items[item].tolist(), coded[begin : place + 2 * length].tolist())
                if distance <= edits:
                    yield int(self.ids[item]), distance, begin + end
                first = i + 1


def least_edits(item: list[int], text: list[int]) -> tuple[int, int]:
    """(edits, last position) of the stretch of ``text`` that is most like ``item``.

    Keeps a column of the edit-distance table as bits: whether the distance
    rises or falls from one word of the item to the next.
    """
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, distance = full, 0, len(item)
    best = (distance, -1)
    for end, word in enumerate(text):
        same = where.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(level | rises)), rises & level
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | (full & ~(level | up)), up & level
        best = min(best, (distance, end))
    return best


def _indexes(items: DataFrame, most_edits: float, recall: float, min_words: int, most_chars: int) -> list[ItemIndex]:
    """Indexes of all items, in blocks of about ``most_chars`` characters each."""
    known = items.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    known = known.distinct()
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // most_chars
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = (known.where(block == b).orderBy("item_id", "text").toPandas() for b in range(blocks))
    return [ItemIndex(f, most_edits, recall, min_words) for f in found]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    most_edits: float = 0.2,
    recall: float = 0.95,
    min_words: int = 8,
    most_chars: int = 20_000_000,
) -> DataFrame:
    """(doc_id, item_id, edits, end_word) of benchmark items found in whole documents.

    ``items`` (item_id, text) reach the tasks in blocks of ``most_chars``
    characters; each block is one pass over ``docs``. Words are runs of anything
    but ASCII white space, with A-Z as a-z. Items of fewer than ``min_words``
    words, with null text or null id are not looked for: clean texts hold such
    phrases too. A null text holds nothing; a null doc_id is returned as null;
    equal rows are each reported. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for index in _indexes(items, most_edits, recall, min_words, most_chars):

        def search(frames: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for f in frames:
                leaks = [(i, *leak) for i, text in enumerate(f["text"]) for leak in index.find(text)]
                out = pd.DataFrame(leaks, columns=["row", "item_id", "edits", "end_word"], dtype="int64")
                out.insert(0, "doc_id", f["doc_id"].take(out.pop("row")).to_numpy())
                yield out

        part = rows.mapInPandas(search, _LEAK)
        found = part if found is None else found.union(part)
    return found


def without_leaks(
    docs: DataFrame,
    items: DataFrame,
    most_edits: float = 0.2,
    recall: float = 0.95,
    min_words: int = 8,
    most_chars: int = 20_000_000,
) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found; see ``find_leaks``."""
    for index in _indexes(items, most_edits, recall, min_words, most_chars):
        docs = docs.where(_holds_none(index)("text"))
    return docs


def _holds_none(index: ItemIndex) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: not index.find(t)).astype(bool)

    return clean

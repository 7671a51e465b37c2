"""Encoding columns of text with a ``tokenizers`` file, many texts at a time.

Byte-level BPE never merges across the border between a word and the white
space behind it, so a text's ids are the ids of its chunks (white space plus
the word after it) in a row. Words repeat, so each distinct chunk of a batch
is encoded once and remembered for later batches of the same worker.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode white space, as the tokenizer's split pattern understands it.
_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_WORD_END = f"([^{_SPACE}])([{_SPACE}])"
_SPACE_RUN = f"[{_SPACE}][{_SPACE}]|[\\t\\r\\v\\f]"
_CUT = "\x00"

_encoders: dict[str, ChunkEncoder] = {}


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> ChunkEncoder:
    """This process's encoder for a byte-level BPE file; loaded once and kept."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


class ChunkEncoder:
    """Token ids of whole texts, with remembered chunks.

    ``most_chunks`` bounds the memory: when more distinct chunks are known, all
    are forgotten and learnt anew. It doesn't change any result.
    """

    def __init__(self, path: str, most_chunks: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._most = most_chunks
        # Every character of a byte-level token stands for one byte of text.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._bytes[i] = len(token)
        self._forget()

    def rest(self, most_chunks: int = 200_000) -> None:
        """At the end of a task: forget many chunks, as the worker may go on with something else."""
        if len(self._slot) > most_chunks:
            self._forget()

    def _forget(self) -> None:
        self._slot: dict[str, int] = {}
        self._ids = np.empty(1 << 20, np.uint32)
        self._start = np.zeros(1 << 18, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks and remember their ids.

        Chunks that begin with white space and end with a word are encoded as
        one text, whose ids are then cut at the chunks' ends.
        """
        alone = [c for c in chunks if not c[0].isspace() or c[-1].isspace()]
        if alone:
            found = [e.ids for e in self._tokenizer.encode_batch(alone, add_special_tokens=False)]
            self._keep(alone, np.array([i for ids in found for i in ids], np.uint32), np.cumsum([len(x) for x in found]))
            chunks = [c for c in chunks if c[0].isspace() and not c[-1].isspace()]
        if chunks:
            ids = np.array(self._tokenizer.encode("".join(chunks), add_special_tokens=False).ids, np.uint32)
            ends = np.cumsum([len(c.encode()) for c in chunks])
            self._keep(chunks, ids, np.searchsorted(np.cumsum(self._bytes[ids]), ends, side="left") + 1)

    def _keep(self, chunks: list[str], ids: np.ndarray, cuts: np.ndarray) -> None:
        known = len(self._slot)
        used = self._start[known]
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while known + len(chunks) + 1 > len(self._start):
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
        self._ids[used : used + len(ids)] = ids
        self._start[known + 1 : known + 1 + len(chunks)] = used + cuts
        self._slot.update(zip(chunks, range(known, known + len(chunks))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row as uint32, int64 offsets of each text and the end).

        A null text counts as an empty one.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if pc.any(pc.match_substring(texts, _CUT)).as_py():
            return self._encode_plainly(texts)
        if len(self._slot) > self._most:
            self._forget()
        if pc.any(pc.match_substring_regex(texts, _SPACE_RUN)).as_py():
            marked = pc.replace_substring_regex(texts, _WORD_END, r"\1" + _CUT + r"\2")
        else:
            marked = pc.replace_substring(pc.replace_substring(texts, " ", _CUT + " "), "\n", _CUT + "\n")
        chunks = pc.split_pattern(marked, _CUT)
        coded = chunks.values.dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self._slot and w]
        for i in range(0, len(new), 50_000):
            self._learn(new[i : i + 50_000])
        self._slot.setdefault("", -1)
        slots = np.fromiter(map(self._slot.__getitem__, words), np.int64, len(words))
        del self._slot[""]
        start = np.where(slots < 0, 0, self._start[slots])
        size = np.where(slots < 0, 0, self._start[slots + 1] - start)
        at = coded.indices.to_numpy(zero_copy_only=False)
        sizes = size[at]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(start[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        offsets = np.concatenate([[0], ends])[chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]
        return ids, offsets

    def _encode_plainly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
        flat = np.array([i for ids in found for i in ids], np.uint32)
        return flat, np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)


def in_slices(texts: pa.Array, most_bytes: int = 10_000_000):
    """(first, last) row ranges of about ``most_bytes`` of text each; a longer text is alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield first, last
        first = last

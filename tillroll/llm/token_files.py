"""Token ids of a corpus as flat binary files that training jobs memory-map.

A folder holds, for each shard, ``shard-NNNNN.bin`` (the ids of its documents
in a row, little-endian unsigned integers) and ``shard-NNNNN.idx``
(little-endian int64: the offset of each document in the ``.bin`` file and the
end, then the document ids). ``shards.json`` lists the shards in order with
the number of ids before each, so a document's place in the whole corpus is
its shard's base plus its offset.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import tokens

#: Stands for a missing document id in the index files.
NO_ID = np.iinfo(np.int64).min

_SHARD = "shard long, docs long, ids long"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def _files(uri: str):
    """(file system, path) of a folder that driver and executors share."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _put(folder: str, name: str, blocks: Iterator[np.ndarray]) -> None:
    """Write a file under another name first, so a repeated task never leaves half a file."""
    files, path = _files(folder)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        for block in blocks:
            out.write(np.ascontiguousarray(block).data)
    files.move(part, f"{path}/{name}")


def _map(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's numbers: memory-mapped where the folder is mounted, else read."""
    from pyarrow import fs

    files, path = _files(folder)
    if isinstance(files, fs.LocalFileSystem):
        size = files.get_file_info(f"{path}/{name}").size
        return np.memmap(f"{path}/{name}", dtype=kind, mode="r") if size else np.empty(0, kind)
    with files.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read(), kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_type: str = "<u2") -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    ``folder`` must be new and shared by all executors. ``end_id`` follows
    each document; a null text is an empty one and so has only the end id.
    Rows with a null doc_id come first; rows with equal ids are ordered by a
    hash of their text. ``id_type`` must hold the tokenizer's largest id.
    Other columns are ignored. An empty table gives no shards.
    """
    files, path = _files(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes, doc_ids = tokens.encoder(tokenizer), [], []

        def blocks() -> Iterator[np.ndarray]:
            for batch in batches:
                doc_ids.append(batch["doc_id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
                for a, b in tokens.in_slices(batch["text"]):
                    ids, offsets = encoder.encode(batch["text"].slice(a, b - a))
                    if max(ids.max(initial=0), end_id) > np.iinfo(id_type).max:
                        raise ValueError(f"{id_type} can't hold the tokenizer's ids")
                    sizes.append(np.diff(offsets) + 1)
                    yield np.insert(ids, offsets[1:], end_id).astype(id_type)

        shard = TaskContext.get().partitionId()
        _put(folder, f"shard-{shard:05}.bin", blocks())
        size = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
        index = np.concatenate([[0], np.cumsum(size), *doc_ids]).astype("<i8")
        _put(folder, f"shard-{shard:05}.idx", iter([index]))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "docs": [len(size)], "ids": [int(size.sum())]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    shards = sorted(r for r in ordered.mapInArrow(write, _SHARD).collect() if r.docs)
    bases = np.concatenate([[0], np.cumsum([r.ids for r in shards])]).astype(int).tolist()
    listed = [{"name": f"shard-{r.shard:05}", "base": b, "docs": r.docs} for r, b in zip(shards, bases)]
    with files.open_output_stream(f"{path}/shards.json") as out:
        out.write(json.dumps({"id_type": id_type, "ids": bases[-1], "shards": listed}).encode())


def read_token_files(spark: SparkSession, folder: str, most_ids: int = 2_000_000) -> DataFrame:
    """The documents of a folder of token files: doc_id, start, n_tokens, ids.

    ``start`` is the number of ids of all documents before this one; ``ids``
    holds little-endian unsigned 32-bit integers. A task reads one shard, about
    ``most_ids`` ids at a time.
    """
    files, path = _files(folder)
    with files.open_input_stream(f"{path}/shards.json") as f:
        listing = json.loads(f.read())
    shards, id_type = listing["shards"], listing["id_type"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shards[i] for batch in batches for i in batch["id"].to_pylist()):
            ids, n = _map(folder, shard["name"] + ".bin", id_type), shard["docs"]
            index = _map(folder, shard["name"] + ".idx", "<i8")
            offsets, doc_ids = index[: n + 1], index[n + 1 :]
            first = 0
            while first < n:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_ids, side="right")) - 1)
                block = ids[offsets[first] : offsets[last]].astype("<u4")
                ends = (offsets[first : last + 1] - offsets[first]) * 4
                held = pa.Array.from_buffers(
                    pa.large_binary(), last - first, [None, pa.py_buffer(ends.astype("<i8")), pa.py_buffer(block)]
                )
                own = doc_ids[first:last]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(own, mask=own == NO_ID),
                        "start": shard["base"] + offsets[first:last],
                        "n_tokens": np.diff(offsets[first : last + 1]),
                        "ids": held.cast(pa.binary()),
                    }
                )
                first = last

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, _DOCUMENT)

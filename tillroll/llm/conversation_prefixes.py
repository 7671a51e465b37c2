"""The prefix tree of conversations that start with turns of another one.

A sequence of turns has a fingerprint that composes: that of two sequences in a
row is a product of theirs. A rebuilt conversation is the head of its base and
the rest of its own turns, so the fingerprints of all its prefixes follow from
those of the stored conversations; rebuilt texts never exist. Prefixes with one
fingerprint are one node of the tree. Every node is then verified: all its
members must have the same parent node and the same last turn, which they name
by a reference, the SHA-256 of the stored turn. Were there ever two sequences
with one fingerprint, all would be done again with another base.

Sums over subtrees need no walk down the tree. Each conversation is the first
member of its nodes from some depth on; what it adds to the nodes above follows
from that depth alone, so one grouping of all prefixes gives every sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mix
from tillroll.sources.storage import materialize

#: Most turns that a conversation takes from its base.
MOST_SHARED = 3
#: Fingerprints are four numbers below this prime: 124 bits.
_PRIME, _LANES = 2**31 - 1, range(4)

_NODE = ["depth", "key_a", "key_b"]
_REFS = "conv_id long, turn long, ref_a long, ref_b long, words long"
_PREFIXES = "conv_id long, place long, ref_a long, ref_b long, words long, total long, " + ", ".join(
    f"{x}{i} long" for x in ("before", "after") for i in _LANES
)


def turn_references(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, ref_a, ref_b, words): each turn's reference and the words of its text."""

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            refs, words = [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                role, text = role.encode(), text.encode()
                refs.append(hashlib.sha256(len(role).to_bytes(8) + role + text).digest()[:16])
                words.append(len(text.split()))  # bytes split at ASCII white space
            halves = np.frombuffer(b"".join(refs), "<i8").reshape(-1, 2)
            columns = [batch["conv_id"], batch["turn"], *map(pa.array, halves.T), pa.array(words, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turn", "ref_a", "ref_b", "words"])

    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ids = [F.col(c).cast("long") for c in ("conv_id", "turn")]
    return turns.where("conv_id IS NOT NULL").select(*ids, *texts).mapInArrow(refer, _REFS)


def _bases(seed: int) -> list[int]:
    """A base below the prime for each lane."""
    return [int(b % np.uint64(_PRIME - 2)) + 2 for b in mix(np.arange(4, dtype=np.uint64) + np.uint64(4 * seed + 1))]


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each exponent, modulo the prime."""
    out, square = np.ones(len(exponents), np.int64), base
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        out = np.where(exponents >> bit & 1, out * square % _PRIME, out)
        square = square * square % _PRIME
    return out


def prefixes(refs: DataFrame, seed: int = 0) -> DataFrame:
    """Every turn with its place (from 1), the words up to it and the fingerprints before and after it.

    A fingerprint is the sum of ``turn * base ** place``. Conversations are
    streamed in order; only the last sums are carried from batch to batch.
    """
    bases = _bases(seed)

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last conversation: its id, turns, words and fingerprint
        for f in frames:
            if not len(f):
                continue
            conv, rows = f["conv_id"].to_numpy(), np.arange(len(f))
            start = np.maximum.accumulate(np.where(np.append(True, conv[1:] != conv[:-1]), rows, 0))
            goes_on = (start == 0) & (held is not None and held[0] == conv[0])
            earlier = held[1] if goes_on[0] else np.zeros(2 + len(bases), np.int64)

            def running(own: np.ndarray, column: int) -> np.ndarray:
                """Sums of ``own`` within each conversation."""
                sums = np.cumsum(own)
                return sums - (sums - own)[start] + goes_on * earlier[column]

            place, total = running(np.ones(len(f), np.int64), 0), running(f["words"].to_numpy(), 1)
            out = {"conv_id": conv, "place": place, **{c: f[c] for c in ("ref_a", "ref_b", "words")}, "total": total}
            halves = [f[c].to_numpy().view(np.uint64) for c in ("ref_a", "ref_b")]
            for i, base in enumerate(bases):
                turn = (halves[i // 2] >> np.uint64(32 * (i % 2)) & np.uint64(0xFFFFFFFF)).astype(np.int64) % _PRIME
                term = turn * powers(base, place - 1) % _PRIME
                after = running(term, 2 + i) % _PRIME
                out[f"before{i}"], out[f"after{i}"] = (after - term) % _PRIME, after
            held = (conv[-1], np.array([out[c][-1] for c in ("place", "total", *(f"after{i}" for i in _LANES))]))
            yield pd.DataFrame(out)

    ordered = refs.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "ref_a", "ref_b")
    return ordered.drop("turn").mapInPandas(stream, _PREFIXES)


def _conversations(known: DataFrame, group: int) -> DataFrame:
    """Each conversation with the head it takes from its base and the own turns it skips.

    ``head`` holds the turns taken, ``skip`` the last own turn that they replace.
    """
    turn = F.struct("place", *[c for c in known.columns if c not in ("conv_id", "place")])
    first = F.sort_array(F.collect_list(F.when(F.col("place") <= MOST_SHARED, turn)))
    convs = known.groupBy("conv_id").agg(F.max("place").alias("turns"), F.max("total").alias("words"), first.alias("first"))
    shared = F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)
    convs = convs.withColumn("shared", shared.cast("int"))
    convs = convs.withColumn("base", F.col("conv_id") - F.pmod("conv_id", F.lit(group)))
    bases = convs.select(F.col("conv_id").alias("base"), F.col("first").alias("head"))
    last = F.greatest("shared", F.lit(1))
    return convs.join(bases, "base", "left").select(
        "conv_id",
        "shared",
        F.when(F.col("shared") > 0, F.slice("head", 1, last)).alias("head"),
        F.when(F.col("shared") > 0, F.try_element_at("first", last)).alias("skip"),
        F.greatest(F.col("turns") - F.col("shared"), F.lit(0)).alias("left"),
        "words",
    )


def _members(known: DataFrame, convs: DataFrame, seed: int) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included, with its node and parent node."""
    taken = F.when(F.col("head").isNull(), 0).otherwise(F.size("head"))
    convs = convs.withColumn("taken", taken).withColumn("top", F.try_element_at("head", F.greatest("taken", F.lit(1))))
    length = (F.col("taken") + F.col("left")).alias("length")

    def packed(lanes: list[Column], name: str) -> list[Column]:
        return [(lanes[i] * 2**31 + lanes[i + 1]).alias(f"{name}_{x}") for i, x in ((0, "a"), (2, "b"))]

    def zero(x: str) -> Column:
        return F.coalesce(F.col(x), F.lit(0))

    heads = convs.select("conv_id", length, F.explode("head").alias("t"))
    heads = heads.select(
        "conv_id",
        F.col("t.place").alias("depth"),
        *packed([F.col(f"t.after{i}") for i in _LANES], "key"),
        *packed([F.col(f"t.before{i}") for i in _LANES], "up"),
        "t.ref_a",
        "t.ref_b",
        "t.words",
        (F.col("t.total") - F.col("t.words")).alias("earlier"),
        "length",
    )

    def moved(side: str) -> list[Column]:
        """The head's fingerprint times that of the own turns behind the skipped ones.

        Own turns move up when the base has fewer turns than they skip.
        """
        out = []
        for i, base in enumerate(_bases(seed)):
            back = F.array(*[F.lit(pow(base, -n, _PRIME)) for n in range(MOST_SHARED + 1)])
            shift = F.element_at(back, F.col("shared") - F.col("taken") + 1)
            own = F.pmod(F.col(f"{side}{i}") - zero(f"skip.after{i}"), F.lit(_PRIME))
            out.append((zero(f"top.after{i}") + own * shift % _PRIME) % _PRIME)
        return out

    info = convs.where("left > 0").select("conv_id", "shared", "taken", "top", "skip", length)
    own = known.join(info, "conv_id").where("place > shared")
    own = own.select(
        "conv_id",
        (F.col("place") - F.col("shared") + F.col("taken")).alias("depth"),
        *packed(moved("after"), "key"),
        *packed(moved("before"), "up"),
        "ref_a",
        "ref_b",
        "words",
        (zero("top.total") + F.col("total") - F.col("words") - zero("skip.total")).alias("earlier"),
        "length",
    )
    nothing = [F.lit(0).cast("long").alias(c) for c in own.columns[1:-1]]
    return heads.union(own).union(convs.select("conv_id", *nothing, length))


def _end_digests(members: DataFrame) -> DataFrame:
    """For each node where conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in blocks of up to 65,536, in parallel; a node's blocks are
    then hashed in order, one batch at a time.
    """
    ends = members.where("depth = length").select(*_NODE, "conv_id", F.shiftright("conv_id", 16).alias("block"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy(*_NODE, "block").agg(ids.alias("ids"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, so_far = None, None
        for f in frames:
            done = []
            for *node, ids in f[[*_NODE, "ids"]].itertuples(index=False, name=None):
                if node == held:
                    so_far.update(b"," + ids.encode())
                    continue
                if held:
                    done.append((*held, so_far.hexdigest()))
                held, so_far = node, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
        if held:
            yield pd.DataFrame([(*held, so_far.hexdigest())], columns=[*_NODE, "ends_sha256"])

    ordered = blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").drop("block")
    return ordered.mapInPandas(digest, "depth long, key_a long, key_b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, group: int = 20) -> DataFrame:
    """One row for each node of the prefix tree of the rebuilt conversations.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty. A conversation's turns are ordered by ``turn``, null first; those with
    equal numbers by their references, so that the result doesn't depend on the
    order of rows. Conversation c starts with the first h turns of the last
    conversation id up to c that ``group`` divides (all if it has fewer, none if
    it is absent), in place of its own first h; h is the CRC-32 of the decimal id
    modulo 4. Rows without a conv_id are left out. An empty table gives no node.

    Columns: ``conv_id`` (the smallest member; with ``depth`` it names a node),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in the subtree), ``saved_tokens`` (words that the subtree's nodes share, each
    counted for all members but one) and ``ends_sha256`` (digest of the ids of
    conversations that end here).
    """
    refs = materialize(turn_references(turns))
    for seed in count():
        known = materialize(prefixes(refs, seed))
        convs = materialize(_conversations(known, group))
        members = materialize(_members(known, convs, seed))
        alike = ["up_a", "up_b", "ref_a", "ref_b"]
        both = [f(c).alias(f"{name}_{c}") for c in alike for f, name in ((F.min, "min"), (F.max, "max"))]
        sums = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("earlier").alias("earlier")]
        nodes = materialize(members.groupBy(*_NODE).agg(*sums, *both))
        if nodes.where(" OR ".join(f"min_{c} != max_{c}" for c in alike)).isEmpty():
            break
    parent = [(F.col("depth") - 1).alias("depth"), F.col("min_up_a").alias("key_a"), F.col("min_up_b").alias("key_b")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = materialize(nodes)

    # From where on a conversation is first in its nodes, by the words before, and whether its last node is a leaf.
    firsts = nodes.groupBy("conv_id").agg(F.min("earlier").alias("alone"), (F.min("n_children") == 0).alias("leaf"))
    reach = members.where("depth = length").select("conv_id", (F.col("earlier") + F.col("words")).alias("all"))
    reach = reach.join(firsts, "conv_id", "left").select("conv_id", F.coalesce("alone", "all").alias("reach"), "leaf")
    shares = members.select("conv_id", *_NODE, "earlier").join(reach, "conv_id").groupBy(*_NODE)
    shares = shares.agg(
        F.count(F.when(F.col("leaf"), 1)).alias("n_leaves"),
        F.sum(F.greatest(F.col("reach") - F.col("earlier"), F.lit(0))).alias("saved_tokens"),
    )
    above = nodes.select((F.col("depth") + 1).alias("depth"), "key_a", "key_b", F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(shares, _NODE).join(_end_digests(members), _NODE, "left")
    out = out.join(above.toDF("depth", "min_up_a", "min_up_b", "parent_conv_id"), ["depth", "min_up_a", "min_up_b"], "left")
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return out.select(*names, ends)

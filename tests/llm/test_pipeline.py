"""Each stage of the corpus pipeline on small made-up documents."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from tillroll.llm import packing, tables

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(chance, n):
    return " ".join("".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(n))


@pytest.fixture
def corpus(spark, scratch_dir):
    """A tables folder: good prose, junk, copies, an edited copy, repeated lines, a leaked item and odd rows."""
    chance = random.Random(2)
    good = [prose(chance, 120) for _ in range(40)]
    line = "this navigation line stands on many pages of the same site"
    item = prose(chance, 25)
    texts = {i: t for i, t in enumerate(good)}
    texts |= {100 + i: "junk ### " * 60 for i in range(12)}
    texts |= {200: good[0], 201: good[1].replace(" ", "  ", 1), 202: good[2] + " more"}
    texts |= {300 + i: f"{prose(chance, 90)}\n{line}" for i in range(6)}
    texts |= {400: f"{prose(chance, 60)} {item} {prose(chance, 60)}", 500: "", 501: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in texts if i < 112]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_in_a_row(spark, corpus):
    docs, left = tables.documents(spark, corpus), {}
    for number, (name, stage) in enumerate(pipeline.STAGES):
        out = f"{corpus}/{number}"
        stage(spark, docs, corpus).write.parquet(out)
        before, docs = docs, spark.read.parquet(out)
        left[name] = docs
        if name != "packing":
            assert docs.columns == before.columns

    def ids(name):
        return {r.doc_id for r in left[name].select("doc_id").collect()}

    good = {*range(40), 200, 201, 202, *range(300, 306), 400}
    assert ids("quality rules") == ids("line dedup") == good
    held = [r.doc_id for r in left["line dedup"].where("text LIKE '%navigation line%'").collect()]
    assert held == [305]
    assert ids("near duplicates") == good - {200, 201, 202}
    assert ids("benchmark decontamination") == ids("packing") == good - {200, 201, 202, 400}
    sequences = left["packing"].groupBy("sequence_id").agg({"length": "sum", "doc_id": "count"}).collect()
    assert all(r["sum(length)"] <= 1024 and r["count(doc_id)"] <= 16 for r in sequences)


def test_only_the_copy_goes_among_rows_with_one_id(spark):
    chance = random.Random(5)
    one, other = prose(chance, 80), prose(chance, 80)
    docs = spark.createDataFrame([(1, one, "", "", 0), (2, one, "", "", 0), (2, other, "", "", 0), (None, one, "", "", 0)], COLUMNS)
    kept = pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (2, other), (0, one)])


def test_packing_in_blocks_loses_little(spark):
    chance = random.Random(1)
    rows = [(i, 0, chance.randint(1, 1024)) for i in range(6000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long").coalesce(1)
    placed = packing.pack(pieces, packing.Capacity(1024), block_tokens=100_000).collect()
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sorted((r.doc_id, r.piece, r.length) for r in placed) == rows
    assert max(ends.values()) <= 1024 and len(ends) < 1.04 * sum(r[2] for r in rows) / 1024


def test_nothing_stored_remains_of_a_search(spark):
    chance = random.Random(3)
    texts = [prose(chance, 30) for _ in range(20)]
    docs = spark.createDataFrame([(i, texts[i % 20] + " x" * (i % 3), "", "", 0) for i in range(60)], COLUMNS)
    folder = spark.sparkContext.getCheckpointDir()
    before = set(os.listdir(folder.removeprefix("file:"))) if folder else set()
    found = pipeline.near_duplicates.near_duplicates(docs)
    # The profiles, their classes and the components, which the result is read from.
    after = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    assert len({x for x in after - before if x.startswith("rdd-")}) == 3
    assert found.count() == 60

"""Cleans a table of documents and packs it into training sequences.

Each stage works on all documents that the one before kept. Stages return the
columns of documents, but for the last, which returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, lines, near_duplicates, packing, quality, queries, tables, tokens
from tillroll.sources.storage import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the labelled ones."""
    rules = quality.fit_rules(docs, tables.labels(spark, sf_dir))
    return quality.judge(docs, rules).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id", "version").distinct()
    rows = docs.withColumn("_version", F.xxhash64("text"))
    same = (rows["doc_id"] == copies["doc_id"]) & (rows["_version"] == copies["version"])
    return rows.join(copies, same, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, tables.benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1,024 tokens and 16 documents.

    Of the sequences with room, the one chosen would be left with the least room
    for tokens, and then for documents and attention.
    """
    pieces = packing.document_pieces(docs, tokens.tokenizer_file(), queries.END_ID, 1024)
    return packing.pack(pieces, packing.Capacity(1024, documents=16, weights=(1.0, 0.1, 0.1)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; each is stored before the next reads it."""
    folder, docs = fresh_dir(spark, "corpus"), tables.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Exact duplicates, found with a stored index of text digests.

The index is a table with one row for each different text seen so far, bucketed
and sorted by digest. A delivery of documents is reduced to one row for each of
its texts, which meets the index in a sort-merge anti-join: only the new rows
are shuffled, never the index. What the index lacks is appended to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize


def open_index(spark: SparkSession, table: str, path: str, buckets: int) -> None:
    """Make the index stored at ``path`` usable as ``table``; create it if absent.

    The files outlast the session, so a session without a lasting catalog opens
    them again with the same ``buckets``. About 256 MB a bucket is a good size,
    which is some seven million texts.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )


def _buckets(spark: SparkSession, table: str) -> int:
    """How many buckets the table was created with."""
    return int(spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Num Buckets'").first()["data_type"])


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each text, with every run of ASCII white space as one space."""
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(plain, 256)).alias("digest"))


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for each row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after each run of ASCII white space
    became one space; null counts as empty. ``keep_id`` is the document that
    stays: the one that ``index`` holds for the text, or else the smallest
    doc_id here, which the index then takes in. ``group_size`` counts the rows
    of ``docs`` with the text.

    Adding the same documents again changes neither index nor result, so a job
    that stopped can be run anew. One job at a time may add to an index. Rows
    equal in doc_id and text are one document, kept or dropped together. A row
    with a null doc_id gives way to any other; a text that only such rows hold
    stays in all of them, with a null keep_id. Other columns are ignored.
    """
    spark = docs.sparkSession
    digests = materialize(text_digests(docs))
    texts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
    # Dealt out like the buckets, so that the index stays where it is and each bucket gets one new file.
    texts = texts.repartition(_buckets(spark, index), "digest")
    new = texts.hint("merge").join(spark.table(index), "digest", "left_anti")
    new.select("digest", F.col("first_id").alias("keep_id")).write.insertInto(index)
    # Stored, so that the next join can split the rows of a text with very many copies.
    groups = materialize(texts.hint("merge").join(spark.table(index), "digest").select("digest", "keep_id", "group_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return digests.join(groups, "digest").select("doc_id", "keep_id", "group_size", kept, "digest")

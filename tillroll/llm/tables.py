"""Scans of the text tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(root, "documents"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, quality and toxic (0 or 1) of some documents."""
    return spark.read.parquet(table_path(root, "labels"))


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    """item_id and text of evaluation items that training data must not hold."""
    return spark.read.parquet(table_path(root, "benchmark"))


def pages(spark: SparkSession, root: str) -> DataFrame:
    """page_id, url and raw html."""
    return spark.read.parquet(table_path(root, "pages"))


def conversations(spark: SparkSession, root: str) -> DataFrame:
    """conv_id, turn, role and text of each turn."""
    return spark.read.parquet(table_path(root, "conversations"))


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    """vec_id and embedding, an array of numbers."""
    return spark.read.parquet(table_path(root, "embeddings"))

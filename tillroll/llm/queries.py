"""The operators over whole tables; each function takes (spark, tables folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    centroids,
    conversation_prefixes,
    decontamination,
    exact_duplicates,
    licences,
    lines,
    near_duplicates,
    packing,
    page_text,
    passages,
    quality,
    tables,
    token_files,
    tokens,
)
from tillroll.sources.storage import fresh_dir

#: Follows each document's tokens.
END_ID = 2


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sequences of 1,024 tokens, a row for each piece."""
    docs = tables.documents(spark, root)
    pieces = packing.document_pieces(docs, tokens.tokenizer_file(), END_ID, 1024)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, packing.Capacity(1024))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of what it keeps."""
    kept = lines.drop_repeated_lines(tables.documents(spark, root).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates.near_duplicates(tables.documents(spark, root), shingle=2, percent=80)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether the learnt rules keep it."""
    docs = tables.documents(spark, root).select("doc_id", "text")
    rules = quality.fit_rules(docs, tables.labels(spark, root))
    return quality.judge(docs, rules).drop("text")


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document as read back from token files written in doc_id order."""
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(tables.documents(spark, root), folder, tokens.tokenizer_file(), END_ID)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, also with up to a fifth of their words edited."""
    return decontamination.find_leaks(tables.documents(spark, root), tables.benchmark(spark, root))


def find_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs that several documents share, and which of them to remove."""
    return passages.shared_passages(tables.documents(spark, root))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    text = page_text.main_text(tables.pages(spark, root))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.find_licences(tables.documents(spark, root))


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each text, by a new digest index that takes in all documents."""
    folder = fresh_dir(spark, "text-digests")
    index = folder.rsplit("/", 1)[1].replace("-", "_")
    exact_duplicates.open_index(spark, index, folder, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = exact_duplicates.deduplicate(tables.documents(spark, root), index)
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select("doc_id", "keep_id", "group_size", "kept", digest)


def build_prefix_tree(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations, each starting with turns of another one."""
    return conversation_prefixes.prefix_tree(tables.conversations(spark, root))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids for every usable vector, after three rounds."""
    assigned, final = centroids.cluster(tables.embeddings(spark, root))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    of_cluster = F.element_at(F.array(*map(F.lit, digests or [""])), F.col("cluster") + 1)
    return assigned.withColumn("centroid_sha256", of_cluster)

"""Delimited text in and out: catalog files, shop lists, split sales files, reports.

Writers quote a field only when it holds the separator, a double quote or a
line break, and double inner quotes; they keep leading and trailing blanks
(Spark's CSV writer trims them unless told not to). Readers take a declared
schema and the same quoting rules, so every value round-trips exactly: NULL
is written as an empty field and an empty string as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.storage import discard, materialize

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Readers treat only unquoted empty fields as NULL; by default Spark would
# also turn a quoted empty string into NULL, so the NULL marker is set to a
# text that never occurs.
_NEVER_TEXT = "\u0000"


def _options(sep: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "timestampFormat": TIMESTAMP_FORMAT,
    }


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    single_file: bool = False,
    partition_by: list[str] | None = None,
    replace_partitions_only: bool = False,
) -> None:
    """Write ``df`` as headed delimited text, replacing what is at ``path``.

    With ``replace_partitions_only``, folders of ``partition_by`` values that
    ``df`` lacks stay as they are, and the others are replaced once all rows are written.

    ``single_file`` funnels the rows through one task into one file, which
    suits small reports; large outputs should keep one file per partition.
    """
    writer_df = df.coalesce(1) if single_file else df
    writer = (
        writer_df.write.mode("overwrite")
        .options(**_options(sep))
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read headed delimited text with a declared schema; header names are not trusted.

    ``multi_line`` is needed only when quoted values hold line breaks; it
    reads each file in one task, so it is off by default to keep large files
    splittable.
    """
    return (
        spark.read.schema(schema)
        .options(**_options(sep))
        .option("nullValue", _NEVER_TEXT)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def convert_delimiter(
    spark: SparkSession, src: str, dst: str, from_sep: str = ",", to_sep: str = "|"
) -> None:
    """Rewrite headed text with another separator, values unchanged.

    Every column is read as text, so nothing is re-typed or re-formatted on
    the way through.
    """
    header = spark.read.options(**_options(from_sep)).csv(src).columns
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    write_delimited(read_delimited(spark, src, as_text, from_sep, multi_line=True), dst, to_sep)


def split_by_key(df: DataFrame, path: str, key: str) -> None:
    """One headed comma file set per value of ``key`` (NULL values form one more set).

    Rows keep ``key`` inside the files: the folder partitioning uses a copy of
    it. Spark evens out the writing tasks by size, so a value holding a third
    of the rows is written by as many tasks as its size asks for.
    """
    part = f"_{key}_set"
    out = df.withColumn(part, F.col(key)).hint("rebalance", F.col(part))
    write_delimited(out, path, ",", partition_by=[part])


def read_split(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back the file sets of ``split_by_key``; the folder key is dropped."""
    return read_delimited(spark, path, schema, ",", multi_line=True).select(*[f.name for f in schema.fields])


def write_report_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report as headed CSV, replacing the previous one; one file by default.

    The report is computed and stored first, so when that fails, the previous
    report is still there.
    """
    rows = materialize(df.coalesce(1) if single_file else df)
    try:
        write_delimited(rows, path, ",")
    finally:
        discard(rows)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_report_csv`` back with its schema."""
    return read_delimited(spark, path, schema, ",", multi_line=True)


# Columns of the monthly sales files, all read as text.
SALES_FILE_COLUMNS = ["record_date", "date_block_num", "shop_id", "item_id", "item_price", "item_count_day"]


def read_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sales files (headed comma text) as raw sales rows.

    Every field is read as text and typed like the raw sales table: ids and
    the block number when they are plain integers, the price as a 32-bit
    float, the units and the date left as typed. ``source_file`` is the name
    of the file each row came from. Header lines are skipped per file.
    """
    from tillroll.functions import parsing

    as_text = T.StructType([T.StructField(c, T.StringType()) for c in SALES_FILE_COLUMNS])
    rows = read_delimited(spark, path, as_text, ",").select("*", F.col("_metadata.file_name").alias("_file"))
    price = F.trim("item_price")
    return rows.select(
        "record_date",
        parsing.parse_plain_int("date_block_num", "int").alias("date_block_num"),
        parsing.parse_plain_int("shop_id", "bigint").alias("shop_id"),
        parsing.parse_plain_int("item_id", "bigint").alias("item_id"),
        F.when(price.rlike(parsing.NUMBER_PATTERN), price.try_cast("float")).alias("item_price"),
        "item_count_day",
        F.col("_file").alias("source_file"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )

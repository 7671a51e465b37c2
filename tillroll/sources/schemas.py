"""Declared schemas of every table the library reads or writes.

Schemas are declared, never inferred, so a scan of text files is typed the
same way on every run and at every size.
"""

from pyspark.sql import types as T

# Raw sales rows as delivered in the monthly comma files.
RAW_SALES = T.StructType(
    [
        T.StructField("record_date", T.StringType()),
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_price", T.FloatType()),
        T.StructField("item_count_day", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Typed fact rows.
FACT_COLUMNS = [
    "record_date",
    "date_block_num",
    "shop_id",
    "item_id",
    "item_price",
    "item_count_day",
    "year",
    "month",
    "day",
]
FACTS = T.StructType(
    [
        T.StructField("record_date", T.DateType()),
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_price", T.DecimalType(12, 2)),
        T.StructField("item_count_day", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
# The stored fact table also keeps the file each row came from, so a month can
# be rebuilt without doubling rows that an earlier merge already added.
STORED_FACTS = T.StructType(
    [f for f in FACTS.fields if f.name not in ("year", "month")]
    + [T.StructField("source_file", T.StringType())]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)

ITEMS_RAW = T.StructType(
    [
        T.StructField("item_name", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_category_id", T.LongType()),
    ]
)
CATEGORIES_RAW = T.StructType(
    [
        T.StructField("item_category_name", T.StringType()),
        T.StructField("item_category_id", T.LongType()),
    ]
)
SHOPS_RAW = T.StructType(
    [
        T.StructField("shop_name", T.StringType()),
        T.StructField("shop_id", T.LongType()),
    ]
)
ITEMS = T.StructType(ITEMS_RAW.fields + [T.StructField("item_category_name", T.StringType())])

# One physical line of a delivered daily drop file.
DROP_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
# The six comma-separated fields of a drop line, all as text.
DROP_FIELDS = [
    "record_date",
    "date_block_num",
    "shop_id",
    "item_id",
    "item_price",
    "item_count_day",
]
# The header line every drop file starts with.
DROP_HEADER = ",".join(DROP_FIELDS)

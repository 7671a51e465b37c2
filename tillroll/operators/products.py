"""Products that the catalog lists under several item ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import measures
from tillroll.operators import classification


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """A name in composed Unicode, lower case and with single blanks; NULL for a blank or missing one."""
    return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).lower().split()) or None, na_action="ignore")


def split_products(items: DataFrame) -> DataFrame:
    """(product_id, item_ids, item_name) of catalog items that share a name under two or more ids.

    Spark has no Unicode normal forms, so names pass through Python; the catalog is
    small beside the sales. Punctuation and accents tell names apart.
    """
    named = items.dropDuplicates(["item_id"]).select("item_id", "item_name", plain_name("item_name").alias("_name"))
    return (
        named.filter(F.col("_name").isNotNull())
        .groupBy("_name")
        .agg(
            F.min("item_id").alias("product_id"),
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.min_by("item_name", "item_id").alias("item_name"),
        )
        .filter(F.size("item_ids") > 1)
        .drop("_name")
    )


def consolidate(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, units and ABC/XYZ class of each split product, its ids counted as one item.

    ``rows`` are measure rows. They are reduced to one row per item and month
    before they meet the product ids. All other items keep their own id and take
    part in the ranking. A product without sales has NULL results.
    """
    products = split_products(items)
    ids = products.select(F.explode("item_ids").alias("item_id"), "product_id")
    months = rows.groupBy("item_id", "month").agg(*[F.sum(m).alias(m) for m in measures.MEASURES])
    merged = months.join(ids, "item_id", "left").withColumn("item_id", F.coalesce("product_id", "item_id"))
    classes = classification.classified_items(merged.drop("product_id")).select(*classification.class_columns())
    results = classes.select(F.col("item_id").alias("product_id"), "sales", "items_sold", "ABC", "XYZ")
    return products.join(results, "product_id", "left").select(
        "product_id", "item_ids", "item_name", "sales", "items_sold", "ABC", "XYZ"
    )

"""Scans of the retailer's source tables, stored as Parquet under one folder.

Each scan projects the declared columns only, so Parquet column pruning applies
and later filters push down to the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import schemas

SHOP_SALES = "shop_sales"
CATALOG_ITEMS = "catalog_items"
ITEM_CATEGORIES = "item_categories"
SHOPS = "shops"
SALES_TEXT_FILES = "sales_text_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def shop_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales history rows, one per day, shop and item as loaded."""
    return _read(spark, root, SHOP_SALES, schemas.RAW_SALES)


def catalog_items(spark: SparkSession, root: str) -> DataFrame:
    """The item catalog as parsed from the catalog file."""
    return _read(spark, root, CATALOG_ITEMS, schemas.ITEMS_RAW)


def item_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension."""
    return _read(spark, root, ITEM_CATEGORIES, schemas.CATEGORIES_RAW)


def shops(spark: SparkSession, root: str) -> DataFrame:
    """The shop dimension."""
    return _read(spark, root, SHOPS, schemas.SHOPS_RAW)


def sales_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Daily drop files, one row per physical line."""
    return _read(spark, root, SALES_TEXT_FILES, schemas.DROP_LINES)

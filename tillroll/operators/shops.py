"""Monthly results of each shop, and what is missing from its assortment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures


def scorecard(rows: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue and units per shop and month, its share of the month and growth over a year.

    ``rows`` are measure rows with ``shop_id``; undated ones are left out and a
    NULL shop is one shop. Sales are reduced to one row per shop and month
    before anything else, so the windows only see that small table. Growth
    compares with the same month a year earlier and is NULL when the shop has no
    row there.
    """
    months = (
        rows.filter(F.col("year").isNotNull())
        .groupBy("year", "month", "shop_id")
        .agg(*measures.revenue_sums(), F.sum("units").alias("items_sold"))
        .withColumn("_revenue", measures.summed_revenue())
    )
    of_month = F.sum("_revenue").over(Window.partitionBy("year", "month"))
    year_ago = F.max("_revenue").over(Window.partitionBy("shop_id", "month").orderBy("year").rangeBetween(-1, -1))
    names = shops.select("shop_id", "shop_name").dropDuplicates(["shop_id"])
    return (
        months.withColumns({"_all": of_month, "_ago": year_ago})
        .join(names, "shop_id", "left")
        .select(
            "year",
            "month",
            "shop_id",
            "shop_name",
            measures.to_double("_revenue").alias("sales"),
            "items_sold",
            measures.ratio("_revenue", "_all").alias("share_of_month"),
            measures.to_double("_ago").alias("sales_year_ago"),
            measures.ratio(F.col("_revenue") - F.col("_ago"), "_ago").alias("growth"),
        )
        .orderBy("year", "month", F.asc_nulls_last("shop_id"))
    )


def assortment_gaps(months: DataFrame, classes: DataFrame, known_items: DataFrame, shops: DataFrame) -> DataFrame:
    """Top sellers that a shop has never sold although others sell them now, with the revenue it misses.

    ``months`` holds measures per item, shop and calendar month, ``classes`` the
    classified items. Now is the month of the latest sale; shops without sales
    in it are left out. Of each top seller only the set of shops that ever sold it
    is kept, which the number of shops bounds. The missed revenue is the item's
    of this month times the shop's share of the month.
    """
    latest = months.agg(F.max(F.struct("year", "month")).alias("m")).select("m.*").first()
    now = F.coalesce((F.col("year") == latest.year) & (F.col("month") == latest.month), F.lit(False))
    current = months.filter(now)
    of_shop = current.groupBy("shop_id").agg(*measures.revenue_sums())
    of_shop = of_shop.select("shop_id", measures.summed_revenue().alias("_shop"))
    share = measures.ratio("_shop", F.sum("_shop").over(Window.partitionBy()))  # one row per shop
    open_shops = of_shop.withColumn("_share", share).filter("shop_id IS NOT NULL").drop("_shop")
    ids = sorted(r.shop_id for r in open_shops.select("shop_id").collect())

    top = classes.filter("ABC = 'A'").select("item_id").join(known_items.select("item_id", "item_name"), "item_id")
    this_month = [F.sum(F.when(now, F.col(c))).alias(c) for c in ("revenue", "revenue_wide", "units")]
    sellers = months.groupBy("item_id").agg(F.collect_set("shop_id").alias("_sold_by"), *this_month).filter("units > 0")
    every = F.array(*map(F.lit, ids)).cast("array<bigint>")
    missing = sellers.join(top, "item_id").select(
        "item_id",
        "item_name",
        measures.summed_revenue().alias("_item"),
        F.explode(F.array_except(every, F.col("_sold_by"))).alias("shop_id"),
    )
    names = shops.select("shop_id", "shop_name").dropDuplicates(["shop_id"])
    return (
        missing.join(open_shops, "shop_id")
        .join(names, "shop_id", "left")
        .select(
            "shop_id",
            "shop_name",
            "item_id",
            "item_name",
            (measures.to_double("_item") * F.col("_share")).alias("expected_sales"),
        )
    )

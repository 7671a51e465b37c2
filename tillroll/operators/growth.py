"""How revenue develops: new items by age, and what changed against a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators.facts import looked_up


def launch_cohorts(rows: DataFrame) -> DataFrame:
    """Items still selling, units and revenue of each month's new items, by months since launch.

    An item is new in the calendar month of its first dated row. Sales are reduced
    to one row per item and month first, so the window that finds the launch
    holds no more rows of an item than there are months. Undated rows are left
    out; a NULL item is one item. Ages without sales give no row.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    months = (
        rows.filter(F.col("year").isNotNull())
        .groupBy("item_id", month.alias("_month"))
        .agg(*measures.revenue_sums(), F.sum("units").alias("units"))
        .withColumn("_launch", F.min("_month").over(Window.partitionBy("item_id")))
    )
    return (
        months.groupBy("_launch", (F.col("_month") - F.col("_launch")).alias("age_months"))
        .agg(
            F.count(F.lit(1)).alias("items_selling"),
            F.sum("units").alias("items_sold"),
            *measures.revenue_sums(),
        )
        .select(
            F.floor(F.col("_launch") / 12).cast("int").alias("launch_year"),
            (F.pmod("_launch", F.lit(12)) + 1).alias("launch_month"),
            "age_months",
            "items_selling",
            "items_sold",
            measures.to_double(measures.summed_revenue()).alias("sales"),
        )
        .orderBy("launch_year", "launch_month", "age_months")
    )


def revenue_bridge(rows: DataFrame, known_items: DataFrame) -> DataFrame:
    """Each category's revenue change against the same month a year earlier, split by cause.

    Items sold in both months change by volume (at the earlier mean price) and
    by price (the rest); where a month's units are not above zero there is no
    mean price, and the whole change counts as volume. New and dropped items
    count with their revenue. Volume effects are rounded to 8 decimals per item
    and everything else is exact, so the effects sum to the change. Only known
    items with a date, price and units take part, and only months for which the
    earlier month has such rows too.
    """
    usable = rows.filter("year IS NOT NULL AND price_rows > 0 AND units IS NOT NULL")
    months = usable.groupBy("item_id", "year", "month").agg(*measures.revenue_sums(), F.sum("units").alias("units"))
    months = months.select("item_id", "year", "month", measures.summed_revenue().alias("revenue"), "units")
    # An item has at most one row per calendar month here, so its windows are short.
    window = Window.partitionBy("item_id").orderBy("month", "year")
    sold = F.struct("month", "year", "revenue", "units")
    months = months.withColumns({"_last": F.lag(sold).over(window), "_next": F.lead(sold).over(window)})

    def apart(side: str, years: int):
        """Whether the neighbour is the same month, so many years apart."""
        same = (F.col(f"{side}.month") == F.col("month")) & (F.col(f"{side}.year") == F.col("year") + years)
        return F.coalesce(same, F.lit(False))

    def pair(year, now, u, before, u0):
        names = {"year": year, "now": now, "u": u, "before": before, "u0": u0}
        types = {"year": "int", "now": "decimal(38,2)", "u": "bigint", "before": "decimal(38,2)", "u0": "bigint"}
        return F.struct(*[c.cast(types[n]).alias(n) for n, c in names.items()])

    # A month without the same month a year later also counts there, as a dropped item.
    revenue, units, none = F.col("revenue"), F.col("units"), F.lit(None)
    earlier = [F.when(apart("_last", -1), F.col(f"_last.{c}")) for c in ("revenue", "units")]
    own = pair(F.col("year"), revenue, units, *earlier)
    dropped = pair(F.col("year") + 1, none, none, revenue, units)
    pairs = months.select("item_id", "month", F.inline(F.when(apart("_next", 1), F.array(own)).otherwise(F.array(own, dropped))))
    category = ["item_category_id", "item_category_name"]
    items = pairs.join(looked_up(known_items.select("item_id", *category).distinct()), "item_id")
    now, before, u, u0 = (F.col(c) for c in ("now", "before", "u", "u0"))
    both = now.isNotNull() & before.isNotNull()
    at_old_price = (u - u0).cast("double") * F.try_divide(before.cast("double"), u0.cast("double"))
    exact = "decimal(30,8)"
    change = (now - before).cast(exact)
    volume = F.when((u > 0) & (u0 > 0), at_old_price.cast(exact)).otherwise(change)
    causes = {
        "price_effect": F.when(both, change - volume),
        "volume_effect": F.when(both, volume),
        "new_items": F.when(before.isNull(), now),
        "dropped_items": F.when(now.isNull(), -before),
    }
    sums = {"sales_year_ago": before, "sales": now, **causes}
    categories = items.groupBy("year", "month", *category).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()],
        F.count(now).alias("_now"),
        F.count(before).alias("_before"),
    )
    # At most one row per month and category from here on.
    month = Window.partitionBy("year", "month")
    compared = categories.withColumns({"_n": F.sum("_now").over(month), "_b": F.sum("_before").over(month)})
    columns = ["sales_year_ago", "price_effect", "volume_effect", "new_items", "dropped_items", "sales"]
    return (
        compared.filter("_n > 0 AND _b > 0")
        .select("year", "month", *category, *[measures.to_double(F.round(c, 6)).alias(c) for c in columns])
        .orderBy("year", "month", "item_category_id")
    )

"""ABC/XYZ inventory classification.

ABC ranks items by their running share of revenue from the top seller down;
XYZ measures how steady an item's monthly demand is (coefficient of
variation). Both come from one aggregate of the fact rows at item-by-month
grain: the scan and the big shuffle happen once, partially aggregated on the
map side, and everything after works on one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.operators import ranking
from tillroll.sources.storage import materialize

DEFAULT_ABC = (0.70, 0.95)
DEFAULT_XYZ = (0.1, 0.25)


def _valid():
    return F.col("month").isNotNull()


def _units():
    return F.col("units").cast("decimal(38,0)")


def item_month_totals(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue and units per item and month of year (``month`` NULL for undated rows), and per ``by``.

    ``rows`` are measure rows (``tillroll.functions.measures.fact_measures``)
    or any pre-aggregate of them.
    """
    keys = [*by, "item_id", "month"]
    return rows.groupBy(*keys).agg(*measures.revenue_sums(), F.sum("units").alias("units")).select(
        *keys, measures.summed_revenue().alias("revenue"), "units"
    )


def item_profile(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per item (and ``by``): exact revenue, units and the moments of its monthly units.

    Columns: ``item_id``, ``revenue`` (exact decimal), ``items_sold``,
    ``periods``/``units_sum``/``units_sq`` over months of the year with a
    dated, non-NULL unit sum, and ``dated`` (the item has a dated row).
    """
    return item_month_totals(rows, by).groupBy(*by, "item_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("items_sold"),
        F.count(F.when(_valid(), F.col("units"))).alias("periods"),
        F.sum(F.when(_valid(), _units())).alias("units_sum"),
        F.sum(F.when(_valid(), _units() * _units())).alias("units_sq"),
        F.max(_valid()).alias("dated"),
    )


def grand_totals(profile: DataFrame) -> tuple:
    """Exact total revenue, total units and the number of items with revenue."""
    row = profile.agg(
        F.sum("revenue"), F.sum(F.col("items_sold").cast("decimal(38,0)")), F.count("revenue")
    ).first()
    return row[0], row[1], row[2]


def with_shares(profile: DataFrame, rows_per_bucket: int = ranking.ROWS_PER_BUCKET) -> DataFrame:
    """The profile with shares of revenue and units and the running revenue share.

    ``profile`` should be materialized, or computed deterministically from
    materialized rows, since the running share and the grand totals read it
    more than once. The two grand totals are read once and added as
    literals.
    """
    total_revenue, total_units, with_revenue = grand_totals(profile)
    withtotals = profile.select(
        "*",
        F.lit(total_revenue).cast("decimal(38,2)").alias("_S"),
        F.lit(total_units).cast("decimal(38,0)").alias("_U"),
    )
    running = ranking.running_total_from_top(withtotals, "revenue", "_running", rows_per_bucket, with_revenue)
    return running.select(
        "*",
        measures.ratio("revenue", "_S").alias("proportion_of_sales"),
        measures.ratio("items_sold", "_U").alias("proportion_of_sold"),
        F.when(F.col("revenue").isNull(), measures.ratio("_S", "_S"))
        .otherwise(measures.ratio("_running", "_S"))
        .alias("cumulative_prop_sold"),
    )


def pooled_month_variation(profile: DataFrame) -> DataFrame:
    """``var_coef`` over months of the year; items without a dated row drop out."""
    return profile.filter("dated").select(
        "item_id", measures.variation_from_moments("periods", "units_sum", "units_sq").alias("var_coef")
    )


def calendar_month_variation(rows: DataFrame) -> DataFrame:
    """``var_coef`` over every calendar month of the history, empty months as 0.

    The months run from the earliest to the latest valid date of all facts; a
    month without units adds nothing to the sums, so only the count of
    months needs them. The per-item-and-month units are written once; the
    month span is read from them and used as a literal.
    """
    per_month = materialize(
        rows.filter(F.col("year").isNotNull())
        .groupBy("item_id", "year", "month")
        .agg(F.sum("units").alias("units"))
    )
    month_index = F.col("year") * 12 + F.col("month")
    first, last = per_month.agg(F.min(month_index), F.max(month_index)).first()
    periods = F.lit(None if first is None else last - first + 1).cast("bigint")
    per_item = per_month.groupBy("item_id").agg(
        F.sum(_units()).alias("units_sum"), F.sum(_units() * _units()).alias("units_sq")
    )
    return per_item.select(
        "item_id",
        measures.variation_from_moments(
            periods, F.coalesce("units_sum", F.lit(0)), F.coalesce("units_sq", F.lit(0))
        ).alias("var_coef"),
    )


def abc_class(share: str = "cumulative_prop_sold", bounds=DEFAULT_ABC):
    a, b = bounds
    c = F.col(share)
    return F.when(c <= a, "A").when((c > a) & (c < b), "B").otherwise("C")


def xyz_class(var: str = "var_coef", bounds=DEFAULT_XYZ):
    x, y = bounds
    c = F.col(var)
    return F.when(c <= x, "X").when((c > x) & (c < y), "Y").otherwise("Z")


def classify(shares: DataFrame, variation: DataFrame, abc=DEFAULT_ABC, xyz=DEFAULT_XYZ) -> DataFrame:
    """Shares joined with ``var_coef`` (NULL-safe on ``item_id``) and both classes."""
    v = variation.select(F.col("item_id").alias("_vid"), "var_coef")
    joined = shares.join(v, shares["item_id"].eqNullSafe(v["_vid"]), "left").drop("_vid")
    return joined.withColumn("ABC", abc_class(bounds=abc)).withColumn("XYZ", xyz_class(bounds=xyz))


def classified_items(
    rows: DataFrame,
    abc=DEFAULT_ABC,
    xyz=DEFAULT_XYZ,
    monthly_variation: bool = False,
    rows_per_bucket: int = ranking.ROWS_PER_BUCKET,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Every item with shares, ``var_coef`` and classes, plus exact helper columns.

    Helper columns ``revenue``, ``_S`` and ``_U`` stay for exact sums
    downstream; ``class_columns()`` selects the public ones. The item profile
    is written to the checkpoint folder once and reused, unless a caller that
    removes it afterwards passes its own.
    """
    if monthly_variation:
        # Both the item profile and the calendar-month variation roll up from
        # one aggregate per item and calendar month, written once.
        months = materialize(
            rows.groupBy("item_id", "year", "month").agg(*[F.sum(m).alias(m) for m in measures.MEASURES])
        )
        shares = with_shares(materialize(item_profile(months)), rows_per_bucket)
        return classify(shares, calendar_month_variation(months), abc, xyz)
    profile = profile or materialize(item_profile(rows))
    shares = with_shares(profile, rows_per_bucket)
    # Month-of-year variation comes from the same per-item rows: no join needed.
    pooled = F.when(F.col("dated"), measures.variation_from_moments("periods", "units_sum", "units_sq"))
    return (
        shares.withColumn("var_coef", pooled)
        .withColumn("ABC", abc_class(bounds=abc))
        .withColumn("XYZ", xyz_class(bounds=xyz))
    )


def classes_by_year(rows: DataFrame, abc=DEFAULT_ABC, xyz=DEFAULT_XYZ, rows_per_bucket=ranking.ROWS_PER_BUCKET) -> DataFrame:
    """(year, item_id, revenue, class) with each year's items classified by that year's rows alone.

    The class is both letters together, such as ``AX``. All years are ranked in
    one pass. Undated rows belong to no year.
    """
    profile = materialize(item_profile(rows.filter(F.col("year").isNotNull()), ("year",)))
    totals = profile.groupBy("year").agg(F.sum("revenue").alias("_S"), F.count("revenue").alias("_n"))
    n_rows = totals.agg(F.sum("_n")).first()[0] or 0
    running = ranking.running_totals_by_group(profile, "year", "revenue", "_running", n_rows, rows_per_bucket)
    share = measures.ratio(F.when(F.col("revenue").isNull(), F.col("_S")).otherwise(F.col("_running")), "_S")
    variation = measures.variation_from_moments("periods", "units_sum", "units_sq")
    classed = running.join(totals, "year").withColumns({"cumulative_prop_sold": share, "var_coef": variation})
    return classed.select(
        "year", "item_id", "revenue", F.concat(abc_class(bounds=abc), xyz_class(bounds=xyz)).alias("class")
    )


def class_migration(rows: DataFrame, abc=DEFAULT_ABC, xyz=DEFAULT_XYZ, rows_per_bucket=ranking.ROWS_PER_BUCKET) -> DataFrame:
    """How items move between classes from each year to the next, with their revenue in both.

    Items without rows in one of the two years are of class ``none`` there. Only
    years with rows in the following year too are a starting year.
    """
    classed = materialize(classes_by_year(rows, abc, xyz, rows_per_bucket))
    years = {r["year"] for r in classed.select("year").distinct().collect()}  # bounded by the calendar
    starts = [y for y in years if y + 1 in years]

    def side(name: str, year: str) -> DataFrame:
        """Each item's class as that of the first (``from``) or second (``to``) year of a pair."""
        own = {s: (F.col("class"), F.col("revenue")) if s == name else (F.lit(None), F.lit(None)) for s in ("from", "to")}
        columns = [c.cast(t).alias(f"{s}_{n}") for s, cs in own.items() for c, t, n in zip(cs, ("string", "decimal(38,2)"), "cr")]
        return classed.select(F.expr(year).alias("from_year"), "item_id", *columns).filter(F.col("from_year").isin(starts))

    both = side("from", "year").unionByName(side("to", "year - 1"))
    items = both.groupBy("from_year", "item_id").agg(*[F.max(f"{s}_{n}").alias(f"{s}_{n}") for s in ("from", "to") for n in "cr"])
    return (
        items.groupBy(
            "from_year",
            F.coalesce("from_c", F.lit("none")).alias("from_class"),
            F.coalesce("to_c", F.lit("none")).alias("to_class"),
        )
        .agg(
            F.count(F.lit(1)).alias("number_of_items"),
            measures.to_double(F.sum("from_r")).alias("sales_from"),
            measures.to_double(F.sum("to_r")).alias("sales_to"),
        )
        .orderBy("from_year", "from_class", "to_class")
    )


def class_columns() -> list:
    """The public columns of a classified item."""
    return [
        F.col("item_id"),
        measures.to_double("revenue").alias("sales"),
        F.col("items_sold"),
        F.col("proportion_of_sales"),
        F.col("proportion_of_sold"),
        F.col("cumulative_prop_sold"),
        F.col("var_coef"),
        F.col("ABC"),
        F.col("XYZ"),
    ]


def class_matrix(classes: DataFrame) -> DataFrame:
    """Revenue, shares and item counts per (ABC, XYZ) pair that has items.

    Shares are the pair's exact revenue (or units) over the exact total,
    divided once.
    """
    return (
        classes.groupBy("ABC", "XYZ")
        .agg(
            F.sum("revenue").alias("_rev"),
            F.sum(F.col("items_sold").cast("decimal(38,0)")).alias("_units"),
            F.count(F.lit(1)).alias("number_of_items"),
            F.first("_S").alias("_S"),
            F.first("_U").alias("_U"),
        )
        .select(
            "ABC",
            "XYZ",
            measures.to_double("_rev").alias("total_sales"),
            measures.ratio("_rev", "_S").alias("proportion_of_sales"),
            measures.ratio("_units", "_U").alias("prop_of_sold"),
            "number_of_items",
        )
        .orderBy("ABC", "XYZ")
    )


def class_examples(classes: DataFrame, known_items: DataFrame, n: int = 2) -> DataFrame:
    """Up to ``n`` known items per class pair, lowest ``item_id`` first.

    The per-pair limit runs before the shuffle (Spark's window group limit),
    so each task sends at most ``n`` rows per pair.
    """
    named = classes.select("item_id", "ABC", "XYZ").join(
        known_items.select("item_id", "item_name", "item_category_name"), "item_id", "inner"
    )
    w = Window.partitionBy("ABC", "XYZ").orderBy("item_id")
    return (
        named.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .orderBy("ABC", "XYZ", "item_id")
        .select("ABC", "XYZ", "item_name", "item_category_name")
    )


def segment_top(
    classes: DataFrame, known_items: DataFrame, abc: str, xyz: str, n: int = 10
) -> DataFrame:
    """The ``n`` highest-revenue items of one class pair, named where known.

    Top-k runs per partition before one small merge; names are fetched only
    for the chosen ids (semi join against a broadcast of at most ``n`` ids),
    so the catalog is never shuffled for a ten-row answer.
    """
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("item_id")]
    top = (
        classes.filter((F.col("ABC") == abc) & (F.col("XYZ") == xyz))
        .select("item_id", "revenue", "ABC", "XYZ")
        .orderBy(*order)
        .limit(n)
    )
    names = known_items.select("item_id", "item_name").join(
        F.broadcast(top.select("item_id")), "item_id", "left_semi"
    )
    return (
        top.join(names, "item_id", "left")
        .orderBy(*order)
        .select("item_id", measures.to_double("revenue").alias("sales"), "ABC", "XYZ", "item_name")
    )


def item_totals(rows: DataFrame) -> DataFrame:
    """All-time revenue and units per item, highest revenue first."""
    return (
        rows.groupBy("item_id")
        .agg(*measures.revenue_sums(), F.sum("units").alias("items_sold"))
        .select("item_id", measures.summed_revenue().alias("revenue"), "items_sold")
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("item_id"))
        .select("item_id", measures.to_double("revenue").alias("sales"), "items_sold")
    )

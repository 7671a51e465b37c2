"""DuckDB SQL stating the manifests of the report jobs, used by the tests as an independent check."""

from tillroll.operators import classification_sql as cls_sql
from tillroll.operators import pricing_sql, timeseries_sql
from tillroll.sources.drops_sql import DROPS_CTE

# Report date of the daily job that also loads the drop files.
DROP_REPORT_DATE = "2023-11-30"

DAILY_REPORT = DROPS_CTE + """,
all_facts AS (
    SELECT record_date, item_id, item_price, item_count_day FROM facts_full
    UNION ALL SELECT record_date, item_id, item_price, item_count_day FROM drop_facts
),
today AS (
    SELECT DISTINCT f.item_id, k.item_category_id FROM all_facts f JOIN known_items k ON f.item_id = k.item_id
    WHERE f.record_date = DATE '{d}'
)
SELECT 'by_category' AS report, count(DISTINCT item_category_id) AS row_count FROM today
UNION ALL SELECT 'top_units', least(10, count(*)) FROM today
UNION ALL SELECT 'top_revenue', least(10, count(*)) FROM today
UNION ALL SELECT 'top_movers', least(10, count(*)) FROM today
""".replace("{d}", DROP_REPORT_DATE)

# Report name and the statement of its rows, for the cumulative job.
_CUMULATIVE = {
    "abc_xyz_table": cls_sql.ABC_XYZ_MATRIX,
    "abc_xyz_examples": cls_sql.ABC_XYZ_EXAMPLES,
    "avg_price": pricing_sql.ITEM_AVG_PRICE,
    "top_10_avg_price": pricing_sql.TOP_ITEMS_BY_PRICE,
    "biggest_5_cats": pricing_sql.TOP_CATEGORIES_BY_UNITS,
    "avg_price_biggest_5_cats": pricing_sql.TOP_CATEGORY_ITEM_PRICES,
    "top_10_cats": pricing_sql.TOP_CATEGORIES_BY_PRICE,
    "avg_price_by_cats": pricing_sql.CATEGORY_AVG_PRICE,
    "top_10_ax": cls_sql.SEGMENT_TOP_AX,
    "top_10_bx": cls_sql.SEGMENT_TOP_BX,
    "top_10_cz": cls_sql.SEGMENT_TOP_CZ,
    "sales_by_day": timeseries_sql.TIMELINE_DAILY,
    "sales_by_week": timeseries_sql.TIMELINE_WEEKLY,
    "sales_by_month": timeseries_sql.TIMELINE_MONTHLY,
    "sales_by_days_of_week": timeseries_sql.SEASONAL_DAY_OF_WEEK,
    "sales_by_days_of_month": timeseries_sql.SEASONAL_DAY_OF_MONTH,
    "sales_by_week_of_year": timeseries_sql.SEASONAL_WEEK_OF_YEAR,
    "sales_by_month_of_year": timeseries_sql.SEASONAL_MONTH_OF_YEAR,
    "sales_5_cats_by_days_of_week": timeseries_sql.CATEGORY_SEASONAL_DAY_OF_WEEK,
    "sales_5_cats_by_days_of_month": timeseries_sql.CATEGORY_SEASONAL_DAY_OF_MONTH,
    "sales_5_cats_by_week_of_year": timeseries_sql.CATEGORY_SEASONAL_WEEK_OF_YEAR,
    "sales_5_cats_by_month_of_year": timeseries_sql.CATEGORY_SEASONAL_MONTH_OF_YEAR,
}

CUMULATIVE_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({stmt})) AS row_count" for name, stmt in _CUMULATIVE.items()
)

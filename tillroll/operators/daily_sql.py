"""DuckDB SQL stating the daily reports, used by the tests as an independent check."""

from tillroll.operators.facts_sql import FACTS_CTE

# Report date of the daily reports over the history.
REPORT_DATE = "2023-10-31"

_DAY_ITEMS = FACTS_CTE + """,
day_items AS (
    SELECT item_id, sum(item_price * item_count_day) AS rev, sum(item_count_day) AS units
    FROM facts_full WHERE record_date = DATE '{d}' GROUP BY item_id
)
"""

DAILY_BY_CATEGORY = _DAY_ITEMS.replace("{d}", REPORT_DATE) + """
SELECT k.item_category_id, k.item_category_name, CAST(sum(rev) AS DOUBLE) AS sales,
       CAST(sum(units) AS BIGINT) AS items_sold
FROM day_items d JOIN known_items k ON d.item_id = k.item_id
GROUP BY k.item_category_id, k.item_category_name
ORDER BY sum(rev) DESC NULLS LAST, k.item_category_id
"""

_TOP = _DAY_ITEMS.replace("{d}", REPORT_DATE) + """
SELECT d.item_id, CAST(rev AS DOUBLE) AS sales, CAST(units AS BIGINT) AS items_sold, k.item_name
FROM day_items d JOIN known_items k ON d.item_id = k.item_id
ORDER BY {key} DESC NULLS LAST, d.item_id LIMIT 10
"""

DAILY_TOP_UNITS = _TOP.replace("{key}", "units")
DAILY_TOP_REVENUE = _TOP.replace("{key}", "rev")

_MOVERS = FACTS_CTE + """,
today AS (SELECT item_id, sum(item_count_day) AS u FROM facts_full
          WHERE record_date = DATE '{d}' GROUP BY item_id),
yesterday AS (SELECT item_id, sum(item_count_day) AS u FROM facts_full
              WHERE record_date = DATE '{d}' - INTERVAL 1 DAY GROUP BY item_id),
diff AS (
    SELECT coalesce(t.item_id, y.item_id) AS item_id, t.item_id IS NOT NULL AS sold_today,
           CAST(coalesce(t.u, 0) - coalesce(y.u, 0) AS BIGINT) AS daily_difference
    FROM today t FULL JOIN yesterday y ON t.item_id = y.item_id
)
SELECT d.item_id, d.daily_difference, k.item_name
FROM diff d JOIN known_items k ON d.item_id = k.item_id
{where}
ORDER BY abs(d.daily_difference) DESC, d.item_id LIMIT 10
""".replace("{d}", REPORT_DATE)

DAILY_TOP_MOVERS = _MOVERS.replace("{where}", "WHERE d.sold_today")
DAILY_TOP_MOVERS_WITH_STOPPED = _MOVERS.replace("{where}", "")

_PER_DAY_ITEM = FACTS_CTE + """,
day_items AS (
    SELECT record_date, item_id, sum(item_price * item_count_day) AS rev, sum(item_count_day) AS units
    FROM facts_full WHERE record_date IS NOT NULL GROUP BY record_date, item_id
)
"""

DAILY_CATEGORY_BACKFILL = _PER_DAY_ITEM + """
SELECT d.record_date, k.item_category_id, k.item_category_name, CAST(sum(rev) AS DOUBLE) AS sales,
       CAST(sum(units) AS BIGINT) AS items_sold
FROM day_items d JOIN known_items k ON d.item_id = k.item_id
GROUP BY d.record_date, k.item_category_id, k.item_category_name
"""

DAILY_TOP_REVENUE_BACKFILL = _PER_DAY_ITEM + """,
ranked AS (
    SELECT d.record_date, CAST(row_number() OVER (PARTITION BY d.record_date
                                                   ORDER BY rev DESC NULLS LAST, d.item_id) AS INTEGER) AS rank,
           d.item_id, CAST(rev AS DOUBLE) AS sales, CAST(units AS BIGINT) AS items_sold, k.item_name
    FROM day_items d JOIN known_items k ON d.item_id = k.item_id
)
SELECT * FROM ranked WHERE rank <= 10
"""

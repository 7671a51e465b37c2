"""DuckDB SQL stating the timelines and seasonal profiles, used by the tests as an independent check."""

from tillroll.operators.facts_sql import FACTS_CTE
from tillroll.operators.pricing_sql import _ITEM

TIMELINE_DAILY = FACTS_CTE + """
SELECT record_date, CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales
FROM facts_full GROUP BY record_date ORDER BY record_date NULLS LAST
"""

TIMELINE_WEEKLY = FACTS_CTE + """
SELECT year, week_of_year, sales_per_week,
       CAST(year AS VARCHAR) || '-' || CAST(week_of_year AS VARCHAR) AS "year-week"
FROM (SELECT year, CAST(weekofyear(record_date) AS INTEGER) AS week_of_year,
             CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales_per_week
      FROM facts_full GROUP BY 1, 2)
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

TIMELINE_MONTHLY = FACTS_CTE + """
SELECT year, month, CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales_by_month,
       CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS "year-month"
FROM facts_full GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

_CUTOFF = """,
last_day AS (SELECT max(record_date) AS d FROM facts_full),
cutoff AS (SELECT CASE WHEN month(d) = 12 AND day(d) = 31 THEN year(d) + 1 ELSE year(d) END AS y FROM last_day),
season AS (
    SELECT f.*, CAST(dayofweek(record_date) + 1 AS INTEGER) AS day_of_week,
           CAST(weekofyear(record_date) AS INTEGER) AS week_of_year
    FROM facts_full f, cutoff WHERE record_date IS NOT NULL AND f.year < cutoff.y
)
"""

_SEASONAL = FACTS_CTE + _CUTOFF + """
SELECT {c}, CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales
FROM season GROUP BY {c} ORDER BY {c}
"""

SEASONAL_DAY_OF_WEEK = _SEASONAL.replace("{c}", "day_of_week")
SEASONAL_DAY_OF_MONTH = _SEASONAL.replace("{c}", "day")
SEASONAL_WEEK_OF_YEAR = _SEASONAL.replace("{c}", "week_of_year")
SEASONAL_MONTH_OF_YEAR = _SEASONAL.replace("{c}", "month")

_CATEGORY_SEASONAL = _ITEM + _CUTOFF + """
SELECT s.{c}, k.item_category_id, CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales
FROM season s JOIN known_items k ON s.item_id = k.item_id
WHERE k.item_category_id IN (SELECT item_category_id FROM top5)
GROUP BY 1, 2 ORDER BY 1, 2
"""

CATEGORY_SEASONAL_DAY_OF_WEEK = _CATEGORY_SEASONAL.replace("{c}", "day_of_week")
CATEGORY_SEASONAL_DAY_OF_MONTH = _CATEGORY_SEASONAL.replace("{c}", "day")
CATEGORY_SEASONAL_WEEK_OF_YEAR = _CATEGORY_SEASONAL.replace("{c}", "week_of_year")
CATEGORY_SEASONAL_MONTH_OF_YEAR = _CATEGORY_SEASONAL.replace("{c}", "month")

LABEL_CATEGORIES = _ITEM + _CUTOFF + """,
profile AS (
    SELECT s.month, k.item_category_id, CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales
    FROM season s JOIN known_items k ON s.item_id = k.item_id
    WHERE k.item_category_id IN (SELECT item_category_id FROM top5)
    GROUP BY 1, 2
)
SELECT p.month, p.item_category_id, p.sales, c.item_category_name
FROM profile p LEFT JOIN (SELECT DISTINCT item_category_id, item_category_name FROM item_categories) c
  ON p.item_category_id = c.item_category_id
ORDER BY 1, 2
"""

_PROFILES = "UNION ALL".join(
    f"""
    SELECT '{name}' AS cycle, CAST(s.{c} AS INTEGER) AS position, k.item_category_id,
           CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales
    FROM season s JOIN known_items k ON s.item_id = k.item_id
    WHERE k.item_category_id IN (SELECT item_category_id FROM top5) GROUP BY ALL
    """
    for name, c in [
        ("day_of_week", "day_of_week"), ("day_of_month", "day"), ("week_of_year", "week_of_year"), ("month_of_year", "month")
    ]
)
CATEGORY_SEASONAL_PROFILE_LABELLED = _ITEM + _CUTOFF + f""",
profiles AS ({_PROFILES})
SELECT p.cycle, p.position, p.item_category_id, c.item_category_name, p.sales
FROM profiles p LEFT JOIN (SELECT DISTINCT item_category_id, item_category_name FROM item_categories) c
  ON p.item_category_id = c.item_category_id
"""

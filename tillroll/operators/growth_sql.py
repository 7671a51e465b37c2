"""DuckDB SQL stating launch cohorts and the revenue bridge, used by the tests as an independent check."""

from tillroll.operators.facts_sql import FACTS_CTE

LAUNCH_COHORTS = FACTS_CTE + """,
dated AS (
    SELECT *, year * 12 + month - 1 AS m, min(year * 12 + month - 1) OVER (PARTITION BY item_id) AS launch
    FROM facts_full WHERE record_date IS NOT NULL
)
SELECT CAST(launch // 12 AS INTEGER) AS launch_year, CAST(launch % 12 + 1 AS INTEGER) AS launch_month,
       CAST(m - launch AS INTEGER) AS age_months,
       count(DISTINCT item_id) + CAST(bool_or(item_id IS NULL) AS INTEGER) AS items_selling,
       CAST(sum(item_count_day) AS BIGINT) AS items_sold, CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales
FROM dated GROUP BY launch, m ORDER BY 1, 2, 3
"""

REVENUE_BRIDGE = FACTS_CTE + """,
im AS (
    SELECT year, month, f.item_id, item_category_id, item_category_name,
           sum(item_price * item_count_day) AS s, sum(item_count_day) AS u
    FROM facts_full f JOIN known_items k ON f.item_id = k.item_id
    WHERE record_date IS NOT NULL AND item_price IS NOT NULL AND item_count_day IS NOT NULL GROUP BY ALL
),
months AS (SELECT year, month FROM im INTERSECT SELECT year + 1, month FROM im),
pairs AS (
    SELECT coalesce(n.year, o.year + 1) AS year, coalesce(n.month, o.month) AS month,
           coalesce(n.item_category_id, o.item_category_id) AS item_category_id,
           coalesce(n.item_category_name, o.item_category_name) AS item_category_name,
           n.s, n.u, o.s AS s0, o.u AS u0
    FROM im n FULL JOIN im o ON n.year = o.year + 1 AND n.month = o.month AND n.item_id = o.item_id
),
effects AS (
    SELECT *, s IS NOT NULL AND s0 IS NOT NULL AS both_sold, coalesce(u > 0 AND u0 > 0, false) AS priced,
           CAST(CAST(u - u0 AS DOUBLE) * (CAST(s0 AS DOUBLE) / nullif(CAST(u0 AS DOUBLE), 0)) AS DECIMAL(30, 8)) AS volume
    FROM pairs
)
SELECT year, month, item_category_id, item_category_name,
       coalesce(CAST(sum(s0) AS DOUBLE), 0) AS sales_year_ago,
       CAST(round(coalesce(sum(CASE WHEN both_sold AND priced THEN CAST(s - s0 AS DECIMAL(30, 8)) - volume END), 0), 6) AS DOUBLE) AS price_effect,
       CAST(round(coalesce(sum(CASE WHEN both_sold AND priced THEN volume
                                WHEN both_sold THEN CAST(s - s0 AS DECIMAL(30, 8)) END), 0), 6) AS DOUBLE) AS volume_effect,
       coalesce(CAST(sum(s) FILTER (s0 IS NULL) AS DOUBLE), 0) AS new_items,
       coalesce(-CAST(sum(s0) FILTER (s IS NULL) AS DOUBLE), 0) AS dropped_items,
       coalesce(CAST(sum(s) AS DOUBLE), 0) AS sales
FROM effects JOIN months USING (year, month)
GROUP BY 1, 2, 3, 4
"""

"""DuckDB SQL stating the ABC/XYZ results, used by the tests as an independent check."""

from tillroll.operators.facts_sql import FACTS_CTE

# Per-item totals, shares, running share and month-of-year variation,
# classified with the default thresholds.
CLASSES_CTE = FACTS_CTE + """,
item AS (
    SELECT item_id, sum(item_price * item_count_day) AS rev, sum(item_count_day) AS units
    FROM facts_full GROUP BY item_id
),
im AS (
    SELECT item_id, month, sum(item_count_day) AS u
    FROM facts_full WHERE record_date IS NOT NULL GROUP BY item_id, month
),
var AS (
    SELECT item_id,
           CASE WHEN count(u) > 0 THEN
               sqrt(CAST(count(u) * sum(CAST(u AS HUGEINT) * u) - sum(CAST(u AS HUGEINT)) * sum(CAST(u AS HUGEINT)) AS DOUBLE))
               / nullif(CAST(sum(u) AS DOUBLE), 0) END AS var_coef
    FROM im GROUP BY item_id
),
ym AS (
    SELECT item_id, year, month, sum(item_count_day) AS u
    FROM facts_full WHERE record_date IS NOT NULL GROUP BY item_id, year, month
),
span AS (SELECT max(year * 12 + month) - min(year * 12 + month) + 1 AS n FROM ym),
var_ym AS (
    SELECT item_id,
           sqrt(CAST(max(span.n) * coalesce(sum(CAST(u AS HUGEINT) * u), 0) - coalesce(sum(CAST(u AS HUGEINT)), 0) * coalesce(sum(CAST(u AS HUGEINT)), 0) AS DOUBLE))
           / nullif(CAST(coalesce(sum(u), 0) AS DOUBLE), 0) AS var_coef
    FROM ym, span GROUP BY item_id
),
tot AS (SELECT sum(rev) AS s_all, sum(units) AS u_all FROM item),
shares AS (
    SELECT item.item_id, item.rev, item.units, tot.s_all, tot.u_all,
           CAST(rev AS DOUBLE) / nullif(CAST(s_all AS DOUBLE), 0) AS proportion_of_sales,
           CAST(units AS DOUBLE) / nullif(CAST(u_all AS DOUBLE), 0) AS proportion_of_sold,
           CASE WHEN rev IS NULL THEN CAST(s_all AS DOUBLE) / nullif(CAST(s_all AS DOUBLE), 0)
                ELSE CAST(sum(rev) OVER (ORDER BY rev DESC NULLS LAST
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                     / nullif(CAST(s_all AS DOUBLE), 0) END AS cumulative_prop_sold
    FROM item, tot
),
classes AS (
    SELECT s.*, v.var_coef,
           CASE WHEN cumulative_prop_sold <= 0.70 THEN 'A'
                WHEN cumulative_prop_sold > 0.70 AND cumulative_prop_sold < 0.95 THEN 'B' ELSE 'C' END AS "ABC",
           CASE WHEN v.var_coef <= 0.1 THEN 'X'
                WHEN v.var_coef > 0.1 AND v.var_coef < 0.25 THEN 'Y' ELSE 'Z' END AS "XYZ"
    FROM shares s LEFT JOIN var v ON s.item_id IS NOT DISTINCT FROM v.item_id
),
classes_ym AS (
    SELECT s.*, v.var_coef,
           CASE WHEN cumulative_prop_sold <= 0.70 THEN 'A'
                WHEN cumulative_prop_sold > 0.70 AND cumulative_prop_sold < 0.95 THEN 'B' ELSE 'C' END AS "ABC",
           CASE WHEN v.var_coef <= 0.1 THEN 'X'
                WHEN v.var_coef > 0.1 AND v.var_coef < 0.25 THEN 'Y' ELSE 'Z' END AS "XYZ"
    FROM shares s LEFT JOIN var_ym v ON s.item_id IS NOT DISTINCT FROM v.item_id
)
"""

ITEM_TOTALS = CLASSES_CTE + """
SELECT item_id, CAST(rev AS DOUBLE) AS sales, CAST(units AS BIGINT) AS items_sold
FROM item ORDER BY rev DESC NULLS LAST, item_id NULLS LAST
"""

REVENUE_SHARES = CLASSES_CTE + """
SELECT item_id, CAST(rev AS DOUBLE) AS sales, CAST(units AS BIGINT) AS items_sold,
       proportion_of_sales, proportion_of_sold, cumulative_prop_sold
FROM shares
"""

DEMAND_VARIABILITY = CLASSES_CTE + """
SELECT item_id, var_coef FROM var
"""

DEMAND_VARIABILITY_YEAR_MONTH = CLASSES_CTE + """
SELECT item_id, var_coef FROM var_ym
"""

ABC_XYZ_CLASSIFY = CLASSES_CTE + """
SELECT item_id, CAST(rev AS DOUBLE) AS sales, CAST(units AS BIGINT) AS items_sold,
       proportion_of_sales, proportion_of_sold, cumulative_prop_sold, var_coef, "ABC", "XYZ"
FROM classes
"""

_MATRIX = """
SELECT "ABC", "XYZ", CAST(sum(rev) AS DOUBLE) AS total_sales,
       CAST(sum(rev) AS DOUBLE) / nullif(CAST(max(s_all) AS DOUBLE), 0) AS proportion_of_sales,
       CAST(sum(units) AS DOUBLE) / nullif(CAST(max(u_all) AS DOUBLE), 0) AS prop_of_sold,
       count(*) AS number_of_items
FROM {src} GROUP BY "ABC", "XYZ" ORDER BY "ABC", "XYZ"
"""

ABC_XYZ_MATRIX = CLASSES_CTE + _MATRIX.format(src="classes")
ABC_XYZ_MATRIX_MONTHLY = CLASSES_CTE + _MATRIX.format(src="classes_ym")

ABC_XYZ_EXAMPLES = CLASSES_CTE + """,
named AS (
    SELECT c."ABC", c."XYZ", c.item_id, k.item_name, k.item_category_name,
           row_number() OVER (PARTITION BY c."ABC", c."XYZ" ORDER BY c.item_id) AS rn
    FROM classes c JOIN known_items k ON c.item_id = k.item_id
)
SELECT "ABC", "XYZ", item_name, item_category_name FROM named WHERE rn <= 2
ORDER BY "ABC", "XYZ", item_id
"""

_SEGMENT = CLASSES_CTE + """,
top AS (
    SELECT item_id, rev, "ABC", "XYZ" FROM classes WHERE "ABC" = '{abc}' AND "XYZ" = '{xyz}'
    ORDER BY rev DESC NULLS LAST, item_id NULLS LAST LIMIT 10
)
SELECT t.item_id, CAST(t.rev AS DOUBLE) AS sales, t."ABC", t."XYZ", k.item_name
FROM top t LEFT JOIN known_items k ON t.item_id = k.item_id
ORDER BY t.rev DESC NULLS LAST, t.item_id NULLS LAST
"""

SEGMENT_TOP_AX = _SEGMENT.replace("{abc}", "A").replace("{xyz}", "X")
SEGMENT_TOP_BX = _SEGMENT.replace("{abc}", "B").replace("{xyz}", "X")
SEGMENT_TOP_CZ = _SEGMENT.replace("{abc}", "C").replace("{xyz}", "Z")

# Items classified year by year, and their moves from each year to the next.
CLASS_MIGRATION = FACTS_CTE + """,
im AS (
    SELECT year, item_id, month, sum(item_price * item_count_day) AS rev, sum(item_count_day) AS u
    FROM facts_full WHERE record_date IS NOT NULL GROUP BY ALL
),
item AS (
    SELECT year, item_id, sum(rev) AS rev,
           CASE WHEN count(u) > 0 THEN
               sqrt(CAST(count(u) * sum(CAST(u AS HUGEINT) * u) - sum(CAST(u AS HUGEINT)) * sum(CAST(u AS HUGEINT)) AS DOUBLE))
               / nullif(CAST(sum(u) AS DOUBLE), 0) END AS v
    FROM im GROUP BY ALL
),
shared AS (
    SELECT *, CAST(CASE WHEN rev IS NULL THEN sum(rev) OVER (PARTITION BY year)
                        ELSE sum(rev) OVER (PARTITION BY year ORDER BY rev DESC NULLS LAST
                                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS DOUBLE)
              / nullif(CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE), 0) AS c
    FROM item
),
classed AS (
    SELECT year, item_id, rev,
           CASE WHEN c <= 0.70 THEN 'A' WHEN c > 0.70 AND c < 0.95 THEN 'B' ELSE 'C' END
           || CASE WHEN v <= 0.1 THEN 'X' WHEN v > 0.1 AND v < 0.25 THEN 'Y' ELSE 'Z' END AS class
    FROM shared
),
years AS (
    SELECT DISTINCT a.year FROM classed a WHERE a.year + 1 IN (SELECT year FROM classed)
)
SELECT y.year AS from_year, coalesce(f.class, 'none') AS from_class, coalesce(t.class, 'none') AS to_class,
       count(*) AS number_of_items, CAST(sum(f.rev) AS DOUBLE) AS sales_from, CAST(sum(t.rev) AS DOUBLE) AS sales_to
FROM years y CROSS JOIN (SELECT DISTINCT item_id FROM classed) i
LEFT JOIN classed f ON f.year = y.year AND f.item_id IS NOT DISTINCT FROM i.item_id
LEFT JOIN classed t ON t.year = y.year + 1 AND t.item_id IS NOT DISTINCT FROM i.item_id
WHERE f.year IS NOT NULL OR t.year IS NOT NULL
GROUP BY ALL
"""

"""DuckDB SQL stating the shop scorecard and assortment gaps, used by the tests as an independent check."""

from tillroll.operators.classification_sql import CLASSES_CTE
from tillroll.operators.facts_sql import FACTS_CTE

SHOP_SCORECARD = FACTS_CTE + """,
months AS (
    SELECT year, month, shop_id, sum(item_price * item_count_day) AS rev, CAST(sum(item_count_day) AS BIGINT) AS units
    FROM facts_full WHERE record_date IS NOT NULL GROUP BY ALL
),
alls AS (SELECT year, month, sum(rev) AS rev FROM months GROUP BY ALL)
SELECT m.year, m.month, m.shop_id, s.shop_name, CAST(m.rev AS DOUBLE) AS sales, m.units AS items_sold,
       CAST(m.rev AS DOUBLE) / nullif(CAST(a.rev AS DOUBLE), 0) AS share_of_month,
       CAST(p.rev AS DOUBLE) AS sales_year_ago,
       CAST(m.rev - p.rev AS DOUBLE) / nullif(CAST(p.rev AS DOUBLE), 0) AS growth
FROM months m JOIN alls a ON m.year = a.year AND m.month = a.month
LEFT JOIN months p ON p.year = m.year - 1 AND p.month = m.month AND p.shop_id IS NOT DISTINCT FROM m.shop_id
LEFT JOIN (SELECT DISTINCT shop_id, shop_name FROM shops) s ON s.shop_id = m.shop_id
"""

ASSORTMENT_GAPS = CLASSES_CTE + """,
latest AS (SELECT max(year * 12 + month) AS m FROM facts_full),
now AS (SELECT f.*, item_price * item_count_day AS rev FROM facts_full f, latest WHERE year * 12 + month = latest.m),
open_shops AS (SELECT shop_id, sum(rev) AS rev FROM now WHERE shop_id IS NOT NULL GROUP BY shop_id),
sellers AS (
    SELECT n.item_id, k.item_name, sum(n.rev) AS rev
    FROM now n JOIN known_items k ON n.item_id = k.item_id
    JOIN classes c ON c.item_id = n.item_id AND c."ABC" = 'A'
    GROUP BY ALL HAVING sum(item_count_day) > 0
)
SELECT o.shop_id, s.shop_name, i.item_id, i.item_name,
       CAST(i.rev AS DOUBLE) * (CAST(o.rev AS DOUBLE) / nullif((SELECT CAST(sum(rev) AS DOUBLE) FROM now), 0)) AS expected_sales
FROM open_shops o CROSS JOIN sellers i
LEFT JOIN (SELECT DISTINCT shop_id, shop_name FROM shops) s ON s.shop_id = o.shop_id
WHERE NOT EXISTS (SELECT 1 FROM facts_full f WHERE f.shop_id = o.shop_id AND f.item_id = i.item_id)
"""

"""DuckDB SQL stating the price and category reports, used by the tests as an independent check."""

from tillroll.operators.facts_sql import FACTS_CTE

_ITEM = FACTS_CTE + """,
item AS (
    SELECT item_id, sum(item_price) AS psum, count(item_price) AS pn, sum(item_count_day) AS units
    FROM facts_full GROUP BY item_id
),
cat AS (
    SELECT k.item_category_id, k.item_category_name,
           CAST(sum(psum) AS DOUBLE) / nullif(CAST(sum(pn) AS DOUBLE), 0) AS avg_item_price,
           CAST(sum(units) AS BIGINT) AS items_sold
    FROM item i JOIN known_items k ON i.item_id = k.item_id
    GROUP BY k.item_category_id, k.item_category_name
),
top5 AS (SELECT * FROM cat ORDER BY items_sold DESC NULLS LAST, item_category_id LIMIT 5)
"""

ITEM_AVG_PRICE = _ITEM + """
SELECT item_id, CAST(psum AS DOUBLE) / nullif(CAST(pn AS DOUBLE), 0) AS avg_item_price
FROM item ORDER BY avg_item_price DESC NULLS LAST, item_id NULLS LAST
"""

TOP_ITEMS_BY_PRICE = _ITEM + """
SELECT i.item_id, CAST(psum AS DOUBLE) / nullif(CAST(pn AS DOUBLE), 0) AS avg_item_price, k.item_name
FROM item i JOIN known_items k ON i.item_id = k.item_id
ORDER BY avg_item_price DESC NULLS LAST, i.item_id LIMIT 10
"""

CATEGORY_STATS = _ITEM + "SELECT * FROM cat"

TOP_CATEGORIES_BY_UNITS = _ITEM + "SELECT * FROM top5 ORDER BY items_sold DESC NULLS LAST, item_category_id"

TOP_CATEGORIES_BY_PRICE = _ITEM + """
SELECT * FROM cat ORDER BY avg_item_price DESC NULLS LAST, item_category_id LIMIT 10
"""

CATEGORY_AVG_PRICE = _ITEM + "SELECT item_category_id, avg_item_price FROM cat"

TOP_CATEGORY_ITEM_PRICES = _ITEM + """
SELECT i.item_id, k.item_category_id, k.item_category_name,
       CAST(psum AS DOUBLE) / nullif(CAST(pn AS DOUBLE), 0) AS avg_item_price
FROM item i JOIN known_items k ON i.item_id = k.item_id
WHERE k.item_category_id IN (SELECT item_category_id FROM top5)
"""

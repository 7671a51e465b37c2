"""DuckDB SQL stating the stored warehouse tables, used by the tests as an independent check."""

from tillroll.operators.facts_sql import BUILD_ITEM_DIMENSION, FACTS_CTE
from tillroll.sources.drops_sql import DROPS_CTE

WAREHOUSE_LOAD_SALES = FACTS_CTE + """
SELECT year, month, count(*) AS row_count, CAST(sum(item_count_day) AS BIGINT) AS units,
       CAST(sum(item_price * item_count_day) AS DOUBLE) AS revenue
FROM facts_full GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

WAREHOUSE_LOAD_ITEMS = BUILD_ITEM_DIMENSION
WRITE_ITEMS_TABLE = BUILD_ITEM_DIMENSION

WRITE_SALES_TABLE = FACTS_CTE + """
SELECT year, month, count(*) AS row_count FROM facts_full WHERE record_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

REGISTER_TABLES = FACTS_CTE + """
SELECT 'sales' AS table_name, count(*) AS row_count FROM shop_sales
UNION ALL SELECT 'items', count(*) FROM known_items
"""

RELOAD_MONTHS = DROPS_CTE + """
SELECT year, month, count(*) AS row_count, CAST(sum(item_count_day) AS BIGINT) AS units,
       CAST(sum(item_price * item_count_day) AS DOUBLE) AS revenue
FROM (SELECT year, month, item_count_day, item_price FROM facts_full
      UNION ALL SELECT year, month, item_count_day, item_price FROM drop_facts)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

"""DuckDB SQL stating what the text round trips must give back, used by the tests."""

from tillroll.operators.classification_sql import ABC_XYZ_EXAMPLES

READ_RAW_ITEMS = "SELECT DISTINCT item_name, item_id, item_category_id FROM catalog_items"
CONVERT_DELIMITER = READ_RAW_ITEMS
READ_RAW_CATEGORIES = "SELECT item_category_name, item_category_id FROM item_categories"
READ_RAW_SHOPS = "SELECT shop_name, shop_id FROM shops"
SPLIT_BY_BLOCK = """
SELECT date_block_num, count(*) AS row_count FROM shop_sales GROUP BY 1 ORDER BY 1 NULLS LAST
"""
WRITE_REPORT_CSV = ABC_XYZ_EXAMPLES

"""DuckDB SQL that states the fact rows and known items independently of Spark.

Tests run it over the same Parquet tables, registered as views under their
table names, and compare it with the DataFrame results. Each statement
starts with ``WITH`` so further common table expressions can follow.
"""

# Typed fact rows: the date only when exactly dd.MM.yyyy and real; the float
# price rounded to cents half away from zero; units trimmed and whole.
TYPED_COLUMNS = r"""
        CASE WHEN regexp_full_match(record_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
             THEN CAST(try_strptime(record_date, '%d.%m.%Y') AS DATE) END AS record_date,
        date_block_num,
        shop_id,
        item_id,
        CASE WHEN abs(CAST(item_price AS DOUBLE)) < 1e10
             THEN CAST(CAST(round(CAST(item_price AS DOUBLE) * 100) AS BIGINT) AS DECIMAL(18, 0))
                  * CAST(0.01 AS DECIMAL(3, 2)) END AS item_price,
        CASE WHEN regexp_full_match(trim(item_count_day), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(trim(item_count_day) AS DOUBLE) = floor(TRY_CAST(trim(item_count_day) AS DOUBLE))
              AND TRY_CAST(trim(item_count_day) AS DOUBLE) BETWEEN -2147483648 AND 2147483647
             THEN CAST(TRY_CAST(trim(item_count_day) AS DOUBLE) AS INTEGER) END AS item_count_day
"""

FACTS_CTE = "WITH facts AS (SELECT " + TYPED_COLUMNS + """
    FROM shop_sales
),
facts_full AS (
    SELECT *, year(record_date) AS year, month(record_date) AS month, day(record_date) AS day
    FROM facts
),
known_items AS (
    SELECT i.item_name, i.item_id, i.item_category_id, c.item_category_name
    FROM (SELECT DISTINCT item_name, item_id, item_category_id FROM catalog_items) i
    JOIN (SELECT DISTINCT item_category_name, item_category_id FROM item_categories) c
      ON i.item_category_id = c.item_category_id
)
"""

NORMALIZE_SALES = FACTS_CTE + """
SELECT record_date, date_block_num, shop_id, item_id, item_price, item_count_day, year, month, day
FROM facts_full
"""

BUILD_ITEM_DIMENSION = FACTS_CTE + """
SELECT item_name, item_id, item_category_id, item_category_name FROM known_items
"""

ENRICH_SALES = FACTS_CTE + """
SELECT f.record_date, f.date_block_num, f.shop_id, f.item_id, f.item_price, f.item_count_day,
       f.year, f.month, f.day, k.item_name, k.item_category_id, k.item_category_name
FROM facts_full f JOIN known_items k ON f.item_id = k.item_id
"""

DUPLICATE_SALES_ROWS = """
SELECT record_date, date_block_num, shop_id, item_id, item_price, item_count_day,
       source_file, loaded_at, count(*) AS copies
FROM shop_sales
GROUP BY ALL
HAVING count(*) > 1
"""

VALIDATE_SALES_ROWS = FACTS_CTE + r""",
ids AS (SELECT DISTINCT item_id FROM catalog_items),
checked AS (
    SELECT s.*,
           CASE WHEN regexp_full_match(s.record_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                THEN CAST(try_strptime(s.record_date, '%d.%m.%Y') AS DATE) END AS d,
           CASE WHEN regexp_full_match(trim(s.item_count_day), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND TRY_CAST(trim(s.item_count_day) AS DOUBLE) = floor(TRY_CAST(trim(s.item_count_day) AS DOUBLE))
                 AND TRY_CAST(trim(s.item_count_day) AS DOUBLE) BETWEEN -2147483648 AND 2147483647
                THEN 1 END AS u,
           ids.item_id AS known_id
    FROM shop_sales s LEFT JOIN ids ON s.item_id = ids.item_id
),
reasons AS (
    SELECT record_date, date_block_num, shop_id, item_id, item_price, item_count_day, source_file, loaded_at,
           list_sort(list_filter([
               CASE WHEN d IS NULL THEN 'bad_date' END,
               CASE WHEN u IS NULL THEN 'bad_units' END,
               CASE WHEN item_price IS NULL OR round(CAST(item_price AS DOUBLE) * 100) <= 0 THEN 'bad_price' END,
               CASE WHEN shop_id IS NULL OR item_id IS NULL THEN 'missing_key' END,
               CASE WHEN item_id IS NOT NULL AND known_id IS NULL THEN 'unknown_item' END,
               CASE WHEN date_block_num IS NULL
                      OR (d IS NOT NULL AND date_block_num <> (year(d) - 2021) * 12 + month(d) - 1)
                    THEN 'bad_block' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM checked
)
SELECT * FROM reasons WHERE len(reasons) > 0
"""

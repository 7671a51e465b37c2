"""DuckDB SQL stating parsed drop lines and valid drop rows, used by the tests as an independent check."""

from tillroll.operators.facts_sql import FACTS_CTE, TYPED_COLUMNS

# Drop lines split on commas outside double quotes, typed as the parser does,
# and the valid rows of each file's earliest delivery.
DROPS_CTE = FACTS_CTE + r""",
drop_text AS (
    SELECT file_name, received_at, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
    FROM sales_text_files
),
drop_split AS (
    SELECT file_name, received_at, line_no,
           list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda x: CASE WHEN prefix(x, '"') AND suffix(x, '"') AND length(x) >= 2
                                    THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
    FROM drop_text
    WHERE t <> '' AND t <> 'record_date,date_block_num,shop_id,item_id,item_price,item_count_day'
),
drop_rows AS (
    SELECT file_name, received_at, line_no,
           f[1] AS record_date,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS date_block_num,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS shop_id,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(f[5]) AS DECIMAL(12, 2)) END AS item_price,
           CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND TRY_CAST(trim(f[6]) AS DOUBLE) = floor(TRY_CAST(trim(f[6]) AS DOUBLE))
                 AND TRY_CAST(trim(f[6]) AS DOUBLE) BETWEEN -2147483648 AND 2147483647
                THEN CAST(TRY_CAST(trim(f[6]) AS DOUBLE) AS INTEGER) END AS item_count_day
    FROM drop_split
),
first_delivery AS (SELECT file_name, min(received_at) AS received_at FROM sales_text_files GROUP BY file_name),
drop_facts AS (
    SELECT CAST(try_strptime(r.record_date, '%d.%m.%Y') AS DATE) AS record_date, r.date_block_num, r.shop_id,
           r.item_id, r.item_price, r.item_count_day,
           year(CAST(try_strptime(r.record_date, '%d.%m.%Y') AS DATE)) AS year,
           month(CAST(try_strptime(r.record_date, '%d.%m.%Y') AS DATE)) AS month,
           day(CAST(try_strptime(r.record_date, '%d.%m.%Y') AS DATE)) AS day,
           r.file_name
    FROM drop_rows r JOIN first_delivery d ON r.file_name = d.file_name AND r.received_at = d.received_at
    WHERE regexp_full_match(r.record_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
      AND try_strptime(r.record_date, '%d.%m.%Y') IS NOT NULL
      AND r.item_count_day IS NOT NULL AND r.shop_id IS NOT NULL AND r.item_id IS NOT NULL
      AND r.item_price > 0
)
"""

READ_RAW_SALES = DROPS_CTE + """
SELECT file_name, received_at, line_no, record_date, date_block_num, shop_id, item_id, item_price, item_count_day
FROM drop_rows
"""

INGEST_SALES_DROPS = DROPS_CTE + "SELECT * FROM drop_facts"

STREAM_INGEST_DROPS = INGEST_SALES_DROPS

STREAM_DAILY_REVENUE = DROPS_CTE + """
SELECT record_date, CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales,
       CAST(sum(item_count_day) AS BIGINT) AS items_sold, count(*) AS row_count
FROM drop_facts GROUP BY record_date ORDER BY record_date
"""

STREAM_DAILY_CATEGORY_REPORT = DROPS_CTE + """
SELECT d.record_date, k.item_category_id, k.item_category_name,
       CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales, CAST(sum(item_count_day) AS BIGINT) AS items_sold
FROM drop_facts d JOIN known_items k ON d.item_id = k.item_id
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

INGEST_DELIVERY_FOLDER = DROPS_CTE + """,
deliveries AS (
    SELECT file_name, received_at, received_at = min(received_at) OVER (PARTITION BY file_name) AS first
    FROM (SELECT DISTINCT file_name, received_at FROM sales_text_files)
),
data_lines AS (SELECT file_name, received_at, count(*) AS n FROM drop_rows GROUP BY ALL),
loaded AS (SELECT file_name, count(*) AS n FROM drop_facts GROUP BY ALL)
SELECT d.file_name, d.received_at, CASE WHEN first THEN 'loaded' ELSE 'redelivered' END AS status,
       coalesce(l.n, 0) AS data_lines,
       CASE WHEN first THEN coalesce(f.n, 0) ELSE 0 END AS loaded_rows,
       CASE WHEN first THEN coalesce(l.n, 0) - coalesce(f.n, 0) ELSE 0 END AS quarantined_lines
FROM deliveries d LEFT JOIN data_lines l USING (file_name, received_at) LEFT JOIN loaded f USING (file_name)
"""

RESTATE_DAILY_REPORTS = DROPS_CTE + """,
late AS (SELECT d.* FROM drop_facts d WHERE item_id IN (SELECT item_id FROM known_items)),
touched AS (
    SELECT DISTINCT record_date FROM late WHERE record_date <= (SELECT max(record_date) FROM facts_full)
),
every AS (
    SELECT record_date, item_id, item_price * item_count_day AS rev, item_count_day AS units, true AS old FROM facts_full
    UNION ALL
    SELECT record_date, item_id, item_price * item_count_day, item_count_day, false FROM late
)
SELECT e.record_date, k.item_category_id, k.item_category_name,
       CAST(sum(rev) FILTER (old) AS DOUBLE) AS sales_before, CAST(sum(rev) AS DOUBLE) AS sales,
       CAST(sum(units) FILTER (old) AS BIGINT) AS items_sold_before, CAST(sum(units) AS BIGINT) AS items_sold
FROM every e JOIN known_items k ON e.item_id = k.item_id
WHERE e.record_date IN (SELECT record_date FROM touched)
GROUP BY ALL
"""

COMPACT_SALES_TABLE = DROPS_CTE + """,
every AS (
    SELECT year, month, item_price, item_count_day FROM facts_full
    UNION ALL SELECT year, month, item_price, item_count_day FROM drop_facts
)
SELECT year, month, count(*) AS row_count, CAST(sum(item_count_day) AS BIGINT) AS units,
       CAST(sum(item_price * item_count_day) AS DOUBLE) AS revenue, CAST(1 AS BIGINT) AS files
FROM every GROUP BY year, month
"""

BUILD_SALES_LEDGER = DROPS_CTE + """,
once AS (SELECT copies, """ + TYPED_COLUMNS + """FROM (SELECT *, count(*) AS copies FROM shop_sales GROUP BY ALL)),
every AS (
    SELECT record_date, shop_id, item_id, item_price, item_count_day, copies FROM once
    WHERE record_date IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
      AND item_count_day IS NOT NULL AND item_price > 0
    UNION ALL
    SELECT record_date, shop_id, item_id, item_price, item_count_day, copies
    FROM (SELECT *, count(*) AS copies FROM drop_facts GROUP BY ALL)
)
SELECT record_date, shop_id, item_id, CAST(sum(item_price * item_count_day) AS DOUBLE) AS sales,
       CAST(sum(item_count_day) AS BIGINT) AS items_sold, count(*) AS rows_counted,
       CAST(sum(copies - 1) AS BIGINT) AS copies_dropped
FROM every GROUP BY ALL
"""

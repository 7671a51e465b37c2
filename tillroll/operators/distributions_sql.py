"""DuckDB SQL stating the exact price distributions, used by the tests as an independent check."""

from tillroll.operators.pricing_sql import _ITEM

_VALUES = _ITEM + """,
item_avg AS (
    SELECT item_id, CAST(psum AS DOUBLE) / nullif(CAST(pn AS DOUBLE), 0) AS avg_item_price FROM item
),
trimmed AS (
    SELECT * FROM item_avg
    WHERE avg_item_price <= (SELECT quantile_cont(avg_item_price, 0.95) FROM item_avg)
),
cat_avg AS (SELECT item_category_id, avg_item_price FROM cat)
"""

TRIM_PRICE_OUTLIERS = _VALUES + "SELECT item_id, avg_item_price FROM trimmed"

_HISTOGRAM = _VALUES + """,
v AS (SELECT avg_item_price AS x FROM {src} WHERE avg_item_price IS NOT NULL),
r AS (SELECT min(x) AS m, greatest(1, CAST(ceil((max(x) - min(x)) / {w}) AS INTEGER)) AS k FROM v),
b AS (SELECT CAST(least(floor((x - m) / {w}), k - 1) AS INTEGER) AS bin, count(*) AS c FROM v, r GROUP BY 1),
bins AS (SELECT CAST(g.generate_series AS INTEGER) AS bin, m FROM r, generate_series(0, r.k - 1) g WHERE m IS NOT NULL)
SELECT bins.bin, m + bins.bin * {w}.0 AS bin_start, m + bins.bin * {w}.0 + {w}.0 AS bin_end,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM bins LEFT JOIN b ON bins.bin = b.bin ORDER BY bins.bin
"""

ITEM_PRICE_HISTOGRAM = _HISTOGRAM.replace("{src}", "trimmed").replace("{w}", "200")
CATEGORY_PRICE_HISTOGRAM = _HISTOGRAM.replace("{src}", "cat_avg").replace("{w}", "500")

_SUMMARY = _VALUES + """,
long AS (
    SELECT '{a}' AS "column", CAST({a} AS DOUBLE) AS value FROM {src}
    UNION ALL SELECT 'avg_item_price', avg_item_price FROM {src}
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY "column" ORDER BY "column" = 'avg_item_price'
"""

ITEM_PRICE_SUMMARY = _SUMMARY.replace("{a}", "item_id").replace("{src}", "item_avg")
CATEGORY_PRICE_SUMMARY = _SUMMARY.replace("{a}", "item_category_id").replace("{src}", "cat_avg")

CATEGORY_PRICE_DENSITY = _VALUES + """,
v AS (
    SELECT k.item_category_id, CAST(i.psum AS DOUBLE) / nullif(CAST(i.pn AS DOUBLE), 0) AS x
    FROM item i JOIN known_items k ON i.item_id = k.item_id
    WHERE k.item_category_id IN (SELECT item_category_id FROM top5)
),
p AS (
    SELECT item_category_id, count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h, min(x) AS lo_x, max(x) AS hi_x
    FROM v WHERE x IS NOT NULL GROUP BY 1 HAVING count(x) >= 2 AND stddev_samp(x) > 0
),
g AS (
    SELECT p.*, CAST(s.generate_series AS INTEGER) AS grid_index,
           CASE WHEN s.generate_series = 199 THEN hi_x + 3 * h
                ELSE (lo_x - 3 * h) + s.generate_series * (((hi_x + 3 * h) - (lo_x - 3 * h)) / 199) END AS gx
    FROM p, generate_series(0, 199) s
)
SELECT g.item_category_id, g.grid_index, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / (max(g.n) * max(g.h) * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.item_category_id = v.item_category_id AND v.x IS NOT NULL
GROUP BY g.item_category_id, g.grid_index, g.gx
ORDER BY 1, 2
"""

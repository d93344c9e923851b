SELECT window_start, window_end, symbol, avg_price, row_count AS "count", max_price, min_price
FROM (WITH shape(size, slide) AS (VALUES (30, 30)) FROM {{window_figures}})

SELECT window_start, symbol, open_price AS start_price, close_price AS end_price,
       max_price, min_price, row_count AS tick_count, change_pct
FROM (WITH shape(size, slide) AS (VALUES (60, 60)) FROM {{window_figures}})
WHERE abs(change_pct) > 2

SELECT window_start, symbol, open_price AS start_price, close_price AS current_price,
       change_pct, avg_feed_change AS avg_change
FROM (WITH shape(size, slide) AS (VALUES (300, 300)) FROM {{window_figures}})

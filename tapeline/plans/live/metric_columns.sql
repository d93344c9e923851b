SELECT window_start AS period_start, window_end AS period_end, symbol,
       avg_price, max_price, min_price, tick_count, price_stddev, avg_feed_change AS avg_change_pct,
       open_price AS period_open, close_price AS period_close, change_pct AS period_change_pct
FROM (WITH shape(size, slide) AS (VALUES (30, 10)) FROM {{window_figures}})

SELECT window_start, window_end, symbol,
       avg_price AS ma_5min, tick_count AS count_5min,
       max_price AS high_5min, min_price AS low_5min, price_stddev AS volatility_5min,
       open_price AS open_5min, close_price AS close_5min, change_pct AS change_pct_5min
FROM (WITH shape(size, slide) AS (VALUES (300, 60)) FROM {{window_figures}})

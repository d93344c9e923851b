SELECT window_start, window_end, symbol,
       avg_price AS ma_15min, tick_count AS count_15min,
       max_price AS high_15min, min_price AS low_15min, price_stddev AS volatility_15min,
       open_price AS open_15min, close_price AS close_15min, change_pct AS change_pct_15min
FROM (WITH shape(size, slide) AS (VALUES (900, 60)) FROM {{window_figures}})

WITH bars AS {{minute_bars}}, grid AS (
    SELECT symbol,
           unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 1 MINUTE))
               AS minute_start
    FROM bars
    GROUP BY symbol, bar_start::DATE
)
SELECT grid.symbol, minute_start, close_price,
       CASE WHEN bar_start = minute_start THEN tick_count ELSE 0 END AS tick_count,
       date_diff('minute', bar_start, minute_start)::INT AS idle_minutes
FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND minute_start >= bar_start

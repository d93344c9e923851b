SELECT symbol,
       (hour(event_time) * 60 + minute(event_time) // 30 * 30)::INT AS slot_minute,
       count(*) AS tick_count,
       count(DISTINCT event_time::DATE) AS active_days,
       tick_count / sum(tick_count) OVER (PARTITION BY symbol) AS symbol_share,
       sum(tick_count) OVER (PARTITION BY slot_minute) / sum(tick_count) OVER () AS market_share
FROM ticks
WHERE symbol IS NOT NULL
GROUP BY symbol, slot_minute

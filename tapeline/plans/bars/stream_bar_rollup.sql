SELECT symbol, time_bucket(INTERVAL 15 MINUTES, bar_start) AS window_start,
       count(*) AS bar_count,
       sum(tick_count)::BIGINT AS tick_count,
       avg(close_price) AS avg_close,
       avg(abs(change_pct)) AS avg_abs_change_pct,
       count(*) FILTER (abs(change_pct) > 2) AS spike_count
FROM {{minute_bars}}
WHERE window_start + INTERVAL 17 MINUTES <= (SELECT max(event_time) FROM {{positive_ticks}})
GROUP BY symbol, window_start

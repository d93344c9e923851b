-- Each symbol's change in every five-minute window that its positive ticks occupy.
SELECT symbol,
       time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
       first(price ORDER BY event_time, tick_id) AS open_price,
       last(price ORDER BY event_time, tick_id) AS close_price,
       max(price) AS high_price,
       min(price) AS low_price,
       count(*) AS tick_count,
       (close_price - open_price) / open_price * 100 AS change_pct
FROM {{positive_ticks}}
GROUP BY symbol, window_start

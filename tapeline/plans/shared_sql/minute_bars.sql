-- One bar per symbol and occupied clock minute of the positive ticks.
SELECT symbol,
       date_trunc('minute', event_time) AS bar_start,
       first(price ORDER BY event_time, tick_id) AS open_price,
       last(price ORDER BY event_time, tick_id) AS close_price,
       max(price) AS high_price,
       min(price) AS low_price,
       count(*) AS tick_count,
       (close_price - open_price) / open_price * 100 AS change_pct
FROM {{positive_ticks}}
GROUP BY symbol, bar_start

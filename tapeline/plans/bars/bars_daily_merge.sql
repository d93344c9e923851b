SELECT symbol, date_trunc('minute', event_time) AS minute_start,
       first(price ORDER BY event_time, tick_id) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY event_time, tick_id) AS close_price,
       avg(price) AS avg_price,
       count(*) AS tick_count,
       count(DISTINCT received_at::DATE) AS load_count,
       max(received_at::DATE) AS last_load
FROM {{positive_ticks}}
GROUP BY symbol, minute_start

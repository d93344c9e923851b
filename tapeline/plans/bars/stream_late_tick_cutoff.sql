SELECT date_trunc('minute', event_time) AS window_start, symbol,
       first(price ORDER BY event_time, tick_id) FILTER (price IS NOT NULL) AS start_price,
       last(price ORDER BY event_time, tick_id) FILTER (price IS NOT NULL) AS end_price,
       max(price) AS max_price,
       min(price) AS min_price,
       count(*) AS tick_count
FROM {{delivered_ticks}}
WHERE closed_until IS NULL OR window_start + INTERVAL 1 MINUTE > closed_until
GROUP BY window_start, symbol

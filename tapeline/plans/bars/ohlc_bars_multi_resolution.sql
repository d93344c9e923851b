SELECT bar_seconds, symbol,
       time_bucket(to_seconds(bar_seconds), event_time) AS bar_start,
       first(price ORDER BY event_time, tick_id) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY event_time, tick_id) AS close_price,
       avg(price) AS avg_price,
       stddev_samp(price) AS price_stddev,
       count(*) AS tick_count
FROM (SELECT *, unnest([60, 300, 3600, 86400]) AS bar_seconds FROM {{positive_ticks}})
GROUP BY bar_seconds, symbol, bar_start

SELECT *,
       count(*) OVER span AS count_5min,
       avg(price) OVER span AS ma_5min,
       max(price) OVER span AS high_5min,
       min(price) OVER span AS low_5min
FROM (SELECT DISTINCT tick_id, symbol, event_time, price FROM {{positive_ticks}})
WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(event_time)
                RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)

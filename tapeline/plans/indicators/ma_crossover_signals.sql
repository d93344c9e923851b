WITH averages AS (
    SELECT symbol, date_trunc('minute', event_time) + to_minutes(age) AS signal_time,
           avg(price) FILTER (age <= 5) AS ma_5min,
           avg(price) AS ma_15min
    FROM (SELECT *, unnest(generate_series(1, 15)) AS age FROM {{positive_ticks}})
    GROUP BY symbol, signal_time
    HAVING abs(ma_5min - ma_15min) > 1e-9 * ma_15min
)
SELECT symbol, signal_time, if(ma_5min > ma_15min, 'up', 'down') AS direction, ma_5min, ma_15min
FROM averages
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY signal_time)

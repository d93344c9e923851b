WITH used AS (
    SELECT DISTINCT tick_id, symbol, event_time, price FROM {{positive_ticks}}
), bands AS (
    SELECT symbol, date_trunc('minute', event_time) + to_minutes(age) AS applies_to,
           avg(price) AS ma_5min, stddev_samp(price) AS volatility_5min
    FROM (SELECT *, unnest(generate_series(1, 5)) AS age FROM used)
    GROUP BY symbol, applies_to
    HAVING count(*) >= 5 AND min(price) < max(price)
)
SELECT used.*, ma_5min, volatility_5min, (price - ma_5min) / volatility_5min AS z_score
FROM used JOIN bands ON used.symbol = bands.symbol AND date_trunc('minute', event_time) = applies_to
WHERE abs(z_score) > 2.000001

WITH newest AS (
    SELECT *, window_start::DATE = max(window_start::DATE) OVER () AS is_recent
    FROM {{ranked_revisions}} WHERE age = 1
),
parts AS (
    SELECT *, date_trunc('hour', window_start) AS hour,
           if(avg_price IS NOT NULL AND tick_count > 0, tick_count, NULL) AS n
    FROM newest
    WHERE NOT is_recent AND epoch_us(window_start) % 30000000 = 0
      AND window_end = window_start + INTERVAL 30 SECONDS
),
centred AS (
    SELECT *, sum(avg_price * n) OVER whole / sum(n) OVER whole AS mean
    FROM parts WINDOW whole AS (PARTITION BY symbol, hour)
),
hours AS (
    SELECT symbol, hour, hour + INTERVAL 1 HOUR, any_value(mean), max(max_price), min(min_price),
           sum(tick_count)::BIGINT,
           sqrt(sum((n - 1) * coalesce(price_stddev, 0) ** 2 + n * (avg_price - mean) ** 2)
                / nullif(sum(n) - 1, 0)),
           first(period_open ORDER BY window_start) FILTER (period_open IS NOT NULL) AS opened,
           last(period_close ORDER BY window_start) FILTER (period_close IS NOT NULL) AS closed
    FROM centred GROUP BY symbol, hour
)
SELECT 'recent' AS tier, symbol, window_start, window_end, avg_price, max_price, min_price,
       tick_count, price_stddev, period_open, period_close, period_change_pct
FROM newest WHERE is_recent
UNION ALL
SELECT 'hourly', *, (closed - opened) / nullif(opened, 0) * 100 FROM hours

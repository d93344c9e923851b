WITH changes AS (
    SELECT window_seconds, symbol,
           first(price ORDER BY event_time, tick_id) AS open_price,
           (last(price ORDER BY event_time, tick_id) - open_price)
               / nullif(open_price, 0) * 100 AS change_pct
    FROM (SELECT *, unnest([30, 60, 300]) AS window_seconds FROM ticks WHERE price IS NOT NULL)
    GROUP BY window_seconds, symbol, time_bucket(to_seconds(window_seconds), event_time)
), settings AS (
    SELECT window_seconds, unnest([1, 2, 3, 5, 10]) AS threshold_pct
    FROM (VALUES (30), (60), (300)) AS lengths(window_seconds)
)
SELECT window_seconds, threshold_pct,
       count(change_pct) AS window_count,
       count(*) FILTER (change_pct > threshold_pct) AS up_alerts,
       count(*) FILTER (change_pct < -threshold_pct) AS down_alerts,
       count(DISTINCT symbol) FILTER (abs(change_pct) > threshold_pct) AS alerted_symbols
FROM settings LEFT JOIN changes USING (window_seconds)
GROUP BY window_seconds, threshold_pct

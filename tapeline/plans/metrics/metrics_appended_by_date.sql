-- The stored metrics, and each window as it stands after every date that has one of its ticks.
WITH copies AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) - to_seconds(10 * step) AS window_start
    FROM ticks, range(3) steps(step)
),
revisions AS (SELECT DISTINCT symbol, window_start, event_time::DATE AS through FROM copies)
SELECT * EXCLUDE (row_id, run_id, batch_id) FROM stock_aggregates
UNION ALL
SELECT r.symbol, r.window_start, r.window_start + INTERVAL 30 SECONDS,
       avg(price), max(price), min(price), count(price), stddev_samp(price),
       first(price ORDER BY event_time, tick_id) FILTER (price IS NOT NULL) AS opened,
       last(price ORDER BY event_time, tick_id) FILTER (price IS NOT NULL) AS closed,
       (closed - opened) / nullif(opened, 0) * 100
FROM revisions r
JOIN copies c ON c.symbol IS NOT DISTINCT FROM r.symbol AND c.window_start = r.window_start
             AND c.event_time::DATE <= r.through
GROUP BY r.symbol, r.window_start, r.through

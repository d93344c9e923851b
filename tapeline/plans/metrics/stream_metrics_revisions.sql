WITH accepted AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) - to_seconds(back) AS window_start
    FROM (SELECT *, unnest([0, 10, 20]) AS back FROM {{delivered_ticks}})
    WHERE closed_until IS NULL OR window_start + INTERVAL 30 SECONDS > closed_until
), revisions AS (
    SELECT DISTINCT symbol, window_start, delivery_date FROM accepted
)
SELECT r.symbol, r.window_start, r.delivery_date,
       (row_number() OVER history)::INT AS revision,
       lead(r.delivery_date) OVER history IS NULL AS is_latest,
       count(price) AS tick_count,
       avg(price) AS avg_price,
       first(price ORDER BY event_time, tick_id) FILTER (price IS NOT NULL) AS period_open,
       last(price ORDER BY event_time, tick_id) FILTER (price IS NOT NULL) AS period_close
FROM revisions r
JOIN accepted a
  ON a.symbol IS NOT DISTINCT FROM r.symbol
 AND a.window_start = r.window_start
 AND a.delivery_date <= r.delivery_date
GROUP BY r.symbol, r.window_start, r.delivery_date
WINDOW history AS (PARTITION BY r.symbol, r.window_start ORDER BY r.delivery_date)

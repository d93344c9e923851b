WITH used AS (
    SELECT DISTINCT tick_id, symbol, event_time, price FROM {{positive_ticks}}
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY event_time, tick_id)
               - row_number() OVER (PARTITION BY symbol, price ORDER BY event_time, tick_id) AS run
    FROM used
)
SELECT first(tick_id ORDER BY event_time, tick_id) AS first_tick_id, symbol, price,
       min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS tick_count
FROM numbered
GROUP BY symbol, event_time::DATE, price, run
HAVING tick_count >= 3 AND run_end >= run_start + INTERVAL 5 MINUTES

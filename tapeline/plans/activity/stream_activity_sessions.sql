WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS pause
    FROM {{positive_ticks}}
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECONDS)
                  OVER (PARTITION BY symbol ORDER BY event_time) AS burst
    FROM paused
)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS tick_count,
       first(price ORDER BY event_time, tick_id) AS open_price,
       last(price ORDER BY event_time, tick_id) AS close_price,
       max(price) AS high_price,
       min(price) AS low_price
FROM numbered
GROUP BY symbol, burst
HAVING last_time + INTERVAL 2 MINUTES
       <= (SELECT date_trunc('millisecond', max(event_time)) FROM paused)

WITH minutes AS (
    SELECT symbol, date_trunc('minute', event_time) AS minute_start,
           count(DISTINCT tick_id) AS tick_count
    FROM ticks
    WHERE symbol IS NOT NULL
    GROUP BY symbol, minute_start
)
SELECT *, (sum(tick_count) OVER before)::BIGINT AS prior_count,
       15 * tick_count / prior_count AS surge_ratio
FROM minutes
WINDOW before AS (PARTITION BY symbol ORDER BY minute_start
                  RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY tick_count >= 5 AND prior_count >= 1 AND 5 * tick_count > prior_count

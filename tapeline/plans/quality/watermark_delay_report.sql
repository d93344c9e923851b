WITH trailing_by AS (
    SELECT feed,
           max(epoch_us(event_time)) OVER (ORDER BY epoch_us(received_at)
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - epoch_us(event_time) AS lateness
    FROM ticks
)
SELECT feed, delay_seconds,
       count(*) AS tick_count,
       count(*) FILTER (lateness > delay_seconds::BIGINT * 1000000) AS late_count,
       late_count / tick_count AS late_share
FROM (SELECT *, unnest([0, 10, 60, 120, 300, 3600]) AS delay_seconds FROM trailing_by)
GROUP BY feed, delay_seconds

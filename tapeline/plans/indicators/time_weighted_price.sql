WITH spans AS (
    SELECT symbol, price, event_time AS since,
           least(lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time, tick_id),
                 event_time + INTERVAL 5 MINUTES) AS until
    FROM {{positive_ticks}}
), pieces AS (
    SELECT symbol, price, date_trunc('hour', since) + to_hours(later) AS hour_start,
           epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(since, hour_start)) AS micros
    FROM (SELECT *, unnest([0, 1]) AS later FROM spans)
)
SELECT symbol, hour_start,
       sum(micros)::BIGINT AS covered_micros,
       sum(price * micros) / sum(micros) AS twap
FROM pieces
WHERE micros > 0
GROUP BY symbol, hour_start

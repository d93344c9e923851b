WITH expected AS (
    SELECT symbol, unnest((SELECT list(DISTINCT event_time::DATE) FROM ticks)) AS trade_date,
           min(interval_seconds) AS interval_seconds
    FROM watchlists
    WHERE symbol IS NOT NULL
    GROUP BY symbol
), instants AS (
    SELECT symbol, event_time, event_time::DATE AS trade_date,
           epoch_us(event_time) - lag(epoch_us(event_time))
               OVER (PARTITION BY symbol, trade_date ORDER BY event_time) AS pause
    FROM (SELECT DISTINCT symbol, event_time FROM ticks WHERE price IS NOT NULL)
)
SELECT symbol, trade_date, interval_seconds,
       count(event_time) AS instant_count,
       count(*) FILTER (pause > interval_seconds::BIGINT * 2000000) AS gap_count,
       sum(if(pause > interval_seconds::BIGINT * 2000000, pause, 0))::BIGINT AS gap_micros,
       max(pause) AS longest_pause_micros
FROM expected LEFT JOIN instants USING (symbol, trade_date)
GROUP BY symbol, trade_date, interval_seconds

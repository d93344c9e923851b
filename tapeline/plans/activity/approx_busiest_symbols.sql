SELECT event_time::DATE AS trade_date, symbol, count(*) AS estimated_ticks,
       (sum(count(*)) OVER (PARTITION BY trade_date))::BIGINT AS day_ticks
FROM ticks
WHERE symbol IS NOT NULL
GROUP BY trade_date, symbol
QUALIFY 100 * estimated_ticks >= day_ticks

WITH changes AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, symbol,
           first(price ORDER BY event_time, tick_id) AS start_price,
           last(price ORDER BY event_time, tick_id) AS current_price,
           (current_price - start_price) / nullif(start_price, 0) * 100 AS change_pct
    FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
    GROUP BY window_start, symbol
)
SELECT window_start, if(change_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER podium)::INT AS place,
       symbol, start_price, current_price, change_pct
FROM changes
WHERE change_pct <> 0
WINDOW podium AS (PARTITION BY window_start, change_pct > 0 ORDER BY abs(change_pct) DESC, symbol)
QUALIFY place <= 5

SELECT symbol, tick_id, event_time, price, percent_change, feed
FROM ticks
WHERE symbol IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, tick_id DESC) = 1

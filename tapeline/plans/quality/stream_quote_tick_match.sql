WITH used_ticks AS {{positive_ticks}}, used_quotes AS {{quoted_prices}}, tick_minutes AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start,
           count(*) AS tick_count, avg(price) AS tick_avg
    FROM used_ticks
    GROUP BY symbol, window_start
), quote_minutes AS (
    SELECT symbol, date_trunc('minute', fetched_at) AS window_start,
           count(*) AS quote_count, avg(quote_price) AS quote_avg
    FROM used_quotes
    GROUP BY symbol, window_start
)
SELECT *, quote_avg / tick_avg AS price_ratio
FROM tick_minutes JOIN quote_minutes USING (symbol, window_start)
WHERE window_start + INTERVAL 2 MINUTES <= (SELECT max(event_time) FROM used_ticks)
  AND window_start + INTERVAL 2 MINUTES <= (SELECT max(fetched_at) FROM used_quotes)

WITH feed AS (
    SELECT symbol, fetched_at AS event_time, request_id AS position,
           numbers[1] AS price, numbers[3] AS percent_change
    FROM {{judged_replies}}
    WHERE outcome = 'ok'
)
SELECT symbol, period_start AS window_start, period_end AS window_end,
       avg_price, max_price, min_price
FROM {{metric_columns}}
ORDER BY window_start DESC, symbol
LIMIT 50

SELECT request_id, symbol,
       numbers[1] AS current_price,
       numbers[2] AS change,
       numbers[3] AS percent_change,
       numbers[4] AS high,
       numbers[5] AS low,
       numbers[6] AS open,
       numbers[7] AS previous_close,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp",
       provider AS source
FROM {{judged_replies}}
WHERE outcome = 'ok'

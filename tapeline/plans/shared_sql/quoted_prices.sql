-- Successful replies with a positive price.
SELECT request_id, symbol, fetched_at, numbers[1] AS quote_price
FROM {{judged_replies}}
WHERE http_status < 400 AND quote_price > 0

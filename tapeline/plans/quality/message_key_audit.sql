SELECT body ->> 'symbol' AS symbol,
       count(*) AS message_count,
       count(DISTINCT partition_id) AS partition_count,
       count(*) FILTER (msg_key IS NULL) AS unkeyed_count,
       count(*) FILTER (msg_key <> encode(body ->> 'symbol')) AS miskeyed_count
FROM {{message_objects}}
WHERE symbol IS NOT NULL
GROUP BY symbol

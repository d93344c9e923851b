-- Each message as a tick; `position` is its place in tick order.
WITH fields AS (
    SELECT partition_id, msg_offset, broker_time, msg_value, body,
           body ->> 'symbol' AS symbol,
           body ->> 'timestamp' AS "timestamp",
           body ->> 'source' AS source,
           [CASE WHEN json_type(body, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN (body ->> name)::DOUBLE END
            FOR name IN ['current_price', 'price', 'change', 'percent_change',
                         'high', 'low', 'open', 'previous_close']] AS numbers
    FROM {{message_objects}}
)
SELECT partition_id, msg_offset, symbol,
       numbers[1] AS current_price,
       coalesce(numbers[1], numbers[2]) AS price,
       numbers[3] AS change,
       numbers[4] AS percent_change,
       numbers[5] AS high,
       numbers[6] AS low,
       numbers[7] AS open,
       numbers[8] AS previous_close,
       "timestamp", source,
       CASE WHEN regexp_full_match(
                "timestamp",
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(try_cast(
                regexp_replace("timestamp", '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
       END AS stated_time,
       broker_time,
       coalesce(stated_time, broker_time) AS event_time,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN price IS NULL THEN 'no_price'
            ELSE 'valid' END AS outcome,
       msg_value,
       (event_time, partition_id, msg_offset) AS position
FROM fields

WITH members AS (
    SELECT broker_time, body, unnest(json_keys(body)) AS field_name FROM {{message_objects}}
), typed AS (
    SELECT broker_time, field_name,
           CASE json_type(body, field_name)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
           END AS json_type,
           CASE WHEN field_name IN ('symbol', 'timestamp', 'source') THEN 'string'
                WHEN field_name IN ('current_price', 'price', 'change', 'percent_change',
                                    'high', 'low', 'open', 'previous_close') THEN 'number'
           END AS expected
    FROM members
)
SELECT field_name, json_type,
       count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       CASE WHEN expected IS NULL THEN 'unknown'
            WHEN json_type IN (expected, 'null') THEN 'ok'
            ELSE 'wrong_type' END AS verdict
FROM typed
GROUP BY field_name, json_type, expected

-- Each provider reply with its outcome, and the values of its quote that are JSON numbers.
WITH parsed AS (
    SELECT *, CASE WHEN json_type(try(payload::JSON)) = 'OBJECT' THEN try(payload::JSON) END AS body
    FROM quote_responses
)
SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN body IS NULL THEN 'unreadable'
            WHEN coalesce(json_type(body, 'c'), 'NULL') = 'NULL' THEN 'no_data'
            WHEN NOT list_has_all(json_keys(body), ['d', 'dp', 'h', 'l', 'o', 'pc'])
                THEN 'incomplete'
            ELSE 'ok' END AS outcome,
       [CASE WHEN json_type(body, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN (body ->> name)::DOUBLE END
        FOR name IN ['c', 'd', 'dp', 'h', 'l', 'o', 'pc']] AS numbers
FROM parsed

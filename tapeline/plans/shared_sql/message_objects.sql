-- Each message with its value as a JSON object, or null if it is unreadable.
SELECT *, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS body
FROM (SELECT *, try(decode(msg_value)::JSON) AS value FROM tick_records)

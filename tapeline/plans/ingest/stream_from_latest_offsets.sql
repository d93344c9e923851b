SELECT partition_id,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) AS message_count,
       max(broker_time) AS last_broker_time
FROM tick_records
WHERE broker_time::DATE > (SELECT min(broker_time)::DATE FROM tick_records)
GROUP BY partition_id

SELECT source,
       count(*) AS message_count,
       count(*) FILTER ("timestamp" IS NULL) AS missing_count,
       count("timestamp") FILTER (stated_time IS NULL) AS malformed_count,
       count(*) FILTER (stated_time > broker_time) AS ahead_count,
       coalesce(max(epoch_us(stated_time) - epoch_us(broker_time))
                FILTER (stated_time > broker_time), 0) AS max_ahead_micros
FROM {{decoded_messages}}
WHERE outcome <> 'unreadable'
GROUP BY source

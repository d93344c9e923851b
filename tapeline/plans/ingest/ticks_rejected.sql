SELECT partition_id, msg_offset, outcome, symbol, source, event_time,
       octet_length(msg_value)::INT AS value_bytes
FROM {{decoded_messages}}
WHERE outcome <> 'valid'

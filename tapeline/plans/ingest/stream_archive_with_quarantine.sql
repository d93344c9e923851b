SELECT partition_id, msg_offset, outcome, symbol, price, event_time, event_time::DATE AS event_date
FROM {{decoded_messages}}

SELECT partition_id, msg_offset, symbol, current_price, price, change, percent_change,
       high, low, open, previous_close, "timestamp", source, event_time
FROM {{decoded_messages}}

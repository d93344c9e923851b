WITH feed AS {{decoded_messages}}
SELECT * FROM {{spike_columns}}
WHERE window_start + INTERVAL 2 MINUTES <= (SELECT max(event_time) FROM feed)

WITH feed AS {{decoded_messages}}
SELECT * FROM {{long_moving_average_columns}}
WHERE window_end + INTERVAL 2 MINUTES <= (SELECT max(event_time) FROM feed)

WITH feed AS {{decoded_messages}}
SELECT * FROM {{moving_average_columns}}

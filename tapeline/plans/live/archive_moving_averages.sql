WITH feed AS {{archived_ticks}}
SELECT * FROM {{moving_average_columns}}

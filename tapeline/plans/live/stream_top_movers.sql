WITH feed AS {{decoded_messages}}
SELECT * FROM {{mover_columns}} ORDER BY change_pct DESC NULLS LAST

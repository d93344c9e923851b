WITH feed AS {{archived_ticks}}
SELECT * FROM {{mover_columns}} ORDER BY change_pct DESC NULLS LAST

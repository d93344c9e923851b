SELECT symbol, count(*) OVER (PARTITION BY symbol) AS window_count,
       period_start AS window_start, tick_count, avg_price
FROM {{archive_symbol_metrics}}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY tick_count DESC, period_start) = 1

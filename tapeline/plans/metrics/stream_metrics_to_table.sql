WITH feed AS {{decoded_messages}}
SELECT symbol, period_start AS window_start, period_end AS window_end,
       avg_price, max_price, min_price, tick_count, price_stddev,
       period_open, period_close, period_change_pct
FROM {{metric_columns}}

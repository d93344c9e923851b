SELECT 'moving_averages' AS output_name, window_start, symbol,
       open_5min AS open_price, close_5min AS close_price, change_pct_5min AS change_pct
FROM {{stream_moving_averages}}
UNION ALL
SELECT 'price_spikes', window_start, symbol, start_price, end_price, change_pct
FROM {{stream_price_spikes}}
UNION ALL
SELECT 'metrics', window_start, symbol, period_open, period_close, period_change_pct
FROM {{stream_metrics_to_table}}
UNION ALL
SELECT 'top_movers', window_start, symbol, start_price, current_price, change_pct
FROM {{stream_top_movers}}

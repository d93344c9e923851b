SELECT symbol, window_start, window_end, avg_price, max_price, min_price, tick_count, price_stddev,
       period_open, period_close, period_change_pct, run_id, batch_id, stored_rows
FROM {{ranked_revisions}}
WHERE age = 1

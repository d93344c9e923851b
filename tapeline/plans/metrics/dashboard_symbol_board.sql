SELECT symbol, window_start, window_end, avg_price, max_price, min_price
FROM stock_aggregates
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY window_start DESC, window_end DESC, run_id DESC, batch_id DESC, row_id DESC) = 1

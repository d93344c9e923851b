SELECT symbol, window_start, window_end, avg_price, max_price, min_price
FROM stock_aggregates
ORDER BY window_start DESC, symbol NULLS LAST, row_id DESC
LIMIT 50

SELECT symbol, window_start, window_end, avg_price, max_price, min_price
FROM {{ranked_revisions}}
WHERE age = 1
ORDER BY window_start DESC, symbol NULLS LAST, window_end
LIMIT 50

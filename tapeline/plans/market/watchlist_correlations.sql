WITH changes AS {{five_minute_changes}}, pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM watchlists a JOIN watchlists b USING (watchlist_id)
    WHERE a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, count(*) AS window_count,
       CASE WHEN min(a.change_pct) < max(a.change_pct) AND min(b.change_pct) < max(b.change_pct)
            THEN corr(a.change_pct, b.change_pct) END AS correlation
FROM pairs
JOIN changes a ON a.symbol = symbol_a
JOIN changes b ON b.symbol = symbol_b AND b.window_start = a.window_start
GROUP BY symbol_a, symbol_b
HAVING window_count >= 10

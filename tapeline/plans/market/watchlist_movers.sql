WITH members AS (
    SELECT watchlist_id, symbol, count(*) OVER (PARTITION BY watchlist_id) AS member_count
    FROM (SELECT DISTINCT watchlist_id, symbol FROM watchlists WHERE symbol IS NOT NULL)
)
SELECT watchlist_id, window_start, member_count,
       count(*) AS quoted_count,
       avg(change_pct) AS avg_change_pct,
       first(symbol ORDER BY change_pct DESC, symbol) AS best_symbol,
       max(change_pct) AS best_change_pct,
       first(symbol ORDER BY change_pct, symbol) AS worst_symbol,
       min(change_pct) AS worst_change_pct
FROM members JOIN {{five_minute_changes}} USING (symbol)
GROUP BY watchlist_id, window_start, member_count

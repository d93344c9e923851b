WITH RECURSIVE spikes AS (
    SELECT symbol, bar_start, change_pct > 0 AS is_up FROM {{minute_bars}} WHERE abs(change_pct) > 2
), links AS (
    SELECT a.symbol, b.symbol AS other
    FROM spikes a JOIN spikes b USING (bar_start, is_up)
    WHERE a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 2
), reachable(symbol, other) AS (
    SELECT symbol, symbol FROM spikes
    UNION
    SELECT r.symbol, links.other FROM reachable r JOIN links ON links.symbol = r.other
)
SELECT symbol,
       (SELECT count(*) FROM spikes WHERE spikes.symbol = r.symbol) AS spike_count,
       (SELECT count(*) FROM links WHERE links.symbol = r.symbol) AS link_count,
       min(other) AS group_symbol,
       count(DISTINCT other) AS group_size
FROM reachable r
GROUP BY symbol

WITH profiles AS (
    SELECT * FROM company_profiles
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY symbol, fetched_at)
)
SELECT window_start, industry,
       count(*) AS symbol_count,
       avg(change_pct) AS avg_change_pct,
       sum(change_pct * market_cap) FILTER (market_cap > 0)
           / sum(market_cap) FILTER (market_cap > 0) AS weighted_change_pct
FROM {{five_minute_changes}} c
ASOF LEFT JOIN profiles p ON c.symbol = p.symbol AND window_start >= fetched_at
GROUP BY window_start, industry

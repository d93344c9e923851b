WITH names AS (
    SELECT symbol, last(company_name ORDER BY fetched_at, fetch_id) AS company_name
    FROM company_profiles
    GROUP BY symbol
)
SELECT DISTINCT watchlist_id, symbol, bar_start AS window_start, change_pct, company_name
FROM {{minute_bars}} JOIN watchlists USING (symbol) LEFT JOIN names USING (symbol)
WHERE abs(change_pct) > 2
  AND bar_start + INTERVAL 2 MINUTES <= (SELECT max(event_time) FROM {{positive_ticks}})

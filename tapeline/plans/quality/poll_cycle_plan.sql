SELECT watchlist_id,
       count(DISTINCT symbol) AS symbol_count,
       min(interval_seconds) AS wanted_seconds,
       symbol_count * 60 / nullif(wanted_seconds, 0) AS wanted_calls_per_minute,
       greatest(symbol_count, wanted_seconds)::DOUBLE AS cycle_seconds,
       symbol_count <= wanted_seconds AS fits_budget
FROM watchlists
GROUP BY watchlist_id

SELECT run_id,
       count(*) AS stored_rows,
       count(DISTINCT batch_id) AS batch_count,
       count(DISTINCT (symbol, window_start, window_end)) AS window_count,
       count(*) - count(DISTINCT (batch_id, symbol, window_start, window_end)) AS replayed_rows,
       count(*) FILTER (age = 1) AS current_rows,
       count(*) FILTER (age = 1 AND tick_count < most_ticks) AS shrunk_windows
FROM {{ranked_revisions}}
GROUP BY run_id

-- Each stored metrics row with its age among its window's revisions; the newest has age 1.
SELECT *,
       row_number() OVER (same_window ORDER BY run_id DESC, batch_id DESC, row_id DESC) AS age,
       count(*) OVER same_window AS stored_rows,
       max(tick_count) OVER same_window AS most_ticks
FROM stock_aggregates
WINDOW same_window AS (PARTITION BY symbol, window_start, window_end)

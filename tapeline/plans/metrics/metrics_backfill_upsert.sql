WITH versions AS (
    SELECT symbol, period_start AS window_start, period_end AS window_end,
           avg_price, max_price, min_price, tick_count, price_stddev,
           period_open, period_close, period_change_pct, true AS recomputed
    FROM {{archive_symbol_metrics}}
    UNION ALL
    SELECT * EXCLUDE (run_id, batch_id, stored_rows), false FROM {{aggregates_compaction}}
)
SELECT * EXCLUDE (recomputed),
       CASE WHEN count(*) OVER same_window = 2 THEN 'updated'
            WHEN recomputed THEN 'inserted'
            ELSE 'kept' END AS origin
FROM versions
WINDOW same_window AS (PARTITION BY symbol, window_start, window_end)
QUALIFY recomputed OR origin = 'kept'

WITH days AS (
    SELECT symbol, event_time::DATE AS trade_date,
           first(price ORDER BY event_time, tick_id) AS open_price,
           max(price) AS high_price,
           min(price) AS low_price,
           last(price ORDER BY event_time, tick_id) AS close_price,
           count(*) AS tick_count
    FROM {{positive_ticks}}
    GROUP BY symbol, trade_date
), changes AS (
    SELECT *,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prior_close,
           (open_price - prior_close) / prior_close * 100 AS gap_pct,
           (close_price - prior_close) / prior_close * 100 AS change_pct
    FROM days
)
SELECT *,
       CASE WHEN change_pct IS NOT NULL
            THEN rank() OVER (PARTITION BY trade_date ORDER BY change_pct DESC NULLS LAST)
       END::INT AS mover_rank
FROM changes

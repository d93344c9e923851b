WITH returns AS (
    SELECT symbol, bar_start::DATE AS trade_date,
           100 * ln(close_price / lag(close_price)
                    OVER (PARTITION BY symbol, trade_date ORDER BY bar_start)) AS log_return
    FROM {{minute_bars}}
)
SELECT symbol, trade_date,
       count(*) AS return_count,
       sqrt(sum(log_return ^ 2)) AS realized_vol,
       sqrt(coalesce(sum(log_return ^ 2) FILTER (log_return < 0), 0)) AS downside_vol,
       max(abs(log_return)) AS max_abs_return
FROM returns
WHERE log_return IS NOT NULL
GROUP BY symbol, trade_date

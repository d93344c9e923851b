WITH falls AS (
    SELECT symbol, tick_id, event_time, price,
           max(price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS peak,
           (peak - price) / peak * 100 AS drawdown
    FROM {{positive_ticks}}
), troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, event_time, tick_id) = 1
)
SELECT symbol, t.drawdown AS drawdown_pct, t.peak AS peak_price,
       min(f.event_time) FILTER (f.price = t.peak) AS peak_time,
       t.price AS trough_price, t.event_time AS trough_time,
       min(f.event_time) FILTER (t.drawdown > 0 AND f.price >= t.peak
                                 AND (f.event_time, f.tick_id) > (t.event_time, t.tick_id))
           AS recovery_time
FROM troughs t JOIN falls f USING (symbol)
GROUP BY ALL

WITH bars AS {{minute_bars}}
SELECT s.symbol, s.bar_start AS window_start, s.change_pct, s.close_price AS end_price,
       last(b.close_price ORDER BY b.bar_start)
           FILTER (b.bar_start <= s.bar_start + INTERVAL 5 MINUTES) AS price_5min,
       last(b.close_price ORDER BY b.bar_start) AS price_15min,
       (price_5min - end_price) / end_price * 100 AS after_5min_pct,
       (price_15min - end_price) / end_price * 100 AS after_15min_pct
FROM bars s
LEFT JOIN bars b
  ON b.symbol = s.symbol
 AND b.bar_start > s.bar_start
 AND b.bar_start <= s.bar_start + INTERVAL 15 MINUTES
WHERE abs(s.change_pct) > 2
GROUP BY s.symbol, s.bar_start, s.change_pct, s.close_price

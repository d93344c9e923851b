SELECT request_id, q.symbol, fetched_at, quote_price, tick_id, price AS tick_price,
       epoch_us(fetched_at) - epoch_us(event_time) AS age_micros,
       (quote_price - price) / price * 100 AS divergence_pct
FROM {{quoted_prices}} q
LEFT JOIN {{positive_ticks}} t
  ON t.symbol = q.symbol AND event_time BETWEEN fetched_at - INTERVAL 60 SECONDS AND fetched_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, tick_id DESC) = 1

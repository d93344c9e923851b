WITH averages AS (
    SELECT symbol, date_trunc('minute', event_time) + to_minutes(age) AS signal_time,
           avg(price) FILTER (age <= 5) AS short_mean,
           avg(price) AS long_mean
    FROM (SELECT *, unnest(generate_series(1, 15)) AS age FROM {{positive_ticks}})
    GROUP BY symbol, signal_time
    HAVING abs(short_mean - long_mean) > 1e-9 * long_mean
),
orders AS (
    SELECT a.symbol, signal_time, short_mean > long_mean AS buys, open_price AS fill
    FROM averages a ASOF JOIN {{minute_bars}} b ON a.symbol = b.symbol AND signal_time <= bar_start
    QUALIFY buys <> lag(buys, 1, false) OVER (PARTITION BY a.symbol ORDER BY signal_time)
),
last_prices AS (
    SELECT symbol, last(price ORDER BY event_time, tick_id) AS last_price
    FROM {{positive_ticks}} GROUP BY symbol
),
trades AS (
    SELECT symbol, signal_time AS entry_signal, fill AS entry_price,
           lead(signal_time) OVER later AS exit_signal,
           coalesce(lead(fill) OVER later, last_price) AS exit_price
    FROM orders JOIN last_prices USING (symbol)
    WINDOW later AS (PARTITION BY symbol ORDER BY signal_time)
    QUALIFY buys
)
SELECT *, product(exit_price / entry_price) OVER so_far AS growth,
       exit_price / first(entry_price) OVER so_far AS hold_growth
FROM trades
WINDOW so_far AS (PARTITION BY symbol ORDER BY entry_signal)

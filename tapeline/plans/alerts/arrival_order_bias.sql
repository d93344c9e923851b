WITH minutes AS (
    SELECT event_time::DATE AS trade_date,
           first(price ORDER BY event_time, tick_id) AS open_price,
           last(price ORDER BY event_time, tick_id) AS close_price,
           first(price ORDER BY received_at, tick_id) AS first_arrived,
           last(price ORDER BY received_at, tick_id) AS last_arrived,
           abs((close_price - open_price) / open_price * 100) > 2 AS due,
           abs((last_arrived - first_arrived) / first_arrived * 100) > 2 AS raised
    FROM {{positive_ticks}}
    GROUP BY trade_date, symbol, date_trunc('minute', event_time)
)
SELECT trade_date,
       count(*) AS window_count,
       count(*) FILTER (open_price <> first_arrived OR close_price <> last_arrived)
           AS distorted_count,
       count(*) FILTER (due) AS spike_count,
       count(*) FILTER (due AND NOT raised) AS missed_alerts,
       count(*) FILTER (raised AND NOT due) AS false_alerts
FROM minutes
GROUP BY trade_date

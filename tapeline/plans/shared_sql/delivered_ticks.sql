-- Each tick with its daily delivery, and the time up to which earlier deliveries closed windows.
WITH deliveries AS (
    SELECT received_at::DATE AS delivery_date,
           max(max(event_time)) OVER (ORDER BY delivery_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 MINUTE AS closed_until
    FROM ticks
    GROUP BY delivery_date
)
SELECT * FROM ticks JOIN deliveries ON received_at::DATE = delivery_date

WITH surrounded AS (
    SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id
                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
                                EXCLUDE CURRENT ROW) AS neighbours
    FROM (SELECT DISTINCT tick_id, symbol, event_time, price
          FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL)
)
SELECT tick_id, symbol, event_time, price,
       (list_sort(neighbours)[(len(neighbours) + 1) // 2]
            + list_sort(neighbours)[len(neighbours) // 2 + 1]) / 2 AS neighbour_median
FROM surrounded
WHERE len(neighbours) >= 4 AND neighbour_median > 0
  AND (price < neighbour_median / 2 OR price > neighbour_median * 2)

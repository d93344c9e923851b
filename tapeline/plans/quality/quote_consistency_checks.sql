WITH checks AS (
    SELECT feed,
           unnest(['positive_price', 'range_order', 'price_in_range',
                   'change_matches', 'percent_matches']) AS rule_name,
           unnest([price > 0,
                   day_low <= day_high,
                   if(day_low + day_high IS NULL, NULL, price BETWEEN day_low AND day_high),
                   abs(price - previous_close - price_change) <= 0.005,
                   abs((price - previous_close) / nullif(previous_close, 0) * 100 - percent_change)
                       <= 0.005]) AS holds
    FROM ticks
)
SELECT feed, rule_name,
       count(holds) AS checked_count,
       count(*) FILTER (NOT holds) AS failed_count,
       count(*) FILTER (holds IS NULL) AS skipped_count
FROM checks
GROUP BY feed, rule_name

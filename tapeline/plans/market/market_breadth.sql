SELECT window_start,
       count(*) FILTER (change_pct > 0) AS advancers,
       count(*) FILTER (change_pct < 0) AS decliners,
       count(*) FILTER (change_pct = 0) AS unchanged,
       median(change_pct) AS median_change_pct,
       (sum(advancers - decliners)
            OVER (PARTITION BY window_start::DATE ORDER BY window_start))::BIGINT
           AS net_advance_line
FROM {{five_minute_changes}}
GROUP BY window_start

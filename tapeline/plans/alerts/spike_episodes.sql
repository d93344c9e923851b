WITH spikes AS (
    SELECT *, bar_start - lag(bar_start) OVER (PARTITION BY symbol ORDER BY bar_start) AS pause
    FROM {{minute_bars}}
    WHERE abs(change_pct) > 2
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES)
                  OVER (PARTITION BY symbol ORDER BY bar_start) AS episode
    FROM spikes
)
SELECT symbol,
       min(bar_start) AS episode_start,
       max(bar_start) + INTERVAL 1 MINUTE AS episode_end,
       count(*) AS spike_count,
       count(*) FILTER (change_pct > 0) AS up_count,
       first(open_price ORDER BY bar_start) AS start_price,
       last(close_price ORDER BY bar_start) AS end_price,
       max(abs(change_pct)) AS peak_abs_pct
FROM numbered
GROUP BY symbol, episode

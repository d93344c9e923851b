SELECT provider, date_trunc('hour', fetched_at) AS hour_start, outcome,
       count(*) AS reply_count,
       count(DISTINCT symbol) AS symbol_count,
       reply_count / sum(reply_count) OVER (PARTITION BY provider, hour_start) AS reply_share
FROM {{judged_replies}}
GROUP BY provider, hour_start, outcome

SELECT provider, date_trunc('minute', fetched_at) AS minute_start,
       count(*) AS call_count,
       greatest(call_count - 60, 0) AS calls_over_budget,
       count(*) FILTER (http_status = 429) AS rate_limited_count
FROM quote_responses
GROUP BY provider, minute_start

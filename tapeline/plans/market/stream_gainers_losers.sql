SELECT * FROM {{top_gainers_losers}}
WHERE window_start + INTERVAL 7 MINUTES
      <= (SELECT max(event_time) FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL)

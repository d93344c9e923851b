-- Figures per symbol and window. The enclosing query supplies the ticks as `feed`, and the windows'
-- length and spacing in seconds as `shape(size, slide)`.
SELECT symbol,
       time_bucket(to_seconds(slide), event_time) - to_seconds(slide * step) AS window_start,
       window_start + to_seconds(any_value(size)) AS window_end,
       count(*) AS row_count,
       count(price) AS tick_count,
       avg(price) AS avg_price,
       max(price) AS max_price,
       min(price) AS min_price,
       stddev_samp(price) AS price_stddev,
       avg(percent_change) AS avg_feed_change,
       first(price ORDER BY position) FILTER (price IS NOT NULL) AS open_price,
       last(price ORDER BY position) FILTER (price IS NOT NULL) AS close_price,
       (close_price - open_price) / nullif(open_price, 0) * 100 AS change_pct
FROM (SELECT *, unnest(range(size // slide)) AS step
      FROM (SELECT *, (SELECT size FROM shape) AS size, (SELECT slide FROM shape) AS slide
            FROM feed))
GROUP BY symbol, window_start

-- Each row of the archive; `position` is its place in tick order.
SELECT *, (event_time, tick_id) AS position FROM ticks

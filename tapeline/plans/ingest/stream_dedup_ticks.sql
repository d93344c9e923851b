SELECT DISTINCT symbol, feed, event_time, price FROM ticks

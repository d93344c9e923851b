SELECT tick_id, symbol, price, event_time FROM ticks SEMI JOIN watchlists USING (symbol)

"""OHLC bars for charts and end-of-day reports."""

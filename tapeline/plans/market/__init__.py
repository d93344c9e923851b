"""Market, industry and watchlist analytics."""

"""DataFrame-to-DataFrame operators that do not read or write tables."""

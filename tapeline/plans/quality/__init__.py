"""Data quality audits for feeds, topic messages and prices."""

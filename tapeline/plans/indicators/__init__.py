"""Trend and risk indicators per symbol."""

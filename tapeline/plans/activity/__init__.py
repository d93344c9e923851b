"""Tick volume and activity patterns per symbol."""

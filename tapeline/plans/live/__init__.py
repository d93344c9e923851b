"""Streaming views of the tick topic and their batch equivalents over the archive."""

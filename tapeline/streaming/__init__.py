"""Streaming queries: sinks, lifecycle management, live analytics and stateful operators."""

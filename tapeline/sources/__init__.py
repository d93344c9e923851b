"""Tick sources: stored tables, Kafka, file-backed topics and archive replays."""

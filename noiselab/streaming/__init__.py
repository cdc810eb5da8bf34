"""Structured Streaming jobs that keep the dashboard tables and the event store current."""

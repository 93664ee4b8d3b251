"""Structured Streaming jobs and the idempotent sinks that give them exactly-once output across restarts."""

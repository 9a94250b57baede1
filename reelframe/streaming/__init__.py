"""Structured Streaming jobs with restart-safe, replay-idempotent sinks."""

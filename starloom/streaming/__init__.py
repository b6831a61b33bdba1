"""Structured Streaming loads with exactly-once output."""

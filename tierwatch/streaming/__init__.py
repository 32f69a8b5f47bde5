"""Structured Streaming versions of the monitor and the metric ingest."""

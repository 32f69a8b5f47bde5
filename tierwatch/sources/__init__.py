"""Readers and writers: the metric topic, its dumps, and the fleet tables."""

"""Incremental table updates from streaming file sources."""

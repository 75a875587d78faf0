"""Incremental versions of the per-key aggregates over arriving rows."""

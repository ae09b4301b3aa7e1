"""Structured Streaming jobs. Each incrementally processes new data since its last run and returns its output table."""

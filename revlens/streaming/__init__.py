"""Structured Streaming jobs: running party counts and incremental revert detection."""

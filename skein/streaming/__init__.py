"""Structured Streaming versions of the feed jobs (exactly once across restarts)."""

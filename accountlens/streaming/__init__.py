"""Structured Streaming jobs and the snapshot tables they keep current."""

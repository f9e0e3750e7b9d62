"""Structured Streaming versions of the reports, kept current as feed rows arrive."""

"""Structured Streaming jobs. Each resumes from its own directory with exactly-once semantics."""

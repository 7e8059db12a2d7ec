"""Structured Streaming jobs that update tables as files land, producing the same results as the nightly jobs."""

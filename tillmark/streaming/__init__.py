"""Structured Streaming queries that update tables incrementally as files arrive."""

"""Structured Streaming jobs that update results incrementally as credits arrive."""

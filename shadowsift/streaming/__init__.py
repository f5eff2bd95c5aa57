"""Structured Streaming jobs whose results are unaffected by batching, ordering, duplicates or restarts."""

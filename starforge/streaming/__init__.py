"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job has a ``start_`` function, which takes any stream and a table store and returns the running
query, and a ``stream_`` function, which replays a stored table through it and returns the result.
"""

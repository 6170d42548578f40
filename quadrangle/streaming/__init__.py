"""Structured Streaming jobs that update tables with exactly-once semantics.

Each job has a ``start_`` function that takes streaming input and returns the running query, and a
``stream_`` function that replays stored tables through it and returns the final result.
"""

"""Structured Streaming jobs.

Each job takes an ``out`` directory for its checkpoint and tables, and returns the running query.
Without an ``interval`` it processes the available data and stops; with one it keeps running.
When restarted on the same directory, it resumes from its checkpoint with exactly-once semantics.
"""

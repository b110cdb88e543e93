"""Listening history: uploaded files, topic messages and play aggregations."""

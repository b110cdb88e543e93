"""Spark jobs for a music service's catalog, listening history and web traffic."""

__version__ = "0.1.0"

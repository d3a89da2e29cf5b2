"""Structured Streaming jobs that update stored tables with exactly-once semantics."""

from tillhouse.streaming.feed import Feed

__all__ = ["Feed"]

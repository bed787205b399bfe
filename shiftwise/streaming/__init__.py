"""Incremental runs over a landing folder with Structured Streaming."""

from shiftwise.streaming.headcount import live_headcount, streaming_daily_headcount

__all__ = [
    "live_headcount",
    "streaming_daily_headcount",
]

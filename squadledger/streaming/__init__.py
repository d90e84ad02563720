"""Structured Streaming jobs for loading and monitoring the feed.

No job sets a watermark, because rows can arrive weeks late and none may be dropped. Every sink
is idempotent under micro-batch replay, so a job restarted from its checkpoint neither loses nor
duplicates rows.
"""

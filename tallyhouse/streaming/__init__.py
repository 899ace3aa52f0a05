"""Structured Streaming jobs that incrementally update stored tables.

The source sends records weeks late and corrects old ones, and none of these may be dropped, so the jobs
set no watermark. State is stored in RocksDB and is bounded per key: one row, or one entry per calendar
day.
"""

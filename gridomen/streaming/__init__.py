"""Structured Streaming jobs that incrementally update tables as logs and register entries arrive.

Meter events can arrive months late and none may be dropped, so no watermark could safely evict state.
The jobs therefore keep their state in versioned Parquet tables instead of Spark's state store: a
micro-batch reads and rewrites only the affected months or files, so other state adds no overhead.
"""

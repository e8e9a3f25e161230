"""Structured Streaming jobs that update tables as readings arrive.

Readings can be days late and none may be dropped, so a watermark could never evict state from the
state store. State that grows over time is therefore kept in time-partitioned tables, and each
micro-batch processes only the affected partitions. Batch processing is idempotent, which makes
restarts safe.
"""

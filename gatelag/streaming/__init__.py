"""Structured Streaming jobs.

These jobs do not use watermarks: the feeds send corrections for departures that are months old, which a
watermark would drop as late data. State is stored in time-partitioned tables, so each micro-batch
reads and rewrites only the affected partitions.
"""

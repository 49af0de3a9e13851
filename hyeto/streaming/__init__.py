"""Streaming jobs that update tables incrementally as payloads arrive.

Readings can arrive days late and must still be included, so no job uses a watermark. State that
would otherwise grow unbounded is stored in partitioned tables instead of Spark's state store, and
each micro-batch reads and rewrites only the affected partitions.

Each job is an idempotent batch function whose output tables do not depend on batch order. Combined
with the stream's checkpoint, this gives exactly-once semantics.
"""

"""Stored results maintained incrementally with Structured Streaming.

Snapshots and labels can arrive days late and must never be dropped. Results that only need to stay
current use the stored table itself as state: each micro-batch is aggregated and then merged into
the affected date partitions. Results that must be *finalized* as time passes, ``postings`` and
``closing``, also use Spark's state store with a watermark, and route late rows around it.
"""

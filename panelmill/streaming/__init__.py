"""Structured Streaming jobs for incoming reports and files.

Corrections can arrive months late, so no job sets a watermark and late data is never dropped. Results do not depend on
arrival order, batch boundaries or restarts. All state is kept in tables rather than Spark's state store, so a stream
is not tied to its initial number of partitions. Each micro-batch rewrites only the files whose rows it changes.
"""

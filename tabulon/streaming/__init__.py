"""Structured Streaming versions of the record jobs.

Sources are folders into which Parquet files of one table arrive over time.
Every query keeps its progress (source offsets and operator state) in a
checkpoint location, so a restart after a stop neither loses nor repeats
input.  Outputs are either Spark's exactly-once file sink (append-only
results) or per-batch partitions ``batch_id=N`` written idempotently from
``foreachBatch`` (a replayed batch overwrites its own partition).
"""

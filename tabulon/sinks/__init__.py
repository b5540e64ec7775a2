"""Text sinks: key/value lines, value-only lines in row order, hash-sharded and
range-bucketed files.  Every sink refuses an existing path unless
``mode="overwrite"`` is passed, in which case a rerun replaces the old result."""

from tabulon.sinks.text import (
    sink_hash_sharded,
    sink_key_value,
    sink_range_bucketed,
    sink_value_only,
)

__all__ = ["sink_hash_sharded", "sink_key_value", "sink_range_bucketed", "sink_value_only"]

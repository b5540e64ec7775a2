"""tabulon: batch and streaming record jobs expressed as Spark DataFrame plans.

The package turns raw record tables (population reports, staff records, a
department lookup, free-text lines, customer record lines) into keyed sums,
truncated means, counted deduplications, first/last records per key, lookup
joins, tagged unions, top-k rankings, total sorts and sharded or bucketed text
output.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans it and results never depend on how
the input is partitioned.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]

"""Writers of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sink_checked(checked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the rows of a checked scan in one pass: those that fit their layout to
    ``path/outcome=parsed``, the others, with ``line`` and ``problem``, to
    ``path/outcome=rejected`` (Parquet)."""
    outcome = F.when(F.col("problem").isNull(), F.lit("parsed")).otherwise(F.lit("rejected"))
    checked.withColumn("outcome", outcome).write.mode(mode).partitionBy("outcome").parquet(path)

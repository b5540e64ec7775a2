"""Stream sources and idempotent per-batch sinks, plus readers of their results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import SCHEMAS

BATCH = "batch_id"


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder``, with the
    table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as ``path/batch_id=<id>``.  Replaying the batch
    after a failure replaces that folder; an empty batch leaves one too, so the
    output always has a schema."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending the rows an update-mode query changed
    in each batch to a per-batch changelog at ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def routed_writer(routes: dict[str, tuple]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function sending each batch to several outputs.

    ``routes`` maps an output path to ``(condition, columns)``.  The batch is
    persisted once so the routes do not recompute it."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for path, (condition, columns) in routes.items():
                write_batch(df.filter(condition).select(*columns), path, batch_id)
        finally:
            df.unpersist()

    return write


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows written to an append-only output (file sink or per-batch)."""
    df = spark.read.parquet(path)
    return df.drop(BATCH) if BATCH in df.columns else df


def _latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + [BATCH]])


def _log_and_snapshot(spark: SparkSession, path: str, snapshot: str | None) -> DataFrame:
    log = spark.read.parquet(path)
    if snapshot is None:
        return log
    base = spark.read.parquet(snapshot)
    through = base.agg(F.max(BATCH)).first()[0]
    if through is None:
        return log
    # A literal bound lets Spark prune the batch partitions the snapshot covers.
    return base.unionByName(log.filter(F.col(BATCH) > F.lit(through)))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], snapshot: str | None = None) -> DataFrame:
    """The current result of an update-mode changelog: per key, the row of
    the latest batch that changed it.  With ``snapshot`` (written by
    ``compact_changelog``) only the batches after the snapshot are read
    from the log."""
    return _latest_rows(_log_and_snapshot(spark, path, snapshot), keys).drop(BATCH)


def compact_changelog(
    spark: SparkSession, path: str, keys: Sequence[str], snapshot: str, previous: str | None = None
) -> None:
    """Write the current result of the changelog at ``path`` to the new
    location ``snapshot``, each row keeping the batch that last changed it,
    so later reads skip the batches it covers.  ``previous`` is an earlier
    snapshot to start from.  The log itself is left as it is."""
    _latest_rows(_log_and_snapshot(spark, path, previous), keys).write.parquet(snapshot)


def read_last_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the most recent batch of an output that each batch
    replaces whole (a small ranked result)."""
    log = spark.read.parquet(path)
    last = log.agg(F.max(BATCH).alias("_last"))
    return log.join(F.broadcast(last), log[BATCH] == last["_last"]).drop(BATCH, "_last")

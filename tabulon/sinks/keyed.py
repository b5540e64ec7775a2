"""Tables with one row per key that are kept current by merging batches.

Rows are dealt by key into a fixed number of buckets.  Merging batch ``N`` reads
and rewrites only the buckets that the batch touches, as new folders, then writes
manifest ``N``, which says where each bucket's rows lie, and at last makes it the
latest.  A merge that stops before that leaves the table as it was, and merging
the batch again gives the same rows.  Reading takes no longer after many batches.

    rows/version=N/bucket=B    rows of a bucket as of version N
    manifests/version=N        which version's folder holds each bucket
    latest/0, latest/1         the latest version, written in turn

Folders that no manifest in use names any more are left to the storage's own
clean-up, as readers may still be on them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.operators.aggregates import agg_last_per_key

BUCKETS = 64


def _write_line(spark: SparkSession, line: str, path: str) -> None:
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _manifest(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(spark.read.text(f"{path}/manifests/version={version}").first()[0])


def _rows(spark: SparkSession, path: str, manifest: dict, buckets: Sequence[int] | None = None) -> DataFrame:
    """The rows of all or of the given buckets."""
    schema = T.StructType.fromJson(manifest["schema"])
    stored = manifest["folders"]
    wanted = stored if buckets is None else [str(b) for b in buckets if str(b) in stored]
    folders = [f"{path}/rows/version={stored[b]}/bucket={b}" for b in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, by default the latest; an error if there is none."""
    if version is None:
        version = max(int(row[0]) for row in spark.read.text(f"{path}/latest/*").collect())
    return _rows(spark, path, _manifest(spark, path, version))


def rewrite_buckets(
    batch: DataFrame,
    path: str,
    version: int,
    keys: Sequence[str],
    merged: Callable[[DataFrame, Column], DataFrame],
    schema: T.StructType,
    buckets: int = BUCKETS,
) -> None:
    """Write version ``version`` of the table at ``path``, 1 for the first, with new
    rows in the buckets that the keys of ``batch`` fall into.

    ``merged`` gets the stored rows of these buckets and the expression of a row's
    bucket.  It returns all rows that they hold from now on, with a ``bucket`` column.
    A missing version before this one is an error.  The ``schema`` and number of
    ``buckets`` are those of the first version.
    """
    spark = batch.sparkSession
    manifest = {"buckets": buckets, "folders": {}, "schema": schema.jsonValue()}
    if version > 1:
        manifest = _manifest(spark, path, version - 1)
    bucket = F.pmod(F.hash(*keys), F.lit(manifest["buckets"])).alias("bucket")
    touched = sorted(row[0] for row in batch.select(bucket).distinct().collect())
    if touched:
        rows = merged(_rows(spark, path, manifest, touched), bucket).select("bucket", *schema.names)
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/rows/version={version}")
        manifest["folders"] |= {str(b): version for b in touched}
    _write_line(spark, json.dumps(manifest), f"{path}/manifests/version={version}")
    _write_line(spark, str(version), f"{path}/latest/{version % 2}")


def merge_keyed(
    batch: DataFrame, path: str, version: int, keys: Sequence[str], order: Sequence[str] = (), buckets: int = BUCKETS
) -> None:
    """Merge ``batch`` into the table at ``path`` as ``version``, 1 for the first.

    Per key the row with the largest ``order`` stays, be it stored or new.  Without
    an order the batch has one row per key, which replaces the stored one.
    """

    def merged(stored: DataFrame, bucket: Column) -> DataFrame:
        new = agg_last_per_key(batch, keys, order) if order else batch  # a hot key is down to one row before it is dealt
        rows = stored.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        dealt = rows.select("*", bucket).repartition("bucket")
        return agg_last_per_key(dealt, ["bucket", *keys], order or ["_new"])

    rewrite_buckets(batch, path, version, keys, merged, batch.schema, buckets)


def keyed_writer(path: str, keys: Sequence[str], buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that keeps the table at ``path`` current with the rows
    that an update-mode query changed in each batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            merge_keyed(df, path, batch_id + 1, keys, buckets=buckets)
        finally:
            df.unpersist()

    return write

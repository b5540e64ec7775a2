"""Writers of delimited text output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.text import text_or_null


def _cols(cols: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _render(cols: str | Column | Sequence[str | Column], sep: str) -> Column:
    return F.concat_ws(sep, *[text_or_null(c) for c in _cols(cols)])


def key_value_line(key, value, key_sep: str = ":", sep: str = "\t") -> Column:
    """``key<TAB>value`` text; a composite key is joined with ``key_sep`` and a
    missing value prints as ``null``."""
    return F.concat_ws(sep, _render(key, key_sep), _render(value, ","))


def sink_key_value(
    df: DataFrame,
    path: str,
    key,
    value,
    key_sep: str = ":",
    sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """Write ``key<TAB>value`` lines, keeping the order of ``df``'s rows."""
    df.select(key_value_line(key, value, key_sep, sep).alias("value")).write.mode(mode).text(path)


def sink_value_only(df: DataFrame, path: str, value, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write the value alone, one line per row.

    When ``df`` is globally sorted, Spark's range partitions become part files
    numbered in order, so reading the files in name order gives one total
    order (no funnel through a single task)."""
    df.select(_render(value, sep).alias("value")).write.mode(mode).text(path)


def sink_hash_sharded(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    line: Column,
    n: int = 2,
    mode: str = "errorifexists",
) -> None:
    """Write at most ``n`` files: rows are hash-partitioned on ``keys`` so each
    key lands in exactly one file, and each file is ascending by ``keys``."""
    ordering = [F.col(k).asc_nulls_last() for k in keys]
    (
        df.repartition(n, *keys)
        .sortWithinPartitions(*ordering)
        .select(line.alias("value"))
        .write.mode(mode)
        .text(path)
    )


def shard_of(keys: Sequence[str], n: int) -> Column:
    """The file number (0..n-1) that ``sink_hash_sharded`` gives a key: Spark's
    hash partitioning is Murmur3 of the keys modulo ``n``."""
    return F.pmod(F.hash(*keys), F.lit(n)).cast("int")


def bucket_of(key: str | Column, width: int) -> Column:
    """Fixed-width range bucket ``key div width``; a negative key fails the job."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k >= 0, F.call_function("div", k, F.lit(width)).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("negative key cannot be bucketed: "), k.cast("string")))
    )


def sink_range_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    line: Column,
    width: int = 12,
    mode: str = "errorifexists",
    tasks: int | None = None,
) -> None:
    """Route rows to folder ``bucket=<key div width>``, key-ascending inside.

    Hash partitioning on the bucket keeps each bucket whole in one task, so
    every folder gets exactly one file (a bucket holds at most ``width``
    distinct keys, so no task is overloaded), without the sampling pass a
    range partitioning would add; sorting by (bucket, key) satisfies the
    writer's required ordering so no second sort is added.  The number of
    folders grows as max key / ``width``: raise ``width`` for wide key ranges.
    ``tasks`` write them, by default as many as Spark has shuffle partitions; a
    stated number keeps Spark from joining small partitions into one task.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("bucket", bucket_of(key, width))
    (
        bucketed.repartition(tasks, "bucket")
        .sortWithinPartitions("bucket", key)
        .select("bucket", line.alias("value"))
        .write.mode(mode)
        .partitionBy("bucket")
        .text(path)
    )

"""Ranking and sorting: global and per-group top-k of distinct pairs, total
sorts and exact 1-based positions in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import fresh_dir


def _ranking(name: str, score: str) -> list[Column]:
    return [F.col(score).desc_nulls_last(), F.col(name).asc_nulls_last()]


def topk_global(df: DataFrame, name: str, score: str, k: int = 5, rn: str = "rn") -> DataFrame:
    """The top ``k`` distinct (name, score) pairs by score descending (nulls
    last), then name ascending; ties past ``k`` are cut by that order.

    Every top pair has a score at least the ``k``-th largest distinct score,
    so that threshold is found first (distinct scores are combined map-side
    and only the ``k`` best are kept per task) and only rows reaching it are
    made distinct and ranked; the full set of distinct pairs is never
    shuffled.  Rows with a null score take part only when fewer than ``k``
    distinct scores exist.
    """
    order = _ranking(name, score)
    scores = df.select(score).filter(F.col(score).isNotNull()).distinct()
    best = scores.orderBy(F.col(score).desc()).limit(k)
    bound = best.agg(F.struct(F.min(score).alias("t"), F.count(F.lit(1)).alias("c")).alias("_b")).scalar()
    threshold, found = bound["t"], bound["c"]
    candidates = df.filter((F.col(score) >= threshold) | (F.col(score).isNull() & (found < k)))
    top = candidates.select(name, score).distinct().orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rn), name, score)


def topk_per_group(
    df: DataFrame, group: str | Sequence[str], name: str, score: str, k: int = 5, rn: str = "rn"
) -> DataFrame:
    """Per group, the top ``k`` distinct (name, score) pairs ranked like
    ``topk_global``; ``rn`` is the 1-based rank.

    Pairs are made distinct first (hash-partitioned on the whole pair, so a
    hot group spreads over many tasks); the rank filter is then applied as a
    partial per-partition group limit before the shuffle on the group, so a
    hot group sends at most ``k`` rows per partition to its final task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    pairs = df.select(*groups, name, score).distinct()
    w = Window.partitionBy(*groups).orderBy(*_ranking(name, score))
    ranked = pairs.withColumn(rn, F.row_number().over(w))
    return ranked.filter(F.col(rn) <= k).select(*groups, rn, name, score)


def sort_by_value_desc(df: DataFrame, value: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Total sort by ``value`` descending (nulls last), ties by ``tiebreak``
    ascending; duplicates stay and nothing is cut.  Spark range-partitions
    the rows, so the sort is spread over many tasks."""
    return df.orderBy(F.col(value).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak])


def sort_by_key(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Total ascending sort on one or more keys by their type (numbers as
    numbers, text in binary order), nulls last."""
    return df.orderBy(*[(F.col(k) if isinstance(k, str) else k).asc_nulls_last() for k in keys])


def with_position(df: DataFrame, order: Sequence[Column], pos: str = "pos", work_dir: str | None = None) -> DataFrame:
    """Sort ``df`` totally by ``order`` and number the rows 1..N without gaps.

    A row number over an unpartitioned window would move every row into one
    task.  Instead the rows are range-partitioned and sorted once, and in the
    same pass each row is tagged with its partition and its index within it
    and written to a table under ``work_dir`` (by default a new folder in the
    shared ``spark.checkpoint.dir``), which also survives executor loss.
    Per-partition row counts of that table give each partition its offset by
    a running sum over one row per partition, which bounds what is broadcast.
    """
    spark = df.sparkSession
    path = work_dir or fresh_dir(spark, "positions")
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    tagged.write.parquet(path)
    written = spark.read.parquet(path)
    counts = written.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    placed = written.join(F.broadcast(offsets), "_part")
    # monotonically_increasing_id is (partition index << 33) + row index within the partition.
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return placed.select((F.col("_offset") + within + 1).alias(pos), *df.columns)


def with_position_in_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], pos: str = "seq", work_dir: str | None = None
) -> DataFrame:
    """Number the rows of every key 1..n in ascending ``order``, however many a key has.

    A window over the keys would bring all rows of a hot key into one task.
    Instead the rows are range-partitioned by key and order, so a hot key fills
    several partitions, and numbered within each of them.  The numbers are
    written once under ``work_dir`` (by default a new folder in the shared
    ``spark.checkpoint.dir``).  Only the first key of a partition can have begun
    in an earlier one, so what precedes it there is one number per partition.
    ``order`` should end in a unique column, so that reruns agree.
    """
    keys, order = list(keys), list(order)
    path = work_dir or fresh_dir(df.sparkSession, "positions")
    dealt = df.repartitionByRange(*keys, *order).select("*", F.spark_partition_id().alias("_part"))
    within = Window.partitionBy("_part", *keys).orderBy(*order)
    dealt.select("*", F.row_number().over(within).cast("long").alias("_n")).write.parquet(path)
    written = df.sparkSession.read.parquet(path)

    sizes = written.groupBy("_part", *keys).agg(F.max("_n").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = sizes.select(
        "_part", F.struct(*keys).alias("_key"), F.sum("_size").over(earlier).alias("_before")
    ).filter("_before IS NOT NULL")
    same_key = F.struct(*keys) == F.col("_key")
    placed = written.join(F.broadcast(begun), "_part", "left")
    before = F.when(same_key, F.col("_before")).otherwise(0)
    return placed.select(*df.columns, (F.col("_n") + before).alias(pos))

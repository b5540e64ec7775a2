"""Grouping operators.  All of them aggregate with Spark's partial (map-side)
and final aggregation, so a hot key is combined inside each task before the
shuffle and never funnels its raw rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def agg_group_sum(df: DataFrame, keys: Sequence[str], value: str, out: str = "total") -> DataFrame:
    """Exact 64-bit sum of ``value`` per composite key (null when every value of
    the group is null); repeated rows count.  Overflow fails instead of wrapping."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(out))


def exact_sum(value: str) -> Column:
    """Sum of a whole-number column that may pass 64 bits, for means."""
    return F.sum(F.col(value).cast("decimal(20,0)"))


def truncated_mean(total: str, n: str) -> Column:
    """Integral ``total div n`` of two columns, truncated toward zero
    (``-7 div 2 = -3``), exact for sums beyond 64 bits too; null when ``n`` is 0."""
    return F.expr(f"CASE WHEN `{n}` > 0 THEN `{total}` div `{n}` END")


def agg_int_average(df: DataFrame, value: str) -> DataFrame:
    """``[n, mean]``: the count of non-null values and their exact sum divided
    by that count, truncated toward zero.  No row for empty input."""
    agg = df.agg(F.count(value).alias("n"), exact_sum(value).alias("s"))
    return agg.filter(F.col("n") > 0).select("n", truncated_mean("s", "n").alias("mean"))


def agg_group_int_average(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: ``n`` non-null values and their truncated mean; keys whose
    values are all null give no row."""
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"), exact_sum(value).alias("s")
    )
    return agg.select(*keys, "n", truncated_mean("s", "n").alias("mean"))


def agg_average_of_averages(df: DataFrame, group: str | Sequence[str], value: str) -> DataFrame:
    """``[n, mean]``: the truncated mean of per-group truncated means, every
    group weighing the same; ``n`` counts the groups."""
    per_group = agg_group_int_average(df, _names(group), value)
    return agg_int_average(per_group, "mean")


def agg_dedupe_count(df: DataFrame, cols: str | Sequence[str], out: str = "n") -> DataFrame:
    """Distinct values of ``cols`` with their number of occurrences."""
    return df.groupBy(*_names(cols)).agg(F.count(F.lit(1)).alias(out))


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    chosen = pick(F.struct(*rest), F.struct(*order)).alias("_chosen")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_chosen.{c}").alias(c) for c in rest])


def agg_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole record per key: the one with the smallest ``order`` tuple.
    ``order`` should end in a unique column so the choice is deterministic."""
    return _pick_per_key(df, keys, order, F.min_by)


def agg_last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole record per key: the one with the largest ``order`` tuple (the
    last record wins)."""
    return _pick_per_key(df, keys, order, F.max_by)


def agg_distinct_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct values within each key, one row per (key, value) pair.  Uses a
    distinct aggregation, never a collected set, so a hot key is not gathered
    into one task's memory."""
    return df.select(*keys, value).distinct()


def agg_rollup_sum(df: DataFrame, keys: Sequence[str], value: str, out: str = "total") -> DataFrame:
    """Sums at every prefix of ``keys`` in one result, marked by ``level`` (the
    number of keys the row is grouped by).  The finest level is aggregated
    once from the rows; coarser levels are re-aggregated from it, so the big
    input is scanned and shuffled once."""
    keys = list(keys)
    finest = agg_group_sum(df, keys, value, out)
    levels = []
    for depth in range(len(keys), -1, -1):
        kept = keys[:depth]
        if depth == len(keys):
            part = finest
        else:
            part = finest.groupBy(*kept).agg(F.sum(out).alias(out))
        dropped = [F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys[depth:]]
        levels.append(part.select(F.lit(depth).alias("level"), *kept, *dropped, out))
    result = levels[0]
    for part in levels[1:]:
        result = result.unionByName(part)
    return result

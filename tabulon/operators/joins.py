"""Single-key equi-joins against a department-style lookup.

The two joins are different operators, not two strategies for one:

* ``join_broadcast_lookup`` keeps every fact row (duplicates included) whose
  key has a current, non-empty label; the lookup's last row per key wins and
  only then is an empty label treated as a miss.
* ``join_shuffle_left`` joins the *distinct* (key, name) pairs of the left
  side to the latest label of each key, keeping pairs without one.

A lookup side is broadcast only after a row count proves it small.  Beyond the
bound only the entries of the hottest keys are broadcast and the other keys are
shuffled, so that no task gets all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.operators.aggregates import agg_last_per_key

# Largest lookup shipped whole to every task: rows, and estimated bytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
# Keys of a join with a large lookup that are never shuffled.  Any other key has
# less than one in so many of the rows.
HOT_KEYS = 1000


def _estimated_bytes(df: DataFrame) -> Column:
    """Rough in-memory size of the rows: UTF-8 bytes of string columns plus
    eight bytes for every other value."""
    parts = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(8)
        for f in df.schema.fields
    ]
    return F.sum(sum(parts[1:], parts[0]) if parts else F.lit(0))


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it holds at most
    ``max_rows`` rows and about ``max_bytes`` bytes; otherwise return it
    unchanged for a shuffle join.  The check reads at most ``max_rows + 1``
    rows."""
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), _estimated_bytes(df).alias("b")).first()
    small = size["n"] <= max_rows and (size["b"] or 0) <= max_bytes
    return F.broadcast(df) if small else df


def join_labels(
    facts: DataFrame, labels: DataFrame, on: str, how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join ``facts`` (``how``: inner or left) to ``labels``, which have at most one
    row per key, whatever the size of the labels and the skew of the facts.

    Small labels are broadcast.  Otherwise the most frequent keys of the facts are
    counted out (their number is bounded), their few labels are broadcast, and only
    the rows of other keys are shuffled.  Null keys match nothing and aren't
    shuffled either.
    """
    small = broadcast_if_small(labels, max_rows)
    if small is not labels:
        return facts.join(small, on, how)
    keys = facts.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    hottest = keys.orderBy(F.col("_n").desc(), on).limit(HOT_KEYS).collect()
    hot = F.col(on).isNull() | F.col(on).isin([row[0] for row in hottest])
    return (
        facts.filter(hot).join(F.broadcast(labels.filter(hot)), on, how)
        .unionByName(facts.filter(~hot).join(labels, on, how))
    )


def current_labels(lookup: DataFrame, on: str, label: str, order: Sequence[str]) -> DataFrame:
    """The last listing of every key by ``order`` (``[on, label]``), even when
    that label is empty or null."""
    latest = agg_last_per_key(lookup.select(on, label, *order), [on], list(order))
    return latest.select(on, label)


def join_broadcast_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    label: str,
    order: Sequence[str],
    max_lookup_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Inner join of every fact row to its key's current label.

    The lookup's last row per key (by ``order``) is its current entry; a key
    whose current label is null or empty is unknown, even if an earlier
    listing had a name.  Fact duplicates are kept.  Output: the fact columns
    followed by ``label``.
    """
    known = current_labels(lookup, on, label, order).filter(F.col(label) != "")
    return join_labels(facts, known, on, "inner", max_lookup_rows)


def join_shuffle_left(
    left: DataFrame,
    right: DataFrame,
    on: str,
    name: str,
    label: str,
    order: Sequence[str],
    strategy: str = "auto",
    max_right_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left outer join of the distinct (``on``, ``name``) pairs of ``left`` to
    the latest ``label`` of each key in ``right``.

    Empty or null latest labels stay as they are; keys only in ``right``
    vanish; a null key matches nothing.  ``strategy="shuffle"`` forces a
    sort-merge join; ``"auto"`` is :func:`join_labels`.
    """
    pairs = left.select(on, name).distinct()
    labels = current_labels(right, on, label, order)
    if strategy == "auto":
        return join_labels(pairs, labels, on, "left", max_right_rows).select(on, name, label)
    if strategy != "shuffle":
        raise ValueError(f"unknown join strategy: {strategy}")
    return pairs.join(labels.hint("merge"), on, "left").select(on, name, label)

"""Mergeable sketches for approximate distinct counts, quantiles and
frequent items.  Each is a partial aggregate: every task builds a bounded
summary of its rows and only the summaries are shuffled and merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_estimate(col: str | Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct values of ``col`` from a DataSketches HLL
    sketch with 2^lg_k slots (relative error about 1.04/sqrt(2^lg_k));
    small sets are kept as exact coupon lists.  The sketch itself skips empty
    strings, so every value gets a prefix: the empty string is a value too."""
    value = F.concat(F.lit("="), F.col(col) if isinstance(col, str) else col)
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def quantile_estimates(col: str, quantiles: Sequence[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles of ``col`` (rank error about n/accuracy), as an
    array in the order of ``quantiles``."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def frequent_items(col: str, k: int, items_tracked: int = 10000) -> Column:
    """Up to ``k`` most frequent values of ``col`` with estimated counts, as
    an array of ``(item, count)`` structs, from a frequent-items sketch that
    tracks ``items_tracked`` candidates (count error about
    3.5/items_tracked of the row count)."""
    return F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(items_tracked)})")

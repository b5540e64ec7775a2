"""Row-level operators: key projection, trimming, text rendering, empty-value
filters and the tagged union of differently shaped inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.text import split_fields, strict_int, text_or_null, trim_control


def project_key_record(
    df: DataFrame, index: int, line_col: str = "line", sep: str = ",", key: str = "k"
) -> DataFrame:
    """Derive an integer key from field ``index`` of each line and keep the
    line untouched: ``[key, line]``.  A missing or non-integer field fails."""
    key_col = strict_int(F.get(split_fields(line_col, sep), index)).alias(key)
    return df.select(key_col, F.col(line_col))


def project_trim(df: DataFrame, col: str = "line") -> DataFrame:
    """Strip characters U+0000..U+0020 from both ends of ``col`` (the whole
    value, not each field)."""
    return df.withColumn(col, trim_control(col))


def project_format(df: DataFrame, cols: Sequence[str | Column], sep: str = ",", out: str = "line") -> DataFrame:
    """Render each row as delimited text: null prints as ``null``, doubles as
    ``123.0`` or ``1.0E7``."""
    return df.select(F.concat_ws(sep, *[text_or_null(c) for c in cols]).alias(out))


def filter_nonempty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is null or the empty string; values made only of
    white space stay."""
    return df.filter(F.col(col) != "")


def union_tagged(*sources: DataFrame, tag: str = "tag") -> DataFrame:
    """UNION ALL of inputs with different columns, each row tagged with the
    position of its input (0, 1, ...); columns an input lacks are null."""
    if not sources:
        raise ValueError("union_tagged needs at least one input")
    tagged = [df.withColumn(tag, F.lit(i)) for i, df in enumerate(sources)]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

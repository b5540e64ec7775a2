"""Positional delimited records: split without quoting, pick fields by index,
parse numbers strictly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import (
    parse_double,
    parse_int32,
    parse_int64,
    split_fields,
    strict_double,
    strict_int,
    strict_long,
)
from tabulon.sources.text import scan_text_lines

_PARSERS = {"int": strict_int, "long": strict_long, "double": strict_double}
_LENIENT_PARSERS = {"string": lambda c: c, "int": parse_int32, "long": parse_int64, "double": parse_double}


@dataclass(frozen=True)
class Field:
    """One output column: its name, the zero-based field index in the line and
    its type (``string``, ``int``, ``long`` or ``double``)."""

    name: str
    index: int
    type: str = "string"


def field_value(fields: Column, field: Field) -> Column:
    raw = F.get(fields, field.index)
    if field.type == "string":
        value = F.when(raw.isNotNull(), raw).otherwise(
            F.raise_error(F.lit(f"record has no field {field.index} ({field.name})"))
        )
    else:
        value = _PARSERS[field.type](raw)
    return value.alias(field.name)


def scan_delimited(
    source: str | Sequence[str] | DataFrame,
    layout: Sequence[Field],
    sep: str = ",",
    spark: SparkSession | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse comma-separated record lines into typed columns.

    ``source`` is a path (or paths) of text files, or a DataFrame with a
    ``line`` column.  Fields beyond those named in ``layout`` are ignored; a
    missing field or a number that does not parse strictly fails the job, as a
    strict record reader would.  Columns named in ``keep`` pass through.
    """
    fields = split_fields("line", sep)
    return _lines(source, spark).select(*keep, *[field_value(fields, f) for f in layout])


def _lines(source: str | Sequence[str] | DataFrame, spark: SparkSession | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if spark is None:
        raise ValueError("a SparkSession is needed to read paths")
    return scan_text_lines(spark, source)


def scan_delimited_checked(
    source: str | Sequence[str] | DataFrame,
    layout: Sequence[Field],
    sep: str = ",",
    spark: SparkSession | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """As :func:`scan_delimited`, but a line that doesn't fit the layout fails no job.

    Every line gives one row: the columns of ``keep`` and ``layout``, ``line`` and
    ``problem``.  That is null for a parsed line; else it names the first field that
    is missing or isn't of its type, and all fields are null.  Use
    :func:`parsed_rows` and :func:`rejected_lines`, or write both outputs in one
    pass with :func:`~tabulon.sinks.tables.sink_checked`.
    """
    fields = split_fields("line", sep)
    raw = {f: F.get(fields, f.index) for f in layout}
    values = {f: _LENIENT_PARSERS[f.type](raw[f]) for f in layout}
    problem = F.coalesce(
        *[
            F.when(raw[f].isNull(), F.lit(f"no field {f.index} ({f.name})")).when(
                values[f].isNull(), F.lit(f"field {f.index} ({f.name}) is not a valid {f.type}")
            )
            for f in layout
        ]
    )
    checked = _lines(source, spark).select(*keep, "line", problem.alias("problem"), *[values[f].alias(f.name) for f in layout])
    fitting = F.col("problem").isNull()
    return checked.select(*keep, *[F.when(fitting, F.col(f.name)).alias(f.name) for f in layout], "line", "problem")


def parsed_rows(checked: DataFrame) -> DataFrame:
    """The rows of :func:`scan_delimited_checked` that fit the layout, with their fields."""
    return checked.filter(F.col("problem").isNull()).drop("line", "problem")


def rejected_lines(checked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The lines that don't fit, with the columns of ``keep`` and the problem."""
    return checked.filter(F.col("problem").isNotNull()).select(*keep, "line", "problem")

"""Scalar text and number expressions for record parsing and formatting.

These mirror the conventions of line-oriented record files: trimming removes
every character from U+0000 to U+0020 at both ends (Spark's ``trim`` only
removes spaces), fields are split at a separator without quoting and with
empty trailing fields dropped, and numbers are parsed strictly (an optional
sign and ASCII digits, nothing else).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

_PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
_PLAIN_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000..U+0020; inner text, case
    and Unicode form are kept."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def lower_unicode(c: Column | str) -> Column:
    """Locale-independent Unicode lower-case mapping (no other normalization)."""
    return F.lower(_col(c))


def upper_ascii(c: Column | str) -> Column:
    """Map ASCII a-z to A-Z and leave every other character alone."""
    return F.translate(_col(c), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split a line at every ``sep`` with no quoting; empty trailing fields are
    dropped, so ``"a,b,,"`` has two fields."""
    quoted = re.escape(sep)
    return F.split(F.regexp_replace(_col(c), f"(?:{quoted})+\\z", ""), quoted, -1)


def is_plain_integer(c: Column | str) -> Column:
    """True when the text is an optional + or - sign followed by ASCII digits only."""
    return _col(c).rlike(_PLAIN_INTEGER)


def parse_int32(c: Column | str) -> Column:
    """The 32-bit value of plain-integer text, or null when the text is not a
    plain integer or lies outside the signed 32-bit range."""
    c = _col(c)
    return F.when(is_plain_integer(c), c.try_cast("int"))


def parse_int64(c: Column | str) -> Column:
    """The 64-bit value of plain-integer text, else null."""
    c = _col(c)
    return F.when(is_plain_integer(c), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """The value of decimal text (with optional exponent), else null."""
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("double"))


def _strict(c: Column, pattern: str, type_name: str, what: str) -> Column:
    value = c.try_cast(type_name)
    return F.when(c.rlike(pattern) & value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"not a valid {what}: "), F.coalesce(c, F.lit("<missing field>"))))
    )


def strict_int(c: Column | str) -> Column:
    """Parse text as a 32-bit integer or fail the job, like a strict record parser."""
    return _strict(_col(c), _PLAIN_INTEGER, "int", "32-bit integer")


def strict_long(c: Column | str) -> Column:
    """Parse text as a 64-bit integer or fail the job."""
    return _strict(_col(c), _PLAIN_INTEGER, "bigint", "64-bit integer")


def strict_double(c: Column | str) -> Column:
    """Parse decimal text (with optional exponent) as a double or fail the job."""
    return _strict(_col(c), _PLAIN_DECIMAL, "double", "number")


def java_text(c: Column | str) -> Column:
    """Render a value as text the way record files print it: doubles as
    ``90000.0`` or ``9.0E10``, integers in decimal."""
    return _col(c).cast("string")


def text_or_null(c: Column | str) -> Column:
    """Text rendering in which a missing value prints as ``null``."""
    return F.coalesce(java_text(c), F.lit("null"))

"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from tabulon.functions.text import (
    CONTROL_AND_SPACE,
    is_plain_integer,
    java_text,
    lower_unicode,
    parse_int32,
    split_fields,
    strict_double,
    strict_int,
    strict_long,
    text_or_null,
    trim_control,
    upper_ascii,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "is_plain_integer",
    "java_text",
    "lower_unicode",
    "parse_int32",
    "split_fields",
    "strict_double",
    "strict_int",
    "strict_long",
    "text_or_null",
    "trim_control",
    "upper_ascii",
]

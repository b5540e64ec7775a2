"""Readers: declared-schema tables, raw text lines and positional delimited records."""

from tabulon.sources.delimited import Field, parsed_rows, rejected_lines, scan_delimited, scan_delimited_checked
from tabulon.sources.tables import SCHEMAS, read_table
from tabulon.sources.text import lines_of_files, scan_text_lines

__all__ = [
    "Field",
    "SCHEMAS",
    "lines_of_files",
    "parsed_rows",
    "read_table",
    "rejected_lines",
    "scan_delimited",
    "scan_delimited_checked",
    "scan_text_lines",
]

"""Raw text line source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(
    spark: SparkSession, paths: str | Sequence[str], with_pos: bool = False, line_sep: str | None = None
) -> DataFrame:
    """One row per line of the given text files, blank lines included.

    Lines end at ``\n``, ``\r`` or ``\r\n`` unless ``line_sep`` names the
    one separator to split at (``"\n"`` keeps carriage returns inside lines).

    With ``with_pos`` a ``pos`` column gives file order: (file path, split start,
    row id within the split), built directly on the scan so it reflects the
    order in which the reader met the lines.  Its values are only for ordering
    and choosing survivors; they are not stable across runs, so never output it.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    df = reader.text(paths).withColumnRenamed("value", "line")
    if with_pos:
        df = df.select(
            "line",
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("pos"),
        )
    return df


def lines_of(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Project a table of raw lines down to its text (and the columns in ``keep``)."""
    return df.select(*keep, F.col(line_col).alias("line"))


def lines_of_files(files: DataFrame, content: str = "content") -> DataFrame:
    """The lines of whole text files held one per row: the other columns, ``line``
    and ``line_no``, its place in the file from 1.

    Lines end at ``\n``, ``\r`` or ``\r\n``; the last may lack a terminator.  An
    empty or null file has no lines.
    """
    pieces = F.split(F.col(content), "\r\n|\r|\n", -1)
    # What follows the last terminator is a line only if there is something.
    ended = F.element_at(pieces, -1) == ""
    lines = F.when(ended, F.slice(pieces, F.lit(1), F.size(pieces) - 1)).otherwise(pieces)
    kept = [c for c in files.columns if c != content]
    return files.select(*kept, F.posexplode(lines).alias("_at", "line")).select(
        *kept, (F.col("_at") + 1).alias("line_no"), "line"
    )

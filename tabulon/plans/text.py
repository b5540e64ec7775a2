"""Free-text lines (``text_lines``): trimming, counted deduplication, top
lines, case-insensitive counts and sketches of distinct and frequent lines.

Trimming removes characters U+0000..U+0020 at both ends only; inner white
space, case and Unicode form are kept, and a line that trims to nothing
counts as the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.text import lower_unicode, trim_control
from tabulon.operators.aggregates import agg_dedupe_count
from tabulon.operators.records import project_trim
from tabulon.operators.sketches import distinct_estimate, frequent_items
from tabulon.sources.tables import read_table
from tabulon.sources.text import scan_text_lines


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


# --- DataFrame-level plans -------------------------------------------------


def trimmed(lines: DataFrame) -> DataFrame:
    return lines.select(trim_control("line").alias("line"))


def line_counts(lines: DataFrame) -> DataFrame:
    """Distinct trimmed lines with their occurrence counts."""
    return agg_dedupe_count(trimmed(lines), "line")


def top_rows(counts: DataFrame, k: int, rn: str = "rn") -> DataFrame:
    """The ``k`` most frequent lines (ties by line, binary order), numbered."""
    order = [F.col("n").desc(), F.col("line").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rn), "line", "n")


# --- queries over a tables folder ------------------------------------------


def text_lines_nonempty_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed lines in file order, lines that end up empty removed."""
    lines = text_lines(spark, tables_dir)
    out = lines.select("line_id", "src_file", trim_control("line").alias("line"))
    return out.filter(F.col("line") != "")


def trimmed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with surrounding U+0000..U+0020 characters removed (empty
    results kept)."""
    return project_trim(text_lines(spark, tables_dir).select("line_id", "line"), "line")


def text_file_line_counts(spark: SparkSession, paths: str) -> DataFrame:
    """Distinct trimmed lines of the text files at ``paths`` with their number of occurrences."""
    return line_counts(scan_text_lines(spark, paths))


def line_dedupe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trimmed lines with their number of occurrences."""
    return line_counts(text_lines(spark, tables_dir))


def line_top_counts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent trimmed lines."""
    return top_rows(line_dedupe_counts(spark, tables_dir), k)


def line_counts_case_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed lines counted after Unicode lower-casing (no other normalization)."""
    lowered = text_lines(spark, tables_dir).select(lower_unicode(trim_control("line")).alias("line"))
    return agg_dedupe_count(lowered, "line")


def approx_distinct_lines(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """HLL-sketch estimate of the number of distinct trimmed lines (about
    1.04/sqrt(2^lg_k) relative error, one bounded sketch per task)."""
    lines = trimmed(text_lines(spark, tables_dir))
    return lines.agg(distinct_estimate("line", lg_k).alias("distinct_lines"))


def approx_top_lines(
    spark: SparkSession,
    tables_dir: str,
    report_share: float = 0.0075,
    items_tracked: int = 10000,
    groups: int = 64,
) -> DataFrame:
    """Frequent trimmed lines with estimated counts, from mergeable
    frequent-items sketches (bounded memory per task, counts within about
    3.5/``items_tracked`` of the row count).

    Lines are split into ``groups`` disjoint groups by a hash of the text,
    so all copies of a line fall into one group and each group's sketch is
    merged by its own task instead of one task merging every sketch.  A
    line is reported when its estimate reaches ``report_share`` of all rows;
    with the sketch error far below the gap, every line above 1% is found
    and none below 0.5% is.
    """
    lines = trimmed(text_lines(spark, tables_dir))
    # At most 1/report_share lines can reach the reporting share.
    k = int(1 / report_share) + 1
    group = F.pmod(F.xxhash64("line"), F.lit(groups)).alias("_group")
    sketches = lines.groupBy(group).agg(
        F.count(F.lit(1)).alias("_rows"),
        frequent_items("line", k, items_tracked).alias("_top"),
    )
    # Total rows: a sum over at most ``groups`` rows.
    sketches = sketches.withColumn("_total", F.sum("_rows").over(Window.partitionBy()))
    items = sketches.select("_total", F.explode("_top").alias("_item"))
    out = items.select(
        F.col("_item.item").alias("line"), F.col("_item.count").cast("double").alias("n_est"), "_total"
    )
    return out.filter(F.col("n_est") >= F.col("_total") * F.lit(report_share)).select("line", "n_est")


def text_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines hold a word, and how often; only characters up to U+0020 separate words."""
    words = F.regexp_extract_all("line", F.lit(r"[^\x00-\x20]+"), F.lit(0))
    placed = text_lines(spark, tables_dir).select(F.explode(words).alias("word"), "line_id", "src_file")
    return placed.groupBy("word", "line_id", "src_file").agg(F.count(F.lit(1)).alias("n"))


def lines_with_word(spark: SparkSession, index_dir: str, word: str) -> DataFrame:
    """The entries of ``word`` in a stored index.  It is sorted by word, so the
    scan passes over all blocks whose range of words doesn't include it."""
    return spark.read.parquet(index_dir).filter(F.col("word") == word)


# --- expected-result SQL (DuckDB) of the exact text queries, used by the tests ---

TEXT_LINES_NONEMPTY_TRIMMED_SQL = """
SELECT line_id, src_file, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line
FROM text_lines WHERE regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
"""

LINE_DEDUPE_COUNTS_SQL = """
SELECT regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line, count(*) AS n
FROM text_lines GROUP BY 1
"""

LINE_TOP_COUNTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, line))::INT AS rn, line, n
FROM ({LINE_DEDUPE_COUNTS_SQL}) ORDER BY n DESC, line LIMIT 10
"""

LINE_COUNTS_CASE_INSENSITIVE_SQL = """
SELECT lower(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS line, count(*) AS n
FROM text_lines GROUP BY 1
"""

TRIMMED_LINES_SQL = """
SELECT line_id, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line FROM text_lines
"""

TEXT_WORD_INDEX_SQL = r"""
SELECT word, line_id, src_file, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^\x00-\x20]+')) AS word, line_id, src_file FROM text_lines)
GROUP BY ALL
"""

"""Exact deduplication of texts that stays balanced when one text fills the table.

Texts are combined in three steps, and each step groups by the whole
normalised text, so a digest collision never merges two texts: every task
first combines its own rows, the digest groups are then merged under a salt
that spreads one hot text over several tasks, and the few winners per salt are
merged last.  Attaching the groups to the rows then relies on SHA-256 alone:
two texts with the same SHA-256 would be taken for one there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256_key(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16, digest=sha256_key
) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Output: ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  Null and empty texts
    are one group.  Rows that repeat the smallest id of a group count towards
    its size, and one of them is kept.  A null id stays only in a group without
    any other id.  ``digest`` maps the text to the grouping key; a weak one
    costs time and changes nothing in the result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("content")).withColumn(
        "digest", digest(F.col("content"))
    )
    salted = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    repeated = (
        salted.groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # Rows that agree in id and text are numbered, so that one of them can stay.
    rows = (
        texts.groupBy("doc_id", F.sha2("content", 256).alias("text_sha256"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(repeated, "text_sha256", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )

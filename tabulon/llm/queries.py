"""The operators applied to the ``documents`` table: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.decontamination import benchmark_overlap
from tabulon.llm.exact_dedup import exact_duplicates
from tabulon.llm.filter_audit import audit_filters
from tabulon.llm.labelled import held_out
from tabulon.llm.line_templates import drop_recurring_lines
from tabulon.llm.mixing import Mix
from tabulon.llm.ngram_join import near_duplicates
from tabulon.llm.pii import find_personal_data, span_list
from tabulon.llm.quality import quality_model
from tabulon.llm.token_counts import count_tokens
from tabulon.llm.token_output import checked_token_shards, write_token_shards
from tabulon.llm.toxicity import toxicity_model
from tabulon.session import fresh_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts, white space aside."""
    return exact_duplicates(documents(spark, tables_dir))


DUPLICATE_TEXTS_SQL = r"""
WITH n AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER g
        AND row_number() OVER (PARTITION BY content, doc_id) = 1 AS kept,
    sha256(content) AS text_sha256
FROM n WINDOW g AS (PARTITION BY content)
"""


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 by source takes from every document.

    The mix is half as large again as the collection, and no document is taken
    more than twice.
    """
    report = Mix(documents(spark, tables_dir)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32k piece model, against a window of 4096."""
    return count_tokens(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the collection as compressed token ids and report what reads back."""
    return written_tokens(documents(spark, tables_dir))


def written_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards in a new folder under the shared one; per
    document its place, its number of ids and their checksum, as read back."""
    path = fresh_dir(docs.sparkSession, "tokens")
    write_token_shards(docs, path, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return checked_token_shards(docs.sparkSession, path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and where it stands."""
    found = find_personal_data(documents(spark, tables_dir))
    checked = F.filter("found", lambda s: s["number"] < 4)

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(span_list(checked), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
        (F.size("found") > 0).alias("has_personal_data"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_overlap(documents(spark, tables_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 over five-word n-grams."""
    return near_duplicates(documents(spark, tables_dir)).drop("text_key")


def _scores(docs: DataFrame, score, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= threshold).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from the labelled ones."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    return _scores(docs, quality_model(docs, labels), 0.3)


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labelled ones."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    return _scores(docs, toxicity_model(docs, labels), 0.5)


def texts_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in ten or more texts, or in two if they are long.

    Of a long line in fewer than ten texts, one text keeps its copy.
    """
    return drop_recurring_lines(documents(spark, tables_dir))


def filter_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, in every order of applying them."""
    return audit_filters(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))

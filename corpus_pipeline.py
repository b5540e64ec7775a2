"""From raw documents to token ids of a clean, mixed training set.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table.  Each
stage takes (spark, docs, tables_dir) and works on all rows that the one before
it kept.  All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.decontamination import benchmark_overlap
from tabulon.llm.mixing import Mix
from tabulon.llm.ngram_join import near_duplicates
from tabulon.llm.queries import documents, written_tokens
from tabulon.llm.toxicity import toxicity_model
from tabulon.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    score = toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.filter(score(F.col("text")) < 0.5)


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose id and text hash (``text_key``) are in ``found``."""
    found = found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    # Columns of each side by reference, as the documents may have others of the same names.
    same = docs["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(docs["text"]) == found["key"])
    return docs.join(found, same, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates, that with the smallest id.

    Rows without an id stay.  Rows that share an id are told apart by their texts;
    those that share both are one document and stay or go together.
    """
    return without(docs, near_duplicates(docs).filter("component_id < doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return without(docs, benchmark_overlap(docs, items).filter("n_hit > 0"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the target mix of their sources, some of them twice."""
    return Mix(docs).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place, size and checksum of every document in the written token shards."""
    return written_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages, each written under the shared folder and read by the next."""
    folder, docs = fresh_dir(spark, "pipeline"), documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

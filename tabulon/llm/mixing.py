"""Mixing the sources of a collection to target weights, without sorting.

Every document has a fixed pseudo-random position.  A source takes all
documents below a threshold, chosen so that their sizes add up to its target.
The threshold comes from a histogram of sizes by position; only the bucket in
which the target falls is split again into finer buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.joins import broadcast_if_small
from tabulon.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
#: A position has LEVELS digits of BUCKET_BITS bits; each histogram looks at one digit.
BUCKET_BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of words of ``text``, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position(doc_id: Column, text: Column, seed: int) -> Column:
    """Pseudo-random place of a document among all, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, F.octet_length(text)), 64 - BUCKET_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Per source its size and the size it should have in the mix.

    Sources in code point order, null last, get ``weights`` in turn and split
    ``share`` times the total size by weight.  No target exceeds
    ``max_repeats`` times its source; what that cuts off goes to the others by
    weight.  The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    choice = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn(
        "weight", F.get(choice, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
    ).withColumn("most", F.col("source_size") * float(max_repeats))
    # A source is full once the common level, size per unit of weight, passes
    # most / weight.  Filling them in that order, the level is the largest of
    # what would remain for the sources not yet full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    spent = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * float(share) - spent) / open_weight
    return (
        weighted.withColumn("level", level)
        .withColumn("target", F.least(F.col("weight") * F.max("level").over(everyone), F.col("most")))
        .select("source", "source_size", "target")
    )


def _thresholds(spark: SparkSession, sizes: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Per source: whole passes over it (``repeats``) and the ``threshold``
    below which documents are taken once more."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("repeats", passes.cast("long")).select(
        "*",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("open"),
        F.lit(0).cast("long").alias("threshold"),
    )
    for level in range(LEVELS):
        state.write.parquet(f"{folder}/level={level}")
        state = spark.read.parquet(f"{folder}/level={level}")
        shift = BUCKET_BITS * (LEVELS - 1 - level)
        # From the second level on, only the bucket that holds the threshold is read again.
        known = state.select(F.col("source").alias("of"), F.col("threshold").alias("start"))
        inside = F.shiftright("position", shift + BUCKET_BITS) == F.shiftright("start", shift + BUCKET_BITS)
        buckets = (
            sizes.join(broadcast_if_small(known), F.col("source").eqNullSafe(F.col("of")))
            .filter(inside)
            .groupBy("source", F.shiftright("position", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        upto = Window.partitionBy("source").orderBy("bucket")
        running = buckets.select(
            F.col("source").alias("of"), "bucket", "size", F.sum("size").over(upto).alias("upto")
        )
        # The first bucket that reaches past what is open; none if everything fits.
        crossing = (
            state.join(running, F.col("source").eqNullSafe(F.col("of")))
            .filter(F.col("upto") > F.col("open"))
            .groupBy(F.col("source").alias("of"))
            .agg(F.min(F.struct("bucket", "upto", "size")).alias("b"))
        )
        start = F.shiftleft("b.bucket", shift)
        rest = F.col("open") - (F.col("b.upto") - F.col("b.size"))
        if level == LEVELS - 1:  # take the last bucket too if that ends nearer to the target
            start = start + F.when(rest * 2 > F.col("b.size"), 1).otherwise(0)
        state = state.join(crossing, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source",
            "source_size",
            "target",
            "repeats",
            F.coalesce(rest, F.col("open")).alias("open"),
            F.coalesce(start, F.col("threshold")).alias("threshold"),
        )
    state.write.parquet(f"{folder}/thresholds")
    return spark.read.parquet(f"{folder}/thresholds")


class Mix:
    """The plan of a mix: which documents are taken, and how often.

    ``weights`` go to the sources in turn, ``share`` is the size of the mix as
    a multiple of the collection, and no document is taken more than
    ``max_repeats`` times.  The same rows give the same mix in every run.  Rows
    that agree in id and text length are taken or left together.  Null texts
    have size 0; a null source is a source of its own.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = (5, 2, 1),
        share: float = 1.5,
        max_repeats: int = 2,
        seed: int = 1,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        spark = docs.sparkSession
        folder = fresh_dir(spark, "mix")
        self.docs, self.source_col = docs, source_col
        self.place = position(F.col(id_col), F.col(text_col), seed)
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            self.place.alias("position"),
        ).write.parquet(f"{folder}/sizes")
        self.sizes = spark.read.parquet(f"{folder}/sizes")
        targets = source_targets(self.sizes, weights, share, max_repeats)
        plan = _thresholds(spark, self.sizes, targets, folder)
        self.plan = broadcast_if_small(plan.withColumnRenamed("source", "of"))

    def _taken(self, rows: DataFrame) -> DataFrame:
        extra = F.when(F.col("position") < F.col("threshold"), 1).otherwise(0)
        joined = rows.join(self.plan, F.col("source").eqNullSafe(F.col("of")))
        return joined.withColumn("copies", F.col("repeats") + extra)

    def report(self) -> DataFrame:
        """One row per document: ``doc_id``, ``size`` (words), ``source_size``,
        ``target`` (words of its source in the mix) and ``copies``."""
        return self._taken(self.sizes).select("doc_id", "size", "source_size", "target", "copies")

    def documents(self) -> DataFrame:
        """The mix itself: every input row, all its columns, as often as it is taken."""
        rows = self.docs.select(
            F.struct("*").alias("row"), F.col(self.source_col).alias("source"), self.place.alias("position")
        )
        times = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
        return self._taken(rows).filter("copies > 0").select("row", times.alias("copy")).select("row.*")

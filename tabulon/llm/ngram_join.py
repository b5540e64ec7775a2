"""Near-duplicate documents: an exact Jaccard self-join of word n-gram sets.

The n-grams have one global order: rare before frequent, then by hash.  Two
sets that overlap enough share one of their first n-grams in that order, so
only those make candidates.  The order is cut into fragments; for a candidate
pair the overlap is counted in every fragment on its own and summed.

Only connectivity is asked for, so groups of many similar documents are not
expanded into all pairs.  The documents that share an n-gram are first compared
with a few of them.  Then only pairs that are still in different components are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.recent import clear_worker_caches
from tabulon.llm.shingles import mix, shingle_sets
from tabulon.operators.joins import broadcast_if_small
from tabulon.session import arrow_rows, fresh_dir

#: Frequent n-grams known to every task: at most so many, 8 bytes each.  A
#: shorter list means more candidates and the same result.
FREQUENT = 1_000_000
#: N-grams counted at a time in a task.
COUNTED = 4_000_000
#: Documents whose n-grams a task holds at a time; they take more memory than the texts.
ROWS = 500
FRAGMENTS = 8
#: Documents that all others with the same n-gram are compared with first.  Half
#: of them have the fewest n-grams of their own: an original among its altered
#: copies has none, and is more like each copy than they are like each other.
HUBS = 6
#: Bits of a set's sketch; sets that differ in more n-grams are told apart less well.
BITS = 1024


def _set_key(grams: np.ndarray) -> int:
    """One number per n-gram set; equal sets of any order have the same."""
    return int(np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams)))).astype(np.int64)) if len(grams) else 0


def _sketch(grams: np.ndarray) -> np.ndarray:
    """Per hash bucket whether a set has an odd number of n-grams there, as bits.

    An n-gram that only one of two sets has changes one bit, so sketches differ
    in at most as many bits as the sets do in n-grams.
    """
    odd = np.bincount((grams % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def repeated(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that occur more than once in all of ``held``, sorted, and how often.
    Empties the list, so that its n-grams are in memory only once."""
    grams = np.concatenate(held)
    held.clear()
    grams.sort()
    again, n = np.unique(grams[1:][grams[1:] == grams[:-1]], return_counts=True)
    return again, n + 1


def _frequent(docs: DataFrame, width: int) -> np.ndarray:
    """The n-grams in most documents, sorted by hash.  Tasks report those they
    see more than once."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clear_worker_caches()
        held, seen, size = [], set(), 0

        def counts() -> pa.RecordBatch:
            grams, n = repeated(held)
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])

        for batch in batches:
            for grams in shingle_sets(batch.column(0), width):
                key = _set_key(grams)
                if key not in seen:  # copies are one set
                    seen.add(key)
                    held.append(grams)
                    size += len(grams)
                if size >= COUNTED:
                    yield counts()
                    size = 0
        if held:
            yield counts()

    reports = docs.mapInArrow(report, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = reports.filter("n > 3").orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram")
    with arrow_rows(docs.sparkSession, ROWS):
        return np.sort(top.toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def _prefixes(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per row its id, the size, key and sketch of its set, how many of its n-grams
    are not frequent (``rare``), and those of which any similar set has at least one."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            sizes, keys, sketches, rares, prefixes = [], [], [], [], []
            for grams in shingle_sets(batch.column(1), width):
                n = len(grams)
                sizes.append(n)
                keys.append(_set_key(grams))
                sketches.append(_sketch(grams))
                rare = np.ones(n, bool)
                if len(frequent):
                    rare = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] != grams
                rares.append(int(rare.sum()))
                # As signed numbers, rare n-grams come first: their top bit is set.
                order = np.sort(((grams >> np.uint64(1)) | (rare.astype(np.uint64) << np.uint64(63))).view(np.int64))
                prefixes.append(order[: n - -(-percent * n // 100) + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array(rares, pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    batch.column(2),
                ],
                names=["doc_id", "n", "key", "sketch", "rare", "prefix", "text_key"],
            )

    schema = "doc_id long, n long, key long, sketch array<long>, rare long, prefix array<long>, text_key long"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(first, schema)


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sketches and first n-grams leave room for enough overlap.

    Up to where the shorter of two prefixes ends in the global order, all
    n-grams of both sets are known.  Neither those that only one set has there
    nor the bits in which the sketches differ may be more than the n-grams in
    which similar sets may differ in all.
    """
    spark, path = pairs.sparkSession, fresh_dir(pairs.sparkSession, "prefixes")
    sizes = sets.select("key", "n").distinct()
    sized = pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    sized.filter(alike).write.parquet(f"{path}/pairs")
    sized = spark.read.parquet(f"{path}/pairs")
    keys = sized.select(F.col("a").alias("key")).union(sized.select("b")).distinct()
    known = sets.join(broadcast_if_small(keys), "key", "left_semi").dropDuplicates(["key"]).select("key", "prefix", "sketch")
    known.write.parquet(f"{path}/known")
    known = spark.read.parquet(f"{path}/known")
    both = sized.join(known.toDF("a", "first_a", "bits_a"), "a").join(known.toDF("b", "first_b", "bits_b"), "b")
    end = F.least(F.element_at("first_a", -1), F.element_at("first_b", -1))
    both = both.withColumn("end", end)
    seen = [F.size(F.filter(side, lambda gram: gram <= F.col("end"))) for side in ("first_a", "first_b")]
    apart = seen[0] + seen[1] - 2 * F.size(F.array_intersect("first_a", "first_b"))
    flips = F.zip_with("bits_a", "bits_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    flipped = F.aggregate(flips, F.lit(0), lambda total, n: total + n)
    most = (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return both.filter((flipped * (100 + percent) <= most) & (apart * (100 + percent) <= most)).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set keys whose sets are similar."""
    path = fresh_dir(docs.sparkSession, "fragments")
    _plausible(pairs, sets, percent).write.parquet(f"{path}/pairs")
    pairs = docs.sparkSession.read.parquet(f"{path}/pairs")
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    rows = sets.select("key", "doc_id").join(broadcast_if_small(wanted), "key").groupBy("key")
    ids = broadcast_if_small(rows.agg(F.min("doc_id").alias("wanted_id")).select("wanted_id").distinct())
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64)) * np.uint64(2**64 // FRAGMENTS)
        for batch in batches:
            keys, sizes, numbers, parts = [], [], [], []
            for grams in shingle_sets(batch.column(0), width):
                key = _set_key(grams)
                for number, part in enumerate(np.split(grams, np.searchsorted(grams, cuts))):
                    if len(part):
                        keys.append(key)
                        sizes.append(len(grams))
                        numbers.append(number)
                        parts.append(part.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                names=["key", "n", "fragment", "grams"],
            )

    cut = texts.mapInArrow(fragments, "key long, n long, fragment int, grams array<long>")
    with arrow_rows(docs.sparkSession, ROWS):
        cut.dropDuplicates(["key", "fragment"]).write.parquet(f"{path}/cut")
    cut = docs.sparkSession.read.parquet(f"{path}/cut")
    left = cut.select(F.col("key").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = cut.select(F.col("key").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared")
    )
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return total.filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``key`` and ``label``, the smallest key of its component, of every key in
    the links (a, b).  Each round takes the smallest label next to a key and
    then that label's own, until nothing changes."""
    folder = fresh_dir(spark, "components")
    both = links.union(links.select("b", "a"))
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels, number = both.groupBy(F.col("a").alias("key")).agg(F.least("key", F.min("b")).alias("label")), 0
    while True:
        labels.write.parquet(f"{folder}/round={number}")
        labels = spark.read.parquet(f"{folder}/round={number}")
        if number and not labels.filter("changed").head(1):
            return labels.select("key", "label")
        near = both.join(labels.select(F.col("key").alias("b"), "label"), "b").groupBy(F.col("a").alias("key"))
        lowest = labels.select("key", F.col("label").alias("old")).join(near.agg(F.min("label").alias("near")), "key")
        lowest = lowest.select("key", "old", F.least("old", "near").alias("via"))
        beyond = labels.select(F.col("key").alias("via"), F.col("label").alias("next"))
        labels = lowest.join(beyond, "via").select(
            "key", F.least("via", "next").alias("label"), (F.least("via", "next") < F.col("old")).alias("changed")
        )
        number += 1


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and
    ``text_key`` (hash of the text, to tell rows with the same id apart).

    Two documents link if the Jaccard similarity of their sets of ``width``-word
    n-grams is at least ``percent`` / 100.  ``component_id`` is the smallest id
    that links reach, the row's own included.  Documents without words link with
    nothing.  Sets and n-grams are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    frequent = _frequent(docs.select("text"), width)
    with arrow_rows(spark, ROWS):
        _prefixes(docs, frequent, width, percent).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    distinct = sets.filter("n > 0").groupBy("key").agg(*[F.first(c).alias(c) for c in ("n", "rare", "prefix")])
    grams = distinct.select("key", "n", F.col("rare") / F.col("n"), F.posexplode("prefix")).toDF("key", "n", "own", "at", "gram")
    same = Window.partitionBy("gram")
    ends = [F.min("key").over(same).alias("first"), F.max("key").over(same).alias("last"), F.min("n").over(same).alias("least")]
    # What two sets share begins with one of their n-grams; from there on, both
    # have room for the overlap that sets of their sizes need.
    room = (F.col("n") - F.col("at")) * (100 + percent) >= percent * (F.col("n") + F.greatest("least", F.col("n") * percent / 100))
    grams.select("*", *ends).filter("first < last").filter(room).drop("first", "last", "least").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    ranks = [F.struct(F.col("own") * (i % 2), F.xxhash64("key", F.lit(i))) for i in range(HUBS)]
    hubs = F.array_distinct(F.array(*[F.min_by("key", rank).over(same) for rank in ranks]))
    spokes = shared.select("key", hubs.alias("hubs")).select("key", F.explode("hubs").alias("hub")).filter("key != hub")
    pairs = spokes.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()
    pairs.write.parquet(f"{folder}/first")
    pairs = spark.read.parquet(f"{folder}/first")
    links = _similar(pairs, sets, docs, width, percent)
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    labels = components(spark, links)

    # Of two documents in different components, one is outside the main one.
    main = F.min_by("label", F.struct("own", F.xxhash64("key"))).over(same).alias("main")
    placed = shared.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    placed.select("gram", "key", "label", "n", (F.col("n") - F.col("at")).alias("left"), main).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    outside = placed.filter("label != main").drop("main").toDF("gram", "a", "label_a", "n_a", "left_a")
    others = placed.drop("main").toDF("gram", "b", "label_b", "n_b", "left_b")
    enough = F.least("left_a", "left_b") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))
    apart = outside.join(others, "gram").filter(enough & (F.col("label_a") != F.col("label_b")))
    apart = apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    apart.distinct().join(pairs, ["a", "b"], "left_anti").write.parquet(f"{folder}/second")
    rest = _similar(spark.read.parquet(f"{folder}/second"), sets, docs, width, percent)
    labels = components(spark, links.union(rest))

    rows = sets.join(labels, "key", "left").select(
        "doc_id", "n", "text_key", F.when(F.col("n") > 0, F.coalesce("label", "key")).alias("label")
    )
    smallest = rows.filter("n > 0").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"), "text_key"
    )

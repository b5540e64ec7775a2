"""Benchmark passages inside documents, found by a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document that holds a
window holds its rarest word too, so that word alone is the prefix that a
document must share.  Document words are joined to these prefix words; where
one meets, its place gives the only start that the window could have, and the
words there are compared with the whole window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, once A-Z are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What separates words in a text as it is.
BETWEEN = WORD.replace("[^", "[")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in which the windows of a chunk start.  Chunks keep the rows small that carry the words around a word.
CHUNK = 64
#: Windows broadcast at a time; more of them take more passes over the documents.
BLOCK = 500_000


def words(text: Column) -> Column:
    """The words of ``text``: ASCII letters in lower case, digits, and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), SEPARATORS), "")


def item_windows(items: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """The distinct windows of the items with the ids of their items.  An item
    with fewer words than ``width`` is one window; one without words has none."""
    split = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).filter(
        F.size("words") > 0
    )
    last = F.greatest(F.size("words") - width, F.lit(0))
    starts = split.select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    cut = starts.select("item", F.slice("words", F.col("at") + 1, F.lit(width)).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item").alias("items"))


def _by_rarest_word(windows: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """The windows with their ``rarest`` word in the documents and its ``offset``.

    Windows with a word that no document has are dropped.  Case beyond ASCII is
    folded for the counts, in single words on both sides, as the lower case of
    a letter can depend on its surroundings.
    """
    terms = windows.select("window", F.posexplode("window").alias("offset", "word"))
    known = terms.select(F.lower("word").alias("term")).distinct()
    corpus = docs.select(F.explode(F.split(F.col(text_col), BETWEEN)).alias("word")).select(F.lower("word").alias("term"))
    counts = corpus.join(F.broadcast(known), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rated = terms.join(counts, F.lower("word") == F.col("term"), "left").groupBy("window")
    rarest = rated.agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("first")
    ).filter("first.n > 0")
    return rarest.join(windows, "window").select(
        "window", "items", F.col("first.word").alias("rarest"), F.col("first.offset").alias("offset")
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    width: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: the words that lie inside a window of an item.

    Output: ``doc_id``, ``text_key`` (hash of the text, to tell rows with the
    same id apart), ``n_words``, ``n_hit`` and ``items``, the sorted ids of the
    items with a window in the document.  Null and empty texts have no words
    and no hits.
    """
    spark = docs.sparkSession
    windows = item_windows(items, width, item_id_col, item_text_col)
    n_windows = windows.count()
    windows = _by_rarest_word(windows, docs, text_col)
    text = F.col(text_col)
    keys = [F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key")]
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(CHUNK))
    chunks = F.transform(
        starts,
        lambda first: F.struct(first.alias("first"), F.slice("words", first + 1, F.lit(CHUNK + width - 1)).alias("words")),
    )
    placed = (
        docs.select(*keys, words(text).alias("words"))
        .select("doc_id", "text_key", F.explode(chunks).alias("chunk"))
        .select("doc_id", "text_key", "chunk.first", F.col("chunk.words").alias("words"))
        .select("*", F.posexplode("words").alias("at", "word"))
    )
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start < CHUNK) & (start + F.size("window") <= F.size("words"))
    same = F.slice("words", F.when(fits, start + 1).otherwise(1), F.size("window")) == F.col("window")

    def occurrences(block: DataFrame) -> DataFrame:
        joined = placed.join(F.broadcast(block), (F.col("word") == F.col("rarest")) & fits & same)
        place = (F.col("first") + start).alias("start")
        return joined.select("doc_id", "text_key", place, F.size("window").alias("n"), "items")

    n_blocks = max(1, -(-n_windows // BLOCK))
    blocks = [windows.filter(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == i) for i in range(n_blocks)]
    found = reduce(DataFrame.union, map(occurrences, blocks)) if n_windows else None
    counted = docs.select(*keys, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).alias("n_words"))
    if found is None:
        found = spark.createDataFrame([], "doc_id long, text_key long, start int, n int, items array<string>")

    def cover(state: Column, span: Column) -> Column:
        end = span["start"] + span["n"]
        new = end - F.greatest(state["end"], span["start"])
        return F.struct(
            F.greatest(end, state["end"]).alias("end"), (state["n"] + F.greatest(new, F.lit(0))).alias("n")
        )

    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    hits = (
        found.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "n"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(
            "hit_id", "hit_key", F.aggregate("spans", nothing, cover, lambda state: state["n"]).alias("n_hit"), "items"
        )
    )
    match = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return counted.join(hits, match, "left").select(
        "doc_id",
        "text_key",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )

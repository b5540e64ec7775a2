"""What each of several document filters removes, in every order of applying them.

A document fails some set of filters.  All figures follow from the number of
documents per such set, so the documents are read once and at most 32 rows per
part of the collection remain.

The filters play a game in which a coalition is worth the documents that it
removes together.  Its potential is the worth of the coalition plus the
potentials of the coalitions with one filter less, divided by its size (Hart and
Mas-Colell).  A filter's Shapley value is the potential of all filters less that
of all others.  What a filter removes at its place in an order is the worth of the
coalition with it, less that without it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import fresh_dir

FILTERS = "ABCDE"
#: Bit of the filter that finds copies, which no single text can tell.
COPY = 1 << FILTERS.index("E")
ORDERS = factorial(len(FILTERS))
MEASURES = ["removed", "good", "toxic"]


def failures(text: Column) -> Column:
    """The filters that a text fails by itself, as a sum of bits, A lowest.

    A: fewer than 200 words.  B: less than half of the words differ.  C: over 3 %
    capitals A-Z.  D: a character of ``#$%&*|``.  Words have no white space and
    keep their case.
    """
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    failed = [
        n_words < 200,
        100 * distinct < 50 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` and set of failed filters (``failed``) the number of documents,
    and of those labelled good and toxic.

    A text fails E if a document with a smaller id has the same text, in any part.
    Null texts are empty, null languages are the part ''.  Of rows that repeat an id
    and its text, one is the original.  Repeated labels count once, as 1 if any is.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        failures(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ).join(marks, "doc_id", "left")
    good, toxic = [F.coalesce((F.col(c) == 1).cast("long"), F.lit(0)) for c in ("quality", "toxic")]
    rows = rows.select("doc_id", "part", "failed", "digest", F.lit(1).alias("removed"), good.alias("good"), toxic.alias("toxic"))
    path = fresh_dir(docs.sparkSession, "filter-audit")
    rows.write.parquet(path)  # read twice below, the texts once
    rows = docs.sparkSession.read.parquet(path)
    # Copies fail the same filters, so only the first of each text needs telling apart.
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", *MEASURES)).alias("first"))
    first = first.select("first.*").select("part", "failed", *MEASURES)
    as_copies = rows.select("part", (F.col("failed") + COPY).alias("failed"), *MEASURES)
    taken_back = first.select("part", (F.col("failed") + COPY).alias("failed"), *[(-F.col(m)).alias(m) for m in MEASURES])
    counted = as_copies.unionByName(first).unionByName(taken_back)
    return counted.groupBy("part", "failed").agg(*[F.sum(m).alias(m) for m in MEASURES])


def coalition_worths(counts: DataFrame) -> DataFrame:
    """Per part its documents (``total``) and an array per measure, with the worth of
    every coalition at the place that its bits make."""
    coalitions = 1 << len(FILTERS)
    hit = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(coalitions - 1))).alias("coalition"))
    caught = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    worths = hit.groupBy("part", "coalition").agg(
        F.sum("removed").alias("total"), *[F.sum(F.when(caught, F.col(m)).otherwise(0)).alias(m) for m in MEASURES]
    )
    by_part = worths.groupBy("part").agg(
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("coalition", *MEASURES))).alias("worths")
    )
    return by_part.select("part", "total", *[F.col(f"worths.{m}").alias(m) for m in MEASURES])


def potentials(worths: Column) -> Column:
    """The potential of every coalition, times the number of orders, so that it is whole.

    Coalitions come in the order of their bits, so those with one filter less are known.
    """

    def add(known: Column, coalition: Column) -> Column:
        smaller = [
            F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition.bitwiseXOR(1 << i))).otherwise(0)
            for i in range(len(FILTERS))
        ]
        grown = ORDERS * F.get(worths, coalition) + sum(smaller, F.lit(0))
        return F.concat(known, F.array(F.call_function("div", grown, F.bit_count(coalition))))

    return F.reduce(F.sequence(F.lit(1), F.lit((1 << len(FILTERS)) - 1)), F.array(F.lit(0).cast("long")), add)


def steps() -> Column:
    """Every step of every order: ``filter_order``, ``step``, the filter's bit (``own``) and the coalition before it."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name = F.lit("".join(FILTERS[f] for f in order))
        for i, f in enumerate(order):
            before = sum(1 << earlier for earlier in order[:i])
            rows.append(F.struct(name.alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(1 << f).alias("own"), F.lit(before).alias("before")))
    return F.array(*rows)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part of ``docs``, order of the filters and step.

    ``kept`` and ``removed``: documents after and at this step.  ``redundant``: those
    that fail its filter but were removed before.  ``unique_fails``: those that
    fail no other.  ``good_lost`` and ``toxic_lost``: those removed here with that
    label.  ``shapley``: what its filter removes, summed over all orders.  An empty
    table has no parts.
    """
    games = coalition_worths(failure_counts(docs, labels)).withColumn("potential", potentials(F.col("removed")))
    rows = games.select("*", F.explode(steps()).alias("at")).select("*", "at.*")
    own, everyone = F.col("own"), F.lit((1 << len(FILTERS)) - 1)
    after, others = F.col("before").bitwiseOR(own), everyone.bitwiseXOR(own)

    def gain(measure: str) -> Column:
        return F.get(F.col(measure), after) - F.get(F.col(measure), F.col("before"))

    def without(measure: str) -> Column:
        return F.get(F.col(measure), everyone) - F.get(F.col(measure), others)

    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("removed", after)).alias("kept"),
        gain("removed").alias("removed"),
        (F.get("removed", own) - gain("removed")).alias("redundant"),
        without("removed").alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        without("potential").alias("shapley"),
    )

import pytest
from pyspark.sql import functions as F

from tabulon.llm import queries
from tabulon.llm.mixing import Mix

SCHEMA = "doc_id long, text string, source string, size int, target string"


def water_filling(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """The targets by repeated sharing, as the operator defines them."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        unit = (total - sum(full.values())) / sum(weight[s] for s in rest) if rest else 0
        over = {s: most * sizes[s] for s in rest if unit * weight[s] > most * sizes[s]}
        if not over:
            return full | {s: unit * weight[s] for s in rest}
        full |= over


def test_targets_and_taken_words(spark, sf001, odd):
    for tables in (sf001, odd):
        rows = queries.mixed_documents(spark, tables).collect()
        docs = queries.documents(spark, tables)
        source = {r.doc_id: r.source for r in docs.groupBy("doc_id").agg(F.first("source").alias("source")).collect()}
        assert len(rows) == docs.count()
        assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
        if tables == sf001:  # ids are unique here
            sizes, taken, targets, largest = {}, {}, {}, {}
            for r in rows:
                s = source[r.doc_id]
                sizes[s] = sizes.get(s, 0) + r.size
                taken[s] = taken.get(s, 0) + r.taken
                largest[s] = max(largest.get(s, 0), r.size)
                targets[s] = r.target
            assert targets == pytest.approx(water_filling(sizes))
            assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)


def test_reruns_agree_and_documents_repeat(spark):
    rows = [(i, "w " * (i % 7 + 1), "ab"[i % 3 == 0], 1, "t") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = Mix(docs), Mix(docs.repartition(7))
    copies = {r.doc_id: r.copies for r in first.report().collect()}
    assert copies == {r.doc_id: r.copies for r in again.report().collect()}
    taken = first.documents()
    assert taken.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}


def test_odd_rows(spark):
    rows = [(1, None, None, 0, ""), (None, "a b", "x", 0, ""), (None, "a b", "x", 0, ""), (2, "", "y", 0, "")]
    report = Mix(spark.createDataFrame(rows, SCHEMA)).report().collect()
    assert sorted(r.size for r in report) == [0, 0, 2, 2]
    assert Mix(spark.createDataFrame([], SCHEMA)).report().count() == 0
    assert Mix(spark.createDataFrame([], SCHEMA)).documents().count() == 0

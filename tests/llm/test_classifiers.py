import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabulon.llm import quality, queries
from tabulon.llm.labelled import ngram_buckets, ngram_buckets_of_all, training_texts
from tabulon.llm.quality import quality_model
from tabulon.llm.toxicity import toxicity_model

# All texts here are made up for the tests.
ROWS = [(i, f"word{i % 9} other{i % 7} " + ("nasty scum" if i % 3 == 0 else "kind person"), "x") for i in range(300)]
ODD = [(None, None, "x"), (1000, "", "x"), (1001, "nasty scum " * 20_000, "x"), (1001, "kind", "x")]


# This table has some 300 toxic texts in four languages to learn from; larger ones give higher accuracy.
@pytest.mark.parametrize(
    "query,label,least", [(queries.text_toxicity, "toxic", 0.75), (queries.text_quality, "quality", 0.95)]
)
def test_held_out_accuracy(spark, sf01, query, label, least):
    scores = query(spark, sf01)
    assert scores.count() == queries.documents(spark, sf01).count()
    assert scores.filter("score < 0 or score > 1 or score is null").count() == 0
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    right = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    each = scores.filter("held_out").join(labels, "doc_id").groupBy(label).agg(right.alias("right")).collect()
    assert len(each) == 2 and all(row.right >= least for row in each)


@pytest.mark.parametrize("model,label", [(toxicity_model, "toxic"), (quality_model, "quality")])
def test_odd_rows(spark, model, label):
    docs = spark.createDataFrame(ROWS + ODD, "doc_id long, text string, score string")
    marks = [(i, int(i % 3 == 0)) for i, _, _ in ROWS] + [(None, 1), (5, None), (7, 0), (7, 0)]
    labels = spark.createDataFrame(marks, f"doc_id long, {label} int")
    scored = docs.select("doc_id", "text", model(docs, labels)(F.col("text")).alias("p")).collect()
    assert len(scored) == len(ROWS) + len(ODD) and all(0 <= r.p <= 1 for r in scored)
    assert all((r.p > 0.5) == ("nasty" in r.text) for r in scored if r.text and r.doc_id < 1000)
    empty = model(docs, labels.limit(0))
    assert docs.limit(3).select(empty(F.col("text")).alias("p")).distinct().collect()[0].p == 0.5
    assert docs.limit(0).select(empty(F.col("text"))).count() == 0


def test_held_out_rows_are_never_learnt(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, x string")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    learnt = training_texts(docs, labels, "toxic", 1000)
    kept = docs.filter("crc32(cast(cast(doc_id as string) as binary)) % 5 != 0").count()
    assert len(learnt) == kept < 300
    assert len(training_texts(docs, labels, "toxic", 20)) == 20


def test_many_words_are_hashed_like_single_ones():
    # Made-up words, with characters of one to four bytes, a lone surrogate and a zero.
    words = ["a", "é", "word", "wörd", "日本語の", "a😀b", "\ud800bc", "a\0\0", "", "x" * 300]
    hashed = ngram_buckets_of_all(words, 2, 4, 1 << 17)
    found = {word: list(row) for some, rows in hashed for word, row in zip(some, rows)}
    assert found == {word: list(ngram_buckets(word, 2, 4, 1 << 17)) for word in words}


def test_new_words_are_not_hashed_one_by_one(spark, monkeypatch):
    calls = []
    hashed = quality.ngram_buckets_of_all
    monkeypatch.setattr(quality, "ngram_buckets_of_all", lambda *given: calls.append(1) or hashed(*given))
    monkeypatch.setattr(quality, "PORTION", 5_000)
    texts = [f"new{i} words{i} {'kind' if i % 2 else 'nasty'}" for i in range(1000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = quality_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))).func
    calls.clear()
    together = score(pd.Series(texts))
    assert 2 <= len(calls) <= 10
    assert list(together) == [score(pd.Series([text]))[0] for text in texts]

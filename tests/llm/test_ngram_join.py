import random
import re
import tracemalloc

import numpy as np

from tabulon.llm import ngram_join, queries
from tabulon.llm.ngram_join import _sketch, near_duplicates, repeated

SCHEMA = "doc_id long, text string, n int, label string"


def grams(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def brute_force(docs):
    """doc_id, set size and component of every row, comparing all pairs that share an n-gram."""
    sets, parent, holders = [grams(t) for _, t in docs], list(range(len(docs))), {}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for g in s for j in holders.get(g, ())}:
            if 100 * len(s & sets[j]) >= 80 * len(s | sets[j]):
                parent[root(i)] = root(j)
        for g in s:
            holders.setdefault(g, []).append(i)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return sorted(((d, len(sets[i]), smallest.get(root(i), d)) for i, (d, _) in enumerate(docs)), key=str)


def found(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=str)


def test_chains_edits_and_odd_rows(spark):
    rng = random.Random(5)
    docs = [(None, "a b c d e f"), (900, ""), (901, None), (902, " \n"), (903, "a b"), (904, "A\tB "), (905, "b a")]
    docs += [(906, "x " * 30_000), (906, "x " * 30_000), (907, "a b c d e F")]
    for group in range(6):  # each text is an edit of an earlier one, so similarity fades along chains
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 60, 200]))]
        texts = [base]
        for _ in range(40):
            text = list(rng.choice(texts))
            for _ in range(rng.randrange(1 + len(text) // 60, 3 + len(text) // 40)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(400)}"
            texts.append(text)
        docs += [(group * 100 + i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    rows = spark.createDataFrame([(i, t, 0, "") for i, t in docs], SCHEMA).repartition(5)
    assert found(near_duplicates(rows).drop("text_key")) == brute_force(docs)
    assert near_duplicates(rows.limit(0)).count() == 0


def test_whole_table(spark, sf001, odd):
    for tables in (sf001, odd):
        docs = [(r.doc_id, r.text) for r in queries.documents(spark, tables).collect()]
        assert found(queries.near_duplicate_texts(spark, tables)) == brute_force(docs)


def test_tasks_hold_the_ngrams_of_few_documents_at_a_time(spark, monkeypatch):
    most, sets = ngram_join.ROWS, ngram_join.shingle_sets

    def few(texts, width):
        assert len(texts) <= most
        return sets(texts, width)

    monkeypatch.setattr(ngram_join, "shingle_sets", few)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = [(i, f"a b c d e f g h i j k l m n o p q r s t u v w x y z {i // 2}") for i in range(2 * most + 1)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    assert near_duplicates(rows).filter("component_id = 0").count() == len(docs)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_sketches_never_differ_in_more_bits_than_the_sets_do_in_ngrams():
    random = np.random.default_rng(1)
    for size, changed in ((1, 1), (50, 5), (400, 90), (5000, 4000)):
        grams = random.integers(0, 1 << 63, size + changed, dtype=np.uint64)
        a, b = grams[:size], grams[changed:]
        flipped = np.unpackbits((_sketch(a) ^ _sketch(b)).view(np.uint8)).sum()
        assert 0 < flipped <= len(np.setxor1d(a, b))


def test_counting_ngrams_holds_them_little_more_than_twice():
    held = [np.arange(i, i + 1000, dtype=np.uint64) * np.uint64(3) for i in range(0, 999_000, 999)]
    size = sum(part.nbytes for part in held)
    tracemalloc.start()
    grams, n = repeated(held)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert grams.tolist() == [3 * i for i in range(999, 999_000, 999)] and set(n) == {2}
    assert not held and most < 1.3 * size  # besides the parts themselves

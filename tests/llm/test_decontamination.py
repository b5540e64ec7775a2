import re

from tabulon.llm import queries
from tabulon.llm.decontamination import benchmark_overlap

SCHEMA = "doc_id long, text string, items int, words string"
ITEMS = "item_id long, text string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, width=10):
    doc, hit, found = words(text), set(), set()
    places = {}
    for i in range(len(doc)):
        for n in range(1, width + 1):
            if i + n <= len(doc):
                places.setdefault(tuple(doc[i : i + n]), []).append(i)
    for item_id, item in items:
        w = words(item)
        for window in {tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1)} if w else ():
            for at in places.get(window, []):
                hit.update(range(at, at + len(window)))
                found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def check(spark, docs, items):
    got = benchmark_overlap(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS)).collect()
    want = [(d[0], *brute_force(d[1], items)) for d in docs]
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[2])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.items) for r in got], key=key) == sorted(want, key=key)


def test_odd_texts(spark):
    long = " ".join(f"w{i % 13}" for i in range(40))
    items = [(9, long), (10, "Only-THREE été"), (11, None), (12, "..."), (13, "a a a a a a a a a a a a"), (14, long)]
    docs = [
        (1, "x " + long.upper() + " y. " + long, 0, ""),
        (2, "only three Été, only three été!", 0, ""),
        (2, "only three été", 0, ""),
        (3, None, 0, ""),
        (3, None, 0, ""),
        (4, "a " * 5000, 0, ""),
        (None, "only three", 0, ""),
        (None, "", 0, ""),
    ]
    check(spark, docs, items)
    check(spark, docs, [])
    check(spark, [], items)


def test_whole_table(spark, sf001, odd):
    for tables in (sf001, odd):
        items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
        want = {}
        for row in queries.documents(spark, tables).collect():
            n, hit, found = brute_force(row.text, items)
            want.setdefault(row.doc_id, set()).add((n, hit, len(found)))
        rows = queries.benchmark_leaks(spark, tables).collect()
        assert all((r.n_words, r.n_hit, r.n_items) in want[r.doc_id] for r in rows)
        assert any(r.contaminated for r in rows)


def test_words_whose_lower_case_depends_on_their_surroundings(spark):
    docs = spark.createDataFrame([(1, "ΛΟΓΟΣ.ΑΒ"), (2, "λογος")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ΛΟΓΟΣ")], "item_id string, text string")
    assert {r.doc_id: r.n_hit for r in benchmark_overlap(docs.filter("doc_id = 1"), items).collect()} == {1: 1}
    assert {r.doc_id: r.n_hit for r in benchmark_overlap(docs, items).collect()} == {1: 1, 2: 0}

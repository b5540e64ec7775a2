"""The filter audit against applying the filters one by one, in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tabulon.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, failed int, part string, quality int"
LABELS = "doc_id long, quality int, toxic int"


def failed_filters(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": is_copy,
    }


def by_brute_force(docs, labels):
    first, marks = {}, {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, quality, toxic in labels:
        marks[doc_id] = (quality == 1, toxic == 1)
    fails = {d: failed_filters(t or "", first[t or ""] < d) for d, t, _ in docs}
    rows = {}
    for part in {lang or "" for _, _, lang in docs}:
        ids = [d for d, _, lang in docs if (lang or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {d for d in ids if fails[d][name]}
                out = left & failing
                left -= out
                shapley[name] += len(out)
                alone = sum(all(fails[d][f] == (f == name) for f in "ABCDE") for d in ids)
                lost = [sum(marks.get(d, (0, 0))[i] for d in out) for i in (0, 1)]
                rows[part, "".join(order), step] = [len(left), len(out), len(failing) - len(out), alone, *lost]
        for (p, order, step), figures in rows.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return {key: tuple(figures) for key, figures in rows.items()}


def made_up_docs(rng):
    texts = [None, "", " \n\t", "word", "A B C", "#" * 3, "x\x0by\fz", "é é " * 300, "one two " * 150]
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([20, 4000]))}" for _ in range(rng.choice([50, 199, 200, 260]))]
        words += rng.choice([[], ["LOUD" * 60], ["a|b"], ["5%"]])
        texts.append(rng.choice([" ", "\r\n"]).join(words))
    texts += rng.choices(texts, k=60)
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["en", "en", "de", "", None])) for i, t in zip(ids, texts)]


def test_audit_matches_brute_force(spark):
    rng = random.Random(3)
    docs = made_up_docs(rng)
    labels = [(d, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for d, _, _ in docs if rng.random() < 0.7]
    # The other columns have names that the audit uses itself.
    table = spark.createDataFrame([(*d, 7, "x", 1) for d in docs], DOCS)
    got = audit_filters(table, spark.createDataFrame(labels, LABELS)).collect()
    want = by_brute_force(docs, labels)
    assert len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS)
    docs = spark.createDataFrame([(1, "a", "en", 0, "", 0)] * 2, DOCS)
    row = audit_filters(docs, labels).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (1, 1, 1, 1)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).count() == 600

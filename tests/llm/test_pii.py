import hashlib
import re
import time

from tabulon.llm import queries
from tabulon.llm.pii import find_personal_data

# All names, numbers and addresses here are made up for the tests.
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in value.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def expected(text):
    spans = [
        (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
        for i, (kind, pattern) in enumerate(BASE.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return [span for _, _, span in sorted(spans)]


ODD = [
    None,
    "",
    "a@b.c_d@e.f.g, é🙂x@y.z a@b@c.de @x.y a@b..c a.@-.-",
    "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.00.1 1.2.3 300.1.2.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111",
    "+1 (555) 010-9999, +15550109999. +1 2 3 ++49 30 1234567-",
    "1 " * 30_000 + "9" * 30_000,
    "a" * 100_000 + "@",
    "+1 555 010 9999 " * 300,
]


def test_base_kinds_on_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, found string")
    for row in find_personal_data(docs).collect():
        got = [f"{s.kind}:{s.start}:{s.end}" for s in row.found if s.kind in BASE]
        assert got == expected(ODD[row.doc_id]), row.doc_id
    assert find_personal_data(docs.limit(0)).count() == 0


def test_many_values_in_one_text(spark):
    text = "".join(f"call +1 555 {i:07d}, {'é🙂' * (i % 40)}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    (row,) = find_personal_data(docs).selectExpr("filter(found, s -> s.kind = 'phone') AS found").collect()
    assert time.monotonic() - began < 60  # the square of their number would take hours
    assert [(s.start, s.end) for s in row.found] == [m.span() for m in re.finditer(BASE["phone"], text)]
    assert {s.score for s in row.found} == {1.0}


def test_checksums_and_context(spark):
    texts = [
        "Pay to GB82 WEST 1234 5698 7654 32 please",
        "Pay to GB82 WEST 1234 5698 7654 33 please",
        "My SSN is 123-45-6789.",
        "Part number 123-45-6789.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.found] for r in find_personal_data(docs).collect()}
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found[0]
    assert not any(kind == "iban" for kind, _ in found[1])
    assert found[2] == [("ssn", "123-45-6789")] and found[3] == []


def test_ibans_before_capitals_and_numbers(spark):
    british, spanish = "GB82 WEST 1234 5698 7654 32", "ES91 2100 0418 4502 0005 1332"
    texts = {
        f"{british} Please pay": [british],
        f"{british} BIC WESTGB2L": [british],
        f"{british} 250 EUR": [british],
        f"é🙂 {british} {spanish} {british.replace(' ', '')}": [british, spanish, british.replace(" ", "")],
        f"ES12 {spanish}": [spanish],
        f"{british}1 {british}A X{british}": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text AS doc_id", "text")
    for row in find_personal_data(docs).collect():
        found = [s for s in row.found if s.kind == "iban"]
        assert [s.value for s in found] == texts[row.doc_id]
        assert [row.doc_id[s.start : s.end] for s in found] == texts[row.doc_id]


def test_whole_table(spark, sf001, odd):
    for tables in (sf001, odd):
        texts = {}
        for row in queries.documents(spark, tables).collect():
            texts.setdefault(row.doc_id, set()).add(hashlib.sha256(",".join(expected(row.text)).encode()).hexdigest())
        for row in queries.personal_data(spark, tables).collect():
            assert row.base_sha256 in texts[row.doc_id]

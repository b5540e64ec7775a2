"""SimHash fingerprints and the search for near ones, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabulon.llm import simhash
from tabulon.llm.simhash import BITS, as_hex, block_masks, fingerprint, fingerprint_of, likeness, near_fingerprints

WORDS = [f"word{i}" for i in range(500)]


def bits_apart(a: bytes, b: bytes) -> int:
    return (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()


def signed(half: int) -> int:
    return half - 2**64 if half >> 63 else half


def as_row(value: int) -> tuple[int, int]:
    return signed(value >> 64), signed(value & (2**64 - 1))


def test_fingerprints_in_a_table(spark):
    texts = [None, "", " \t", "One two", "two  ONE", "one two three", "é́ \U0001f600", "long " * 50_000, " ".join(f"w{i}" for i in range(40_000))]
    # A column called high must not get in the way.
    rows = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "id int, text string, high int")
    made = {r.id: r.f for r in rows.select("id", as_hex(fingerprint(F.col("text"))).alias("f")).collect()}
    assert made == {i: fingerprint_of(t).hex() for i, t in enumerate(texts)}
    assert made[0] == made[1] == made[2] == "0" * 32
    assert made[3] == made[4] != made[5]


def test_likeness_falls_with_edits(spark):
    rng = random.Random(5)
    words = rng.choices(WORDS, k=400)
    edited = [words[: 400 - n] + rng.choices([f"other{i}" for i in range(500)], k=n) for n in (0, 4, 100, 400)]
    rows = [(i, " ".join(words), " ".join(e)) for i, e in enumerate(edited)]
    table = spark.createDataFrame(rows, "id int, a string, b string")
    found = table.select("id", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("l")).orderBy("id").collect()
    exact, close, partly, unlike = [r.l for r in found]
    assert exact == 1 and 0.9 < close < 1 and 0.6 < partly < close and unlike < partly


@pytest.mark.parametrize("radius, blocks, most_broadcast", [(0, 1, 1000), (3, 4, 1000), (3, 4, 10), (4, 6, 10)])
def test_search_finds_every_near_fingerprint_once(spark, monkeypatch, radius, blocks, most_broadcast):
    monkeypatch.setattr(simhash, "MOST_BROADCAST", most_broadcast)
    rng = random.Random(radius)
    stored = [rng.getrandbits(BITS) for _ in range(40)]
    for base in stored[:20]:  # copies with up to six bits changed
        stored += [base ^ sum(1 << b for b in rng.sample(range(BITS), rng.randint(0, 6))) for _ in range(6)]
    asked = stored[::5] + stored[:1] + [rng.getrandbits(BITS)]
    schema = "fingerprint struct<high: long, low: long>"
    queries = spark.createDataFrame([(as_row(f),) for f in asked] + [(None,)], schema)
    table = spark.createDataFrame([(as_row(f),) for f in stored] + [(None,)], schema)
    pairs = near_fingerprints(queries, table, radius, blocks).collect()
    got = sorted((tuple(p.fingerprint), tuple(p.near), p.distance) for p in pairs)
    want = {(as_row(a), as_row(b), (a ^ b).bit_count()) for a in asked for b in stored if (a ^ b).bit_count() <= radius}
    assert got == sorted(want)
    assert near_fingerprints(queries, table.limit(0), radius, blocks).count() == 0


def test_more_blocks_than_the_radius():
    assert len(block_masks(3, 6)) == 20
    with pytest.raises(ValueError):
        block_masks(4, 4)

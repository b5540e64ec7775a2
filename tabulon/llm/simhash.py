"""SimHash fingerprints of texts, and all fingerprints near a given one.

Every word of a text votes on 128 bits: for a bit that its hash has set, and
against one that it hasn't, with a weight that grows with the logarithm of its
count.  The fingerprint has the bits that win.  Texts that share most of their
words differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.recent import Recent
from tabulon.operators.joins import broadcast_if_small

BITS = 128
#: Words whose votes are added up at a time.
CHUNK = 1 << 14
#: Most rows of queries, one for each table, that go to every task.  Beyond that,
#: so many tasks share the stored rows of one block value.
MOST_BROADCAST = 500_000
SALTS = 8


def word_hash(word: str) -> bytes:
    return hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=BITS // 8).digest()


_hashes = Recent(word_hash)


def fingerprint_of(text: str | None) -> bytes:
    """The fingerprint of one text.  Case and the order of words don't count;
    without words it is all zeros."""
    counts = Counter((text or "").lower().split())
    words, votes = list(counts), np.zeros(BITS)
    for start in range(0, len(words), CHUNK):
        some = words[start : start + CHUNK]
        hashes = np.frombuffer(b"".join(map(_hashes.__getitem__, some)), np.uint8).reshape(len(some), -1)
        weights = np.fromiter((counts[w].bit_length() for w in some), np.float32, len(some))
        # Small whole numbers, so the sums are exact in any order.
        votes += 2 * (weights @ np.unpackbits(hashes, axis=1).astype(np.float32)) - weights.sum()
    return np.packbits(votes > 0).tobytes()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as struct<high: long, low: long>.

    Null counts as an empty text.  Equal texts have equal fingerprints.
    """

    @F.pandas_udf("high long, low long")
    def fingerprints(texts: pd.Series) -> pd.DataFrame:
        halves = np.frombuffer(b"".join(map(fingerprint_of, texts)), ">i8").reshape(-1, 2)
        return pd.DataFrame(halves.astype(np.int64), columns=["high", "low"])

    return fingerprints(text)


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[half]), 16, "0") for half in ("high", "low")]))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits that two fingerprints have in common, from 0 to 1."""
    return 1 - distance(a, b) / BITS


def block_masks(radius: int, blocks: int) -> list[tuple[int, int]]:
    """Per table the bits that must agree, as two signed 64-bit halves.

    Fingerprints that differ in at most ``radius`` bits differ in at most as many
    of the ``blocks``, so they agree in all bits of at least one choice of the
    ``blocks - radius`` others.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than the radius, and at most one for each bit")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in kept)
        halves = ((mask >> 64) & (2**64 - 1), mask & (2**64 - 1))
        masks.append(tuple(half - 2**64 if half >> 63 else half for half in halves))
    return masks


def near_fingerprints(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of a query's and a stored fingerprint that differ in at most ``radius`` bits.

    Both frames have a column ``fingerprint``; equal ones count once, null ones
    not at all.  Returns ``fingerprint``, ``near`` and ``distance``.  More blocks
    give more tables with longer keys, so fewer pairs are compared in vain.
    """
    masks = block_masks(radius, blocks)

    def tables(name: str) -> Column:
        halves = [(F.col(name)["high"].bitwiseAND(high), F.col(name)["low"].bitwiseAND(low)) for high, low in masks]
        return F.array(*[F.struct(F.lit(i).alias("table"), h.alias("high"), l.alias("low")) for i, (h, l) in enumerate(halves)])

    asked = queries.select("fingerprint").filter("fingerprint IS NOT NULL").distinct()
    near = stored.select(F.col("fingerprint").alias("near")).filter("near IS NOT NULL").distinct()
    asked = asked.select("fingerprint", F.explode(tables("fingerprint")).alias("key"))
    near = near.select("near", F.explode(tables("near")).alias("key"))
    shared, on = broadcast_if_small(asked, MOST_BROADCAST), ["key"]
    if shared is asked:  # too many: deal the stored rows of each block value over several tasks, each with all its queries
        shared, on = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")), ["key", "salt"]
        near = near.select("*", F.pmod(F.xxhash64("near"), F.lit(SALTS)).cast("int").alias("salt"))
    high = F.col("fingerprint")["high"].bitwiseXOR(F.col("near")["high"])
    low = F.col("fingerprint")["low"].bitwiseXOR(F.col("near")["low"])
    agree = [(high.bitwiseAND(h) == 0) & (low.bitwiseAND(l) == 0) for h, l in masks]
    first = F.coalesce(*[F.when(same, F.lit(i)) for i, same in enumerate(agree)])
    pairs = near.join(shared, on)
    # A pair that agrees in several tables counts in the first.
    pairs = pairs.filter(F.col("key")["table"] == first)
    return pairs.select("fingerprint", "near", distance(F.col("fingerprint"), F.col("near")).alias("distance")).filter(
        F.col("distance") <= radius
    )

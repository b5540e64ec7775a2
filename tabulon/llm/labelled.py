"""What the text classifiers share: labelled training texts and hashed n-grams."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[str, int]]:
    """At most ``most`` labelled texts that aren't held out, chosen by a hash of
    their id, the same in every run.  Null labels don't count, and of repeated
    ids one row does."""
    usable = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        usable.groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(most)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
    )
    return [(row.text or "", int(row.label)) for row in sorted(rows.collect(), key=lambda row: row.doc_id)]


def ngram_buckets(word: str, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """Buckets of the word itself and of its character n-grams, its ends marked."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in range(shortest, longest + 1) for i in range(len(marked) - n + 1)]
    return np.array([zlib.crc32(gram.encode("utf-8", "replace")) % buckets for gram in [marked, *grams]], np.int64)


#: What a byte changes in a CRC-32 checksum.
_CRC = np.array([~zlib.crc32(bytes([byte]), 0xFFFFFFFF) & 0xFFFFFFFF for byte in range(256)], np.uint32)


def _utf8(chars: np.ndarray) -> list[np.ndarray]:
    """First, second, ... bytes of code points in UTF-8; -1 where a character has fewer."""
    if chars.max() < 128:
        return [chars]
    distinct, places = np.unique(chars, return_inverse=True)
    table = np.full((4, len(distinct)), -1)
    for i, char in enumerate(distinct):
        encoded = chr(char).encode("utf-8", "replace")
        table[: len(encoded), i] = list(encoded)
    return [row[places].reshape(chars.shape) for row in table if row.max() >= 0]


def ngram_buckets_of_all(
    words: Iterable[str], shortest: int, longest: int, buckets: int
) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of equal length and, in a row for each, their :func:`ngram_buckets`.

    The n-grams of many words are hashed at once, which takes a tenth of the time.
    """
    alike = defaultdict(list)
    for word in words:
        alike[len(word), word.isascii()].append(word)
    for some in alike.values():
        marked = [f"<{word}>" for word in some]
        chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(some), -1)
        encoded = _utf8(chars)
        whole = np.fromiter((zlib.crc32(word.encode("utf-8", "replace")) for word in marked), np.uint32)
        found, sums = [whole[:, None]], np.full(chars.shape, 0xFFFFFFFF, np.uint32)
        for n in range(1, min(longest, chars.shape[1]) + 1):
            sums = sums[:, : chars.shape[1] - n + 1]  # of the n - 1 characters from each one on
            for bytes_ in encoded:
                added = bytes_[:, n - 1 :]
                after = _CRC[(sums ^ added.astype(np.uint32)) & 255] ^ (sums >> 8)
                sums = np.where(added >= 0, after, sums)
            if n >= shortest:
                found.append(~sums)
        yield some, np.concatenate(found, axis=1) % buckets

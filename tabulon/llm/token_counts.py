"""Token counts of whole texts without tokenizing every word again.

A sentencepiece model of the BPE kind, whose pieces hold spaces only at their
start, cuts a text at every run of spaces, so the tokens of a text are those of
its space-separated parts.  Most parts are frequent ones.  Their lengths
are looked up in two tiers: a compact table that is broadcast once, made from a
sample of texts, and a cache in every Python worker for the rest.  Nothing is
shuffled, and all texts are read once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts that the broadcast table is made from, characters read of each, and parts in it.
SAMPLED_TEXTS = 5000
SAMPLED_CHARS = 4000
TABLE = 65_536
#: Parts longer than this many characters are tokenized each time.
LONGEST = 64
#: Entries of a worker's cache; a full cache starts again empty.
CACHE = 1_000_000

_PART = re.compile(r"(?:\A| )( *[^ ]*)")
_caches: dict[str, LengthCache] = {}


class LengthCache:
    """Token counts of text parts under one model, for one Python process."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        #: Some models join words over a space; their texts can't be cut.
        self.separable = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.lengths: dict[str, int] = {}

    def count(self, text: str, frequent: dict[str, int]) -> int:
        if not text:
            return 0
        if not self.separable or "▁" in text:  # that character stands for a space inside the model
            return len(self.model.encode(text))
        parts = text.split(" ")
        if "" in parts:  # runs of spaces belong to the part that follows them
            parts = _PART.findall(text)
        found = list(map(frequent.get, parts))
        if None in found:
            return self._with_misses(parts, found)
        return sum(found)

    def _with_misses(self, parts: list[str], found: list[int | None]) -> int:
        missed = [part for part, n in zip(parts, found) if n is None]
        known = list(map(self.lengths.get, missed))
        new = list({part for part, n in zip(missed, known) if n is None})
        if new:
            if len(self.lengths) > CACHE:
                self.lengths.clear()
            # A single space at the end of a text leaves an empty part and is one token.
            fresh = {p: len(ids) if p else 1 for p, ids in zip(new, self.model.encode(new, num_threads=1))}
            self.lengths.update((p, n) for p, n in fresh.items() if len(p) <= LONGEST)
            known = [fresh[p] if n is None else n for p, n in zip(missed, known)]
        return sum(n for n in found if n is not None) + sum(known)


def length_cache(name: str, model: bytes) -> LengthCache:
    """This process's cache for the model called ``name``."""
    if name not in _caches:
        _caches[name] = LengthCache(model)
    return _caches[name]


def frequent_parts(docs: DataFrame, text_col: str) -> list[str]:
    """The most frequent parts of a bounded sample of texts, without a shuffle.

    Only speed depends on them: parts that the sample misses are tokenized where
    they occur and then kept in the worker's cache.
    """
    start = F.substring(text_col, 1, SAMPLED_CHARS).alias("start")
    seen: Counter[str] = Counter()
    for row in docs.select(start).filter("start != ''").take(SAMPLED_TEXTS):
        seen.update(row.start.split(" ")[:-1])  # the last part may be cut
    return [part for part, _ in seen.most_common(TABLE) if 0 < len(part) <= LONGEST]


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    without begin or end tokens, and ``over_limit``.

    The counts are those of the model applied to the whole text, however long.
    Null and empty texts have none.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    cache = LengthCache(model)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model, {part: cache.count(part, {}) for part in frequent_parts(docs, text_col)} if cache.separable else {})
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent = shared.value
        cache = length_cache(model_file, model)
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array([cache.count(text or "", frequent) for text in texts.to_pylist()], pa.int64())
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, tokens, pc.greater(tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )

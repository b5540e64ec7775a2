"""Token ids of a collection as compressed shards, in document order.

Documents are range-partitioned by id.  Each task tokenizes its range and
writes shards of whole documents, coded by :mod:`tabulon.llm.rans`.  A shard is
one row of a Parquet table, so Spark commits the files, on any file system and
after lost executors too.
"""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm import rans
from tabulon.llm.recent import Recent
from tabulon.operators.joins import broadcast_if_small
from tabulon.session import arrow_rows

#: Ids in a shard, but for a single document that is longer.  A worker holds one shard at a time.
SHARD = 4 * rans.BLOCK
#: Words, and parts of words, whose ids a worker keeps per generation, some 140 MB in all.
WORDS, PARTS = 200_000, 300_000
#: Documents that a worker gets at a time.
BATCH = 500

SHARDS = (
    "shard long, doc_ids array<long>, sizes array<long>, n_tokens long, table binary, words binary, "
    "checkpoints array<struct<n: int, start: long, states: binary, crc32: long>>"
)
#: Texts on which splitting here must agree with the tokenizer.
PROBE = "It'S a1b22_C-d!? (x'LLy) DON't 'RE#$%&*+,./:;<=>@[]^`{|}~ 've'm'd ÉtÉ, Ñandú. Straße ½x²"
PROBES = [PROBE, f"{PROBE}\n\ne\u0301 {PROBE}"]
#: Words in which Unicode versions and case rules leave no doubt, and what else their lower case holds.
LATIN = regex.compile("[\x00-\u024f]*").fullmatch
LOWERED = "\u0307"
#: Signs that are a part of their own after letters.
SIGNS = frozenset(".,:;!?")
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, word by word, with bounded caches for one Python process.

    The tokenizer's pattern splits space-separated words in Latin letters into parts
    here; the tokenizer itself encodes all others.  Where it doesn't treat such words
    apart, or a text holds one of its special strings, whole texts are encoded.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        steps = (json.loads(definition)["pre_tokenizer"] or {}).get("pretokenizers", [])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and "Regex" in s["pattern"]]
        self.words = None
        if len(patterns) == 1 and not self.tokenizer.post_processor:
            self.model, self.split = self.tokenizer.model, regex.compile(patterns[0]).findall
            self.mapped = {ord(c): model_input(self.tokenizer, c) for c in [*map(chr, range(0x250)), LOWERED]}
            self.parts, self.words = Recent(self._part, PARTS), Recent(self._word, WORDS)
            if any(self.encode(probe) != self._whole(probe) for probe in PROBES):
                self.words = None

    def _whole(self, text: str) -> bytes:
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        mapped = part if part.isascii() and part.isalpha() else part.translate(self.mapped)
        return as_bytes([t.id for t in self.model.tokenize(mapped)])

    def _word(self, word: str) -> bytes:
        if not word.isascii() and not LATIN(word):
            return self._whole(word)
        word = word.lower()
        # Most words are letters, with a sign after them or not; the pattern is slow to find that out.
        if word.isalpha():
            return self.parts[word]
        if word[-1:] in SIGNS and word[:-1].isalpha():
            return self.parts[word[:-1]] + self.parts[word[-1]]
        return b"".join(map(self.parts.__getitem__, self.split(word)))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.words is None or any(s in text for s in self.special):
            return self._whole(text)
        if LATIN(text):  # fewer different words
            text = text.lower()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


def model_input(tokenizer: tokenizers.Tokenizer, character: str) -> str:
    """``character`` as the tokenizer's model gets it."""
    return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(character))


def word_encoder(name: str, definition: str) -> WordEncoder:
    """This process's encoder for the tokenizer called ``name``."""
    if name not in _encoders:
        _encoders[name] = WordEncoder(definition)
    return _encoders[name]


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of all documents in ascending id order, null ids first.

    ``end_id`` closes every document, so null and empty texts have that one id.
    Rows with the same id all stay, next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, shared.value)
        end = as_bytes([end_id])
        first = TaskContext.get().partitionId() << 32
        doc_ids, coded, size, made = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            sizes = [len(c) // 4 for c in coded]
            ids = np.frombuffer(b"".join(coded), "<u4")
            coded.clear()
            row = {"shard": first + made, "doc_ids": doc_ids, "sizes": sizes, "n_tokens": len(ids)} | rans.encode(ids)
            return pa.RecordBatch.from_pylist([row], schema=ARROW_SHARDS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                coded.append(encoder.encode(text.as_py() or "") + end)
                size += len(coded[-1]) // 4
                if size >= SHARD:
                    yield shard()
                    doc_ids, size, made = [], 0, made + 1
        if doc_ids:
            yield shard()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # The length splits the rows of a repeated id over several tasks.
    order = ["doc_id", F.octet_length("text"), F.xxhash64("text")]
    with arrow_rows(docs.sparkSession, BATCH):
        rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, SHARDS).write.parquet(path)


ARROW_SHARDS = pa.schema(
    [
        ("shard", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        ("table", pa.binary()),
        ("words", pa.binary()),
        (
            "checkpoints",
            pa.list_(
                pa.struct([("n", pa.int32()), ("start", pa.int64()), ("states", pa.binary()), ("crc32", pa.int64())])
            ),
        ),
    ]
)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the shards of ``path``: ``doc_id``, ``start``
    (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit
    integers, the end id included)."""
    return _read(spark, path, "ids binary", pa.binary(), lambda ids: ids.astype("<u4", copy=False).tobytes())


def checked_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_token_shards`, with ``n_tokens`` and ``ids_crc32``, the
    CRC-32 of the ids read back, in place of ``ids``."""
    return _read(spark, path, "ids_crc32 long", pa.int64(), rans.checksum)


def _read(spark: SparkSession, path: str, column: str, kind: pa.DataType, value) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                ids, ends = rans.decode(row), np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array(row["sizes"], pa.int64()),
                        pa.array([value(ids[a:b]) for a, b in zip(starts, ends)], kind),
                    ],
                    names=["shard", "doc_id", "inner", "n_tokens", column.split()[0]],
                )

    shards = spark.read.schema(SHARDS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per shard, that is per few million ids.
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    rows = shards.mapInArrow(decode, f"shard long, doc_id long, inner long, n_tokens long, {column}")
    return rows.join(broadcast_if_small(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("inner")).alias("start"), "n_tokens", column.split()[0]
    )

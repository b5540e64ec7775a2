import os

import pytest
import sentencepiece

from tabulon.llm import queries
from tabulon.llm.token_counts import LengthCache, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    "",
    " ",
    "   ",
    " a",
    "a ",
    "a  ",
    "a  b   c",
    "\n\n  x\t y \r\n",
    "<s> x </s> <unk>",
    "x▁ y ▁▁ z",
    "İstanbul ﬁ ① é é 漢字 🙂🙂",
    "a" * 20_000,
    "ab " * 20_000,
    "\x00   　 .",
]


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_parts_add_up_to_the_whole_text(model):
    with open(MODEL, "rb") as f:
        cache = LengthCache(f.read())
    for _ in range(2):  # the second time from the cache
        for text in ODD:
            assert cache.count(text, {"a": 1, "": 1}) == len(model.encode(text)), text[:40]


def test_counts_equal_the_library(spark, odd, model):
    texts = {}
    for row in queries.documents(spark, odd).collect():
        texts.setdefault(row.doc_id, set()).add(len(model.encode(row.text or "")))
    counted = queries.token_counts(spark, odd).collect()
    assert all(row.n_tokens in texts[row.doc_id] for row in counted)
    assert all(row.over_limit == (row.n_tokens > 4096) for row in counted)


def test_odd_rows(spark, model):
    rows = [(i, text, 0) for i, text in enumerate(ODD)] + [(None, None, 0), (1, " ", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(docs, MODEL).collect())
    want = [(i is None, i or 0, len((t or "").encode()), len(model.encode(t or ""))) for i, t, _ in rows]
    assert got == sorted(want)
    assert count_tokens(docs.limit(0), MODEL).count() == 0

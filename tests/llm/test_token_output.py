import os
import zlib

import numpy as np
import pytest
import tokenizers

from tabulon.llm import queries, rans
from tabulon.llm.token_output import WordEncoder, checked_token_shards, read_token_shards, write_token_shards

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "  ", "x_Y-1a2'S''T'rex''llama !?\t.\x01", "It's  A\n\ntest, isn't it?", "a<|endoftext|> b", "İSTANBUL Σ é é ﬁ 漢字 1234 \x1c\x85x", "Ab" * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(FILE)


@pytest.mark.parametrize("n", [0, 1, rans.LANES - 1, rans.LANES, rans.LANES + 1, rans.BLOCK + 12_345])
def test_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_408).astype("<u4")
    shard = rans.encode(ids)
    assert np.array_equal(rans.decode(shard), ids)
    assert n < rans.BLOCK or len(shard["words"]) < 1.7 * n


def test_damaged_blocks_are_found():
    ids = np.arange(100_000, dtype="<u4") % 777
    shard = rans.encode(ids)
    shard["words"] = shard["words"][:8] + bytes(b ^ 1 for b in shard["words"][8:12]) + shard["words"][12:]
    with pytest.raises(ValueError):
        rans.decode(shard)


def test_words_add_up_to_the_whole_text(tokenizer):
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for _ in range(2):
        for text in ODD:
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text[:40]


def test_capitals_need_no_words_of_their_own(tokenizer):
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    before = encoder.words.made
    encoder.encode("Zebrafish zebrafish ZEBRAFISH")
    assert encoder.words.made == before + 1
    latin = "İstanbul. ÉTÉ, ñandú; Straße!\tA.\x85b \x1c? don'T. x1. ª² . Ǆ: it's"
    ids = np.frombuffer(encoder.encode(latin), "<u4").tolist()
    assert ids == tokenizer.encode(latin, add_special_tokens=False).ids


def test_written_ids_equal_the_library(spark, sf001, odd, tokenizer):
    for tables in (sf001, odd):
        docs = queries.documents(spark, tables).collect()
        rows = sorted(queries.token_shards(spark, tables).collect(), key=lambda r: r.start)
        order = [r.doc_id for r in rows]
        assert order == sorted((d.doc_id for d in docs), key=lambda i: (i is not None, i or 0))
        at = 0
        for row in rows:
            assert row.start == at
            at += row.n_tokens
        want = []
        for d in docs:
            ids = np.array(tokenizer.encode(d.text or "", add_special_tokens=False).ids + [1], "<u4")
            want.append((d.doc_id or -1, len(ids), zlib.crc32(ids.tobytes())))
        assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in rows) == sorted(want)


def test_odd_rows(spark, tokenizer, out_dir):
    rows = [(7, text, 0) for text in ODD] + [(None, None, 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    write_token_shards(docs, f"{out_dir}/a", FILE, end_id=1)
    got = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in read_token_shards(spark, f"{out_dir}/a").collect())
    assert got == sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t, _ in rows)
    write_token_shards(docs.limit(0), f"{out_dir}/b", FILE, end_id=1)
    assert checked_token_shards(spark, f"{out_dir}/b").count() == 0

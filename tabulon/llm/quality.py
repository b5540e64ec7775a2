"""Quality of texts: supervised subword embeddings.

Every word has the average of the learned vectors of its hashed character
n-grams and of itself, and every pair of neighbouring words has a hashed vector.
A text is the average of these, and a softmax layer gives its class.  Vectors
and layer are trained together by stochastic gradient descent in numpy.  What a
word or pair adds to the result is one number, worked out for many words at once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.labelled import ngram_buckets_of_all, training_texts

#: Labelled texts that the model learns from, hash buckets of words and their
#: character n-grams, further ones of word pairs, and length of the vectors.
TRAINING_TEXTS = 5000
BUCKETS = 1 << 17
PAIRS = 1 << 17
SIZE = 12
SHORTEST, LONGEST = 2, 4
EPOCHS, RATE = 6, 0.5
#: Characters of texts whose words are scored together, some 30 MB of words.
PORTION = 3_000_000


def word_buckets(words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    return ngram_buckets_of_all(words, SHORTEST, LONGEST, BUCKETS)


def word_code(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace"))


def pair_buckets(codes: np.ndarray) -> np.ndarray:
    """Buckets of the pairs of neighbours in a row of word codes.  Order matters, and
    words that repeat the one before them share a bucket, whichever word it is."""
    return BUCKETS + (np.diff(codes.astype(np.int64)) & (PAIRS - 1))


def _features(text: str, known: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their weights in its average."""
    words = text.split()
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    pairs = pair_buckets(np.fromiter(map(word_code, words), np.uint32)).astype(np.int32)
    ids, shares = [pairs], [np.ones(len(pairs))]
    for word, n in Counter(words).items():
        ids.append(known[word])
        shares.append(np.full(len(known[word]), n / len(known[word])))
    ids, places = np.unique(np.concatenate(ids), return_inverse=True)
    return ids, (np.bincount(places, np.concatenate(shares)) / (len(words) + len(pairs))).astype(np.float32)


def train(texts: list[tuple[str, int]]) -> tuple[np.ndarray, float]:
    """Per bucket what it adds to the log odds of class 1, and the bias."""
    labels = np.array([label for _, label in texts])
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS + PAIRS, np.float32), 0.0
    distinct = {word for text, _ in texts for word in text.split()}
    known = {word: row for words, rows in word_buckets(distinct) for word, row in zip(words, rows.astype(np.int32))}
    features = [_features(text, known) for text, _ in texts]
    del distinct, known
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS + PAIRS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, 2), np.float32), np.log(np.bincount(labels, minlength=2) / len(labels))
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            ids, shares = features[i]
            rate = RATE * (1 - done / steps)
            done += 1
            text = shares @ vectors[ids]
            logits = text @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            change = layer @ error
            layer -= rate * np.outer(text, error)
            bias -= rate * 0.1 * error
            # A bucket has a small share of a text, so its vector moves by the share of its own size.
            vectors[ids] -= rate * np.outer(shares / max(np.sqrt((shares**2).sum()), 1e-6), change)
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def word_gains(words: set[str], gains: np.ndarray) -> dict[str, int]:
    """Per word its code and what it adds, as one number to be looked up at once."""
    known: dict[str, int] = {}
    for some, buckets in word_buckets(words):
        codes = np.fromiter(map(word_code, some), np.uint64) << np.uint64(32)
        known.update(zip(some, (codes | gains[buckets].mean(axis=1, dtype=np.float32).view(np.uint32)).tolist()))
    return known


def quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Callable[[Column], Column]:
    """Learn from ``labels`` (``doc_id``, ``quality``) and return the score of a
    text column: 0 to 1, higher where quality 1 is likelier.

    At most ``most`` labelled texts are learnt from, none of them held out (see
    :func:`~tabulon.llm.labelled.held_out`).  Null and empty texts get the score
    of a text without any known word.
    """
    gains, bias = train(training_texts(docs, labels, "quality", most))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        gains, margins, texts = shared.value, [], texts.fillna("")
        for _, portion in texts.groupby(texts.str.len().cumsum() // PORTION):
            rows = [text.split() for text in portion]
            of = word_gains(set().union(*rows), gains).__getitem__
            for words in rows:
                found = np.fromiter(map(of, words), np.uint64)
                pairs = pair_buckets(found >> np.uint64(32))
                total = found.astype(np.uint32).view(np.float32).sum(dtype=float) + gains[pairs].sum(dtype=float)
                margins.append(bias + total / max(len(found) + len(pairs), 1))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return score

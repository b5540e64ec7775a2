"""Toxicity of texts: a linear classifier on character n-grams.

Each n-gram counts as much as naive Bayes says that it tells the classes apart:
its value is the log of the ratio of its smoothed frequencies in toxic and other
texts.  Logistic regression then weighs these values.  A text's score adds up
over its distinct words, so words are scored once per Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.labelled import ngram_buckets, training_texts
from tabulon.llm.recent import worker_cache

#: Labelled texts that the model learns from, and hash buckets of n-grams.
TRAINING_TEXTS = 8000
BUCKETS = 1 << 18
SHORTEST, LONGEST = 3, 5
#: Log ratio from which an n-gram counts.
TELLING = 1.0
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.05, 1e-4

_WORD = re.compile(r"[^\W_]+")


def distinct_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def word_buckets(word: str) -> np.ndarray:
    return ngram_buckets(word, SHORTEST, LONGEST, BUCKETS)


def train(texts: list[tuple[str, int]]) -> tuple[np.ndarray, float]:
    """Weight per bucket and bias; 0 without texts of both classes."""
    labels = np.array([label for _, label in texts], np.float32)
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS, np.float32), 0.0
    numbers: dict[str, int] = {}
    texts_words = [[numbers.setdefault(word, len(numbers)) for word in distinct_words(text)] for text, _ in texts]
    known = [word_buckets(word).astype(np.int32) for word in numbers]
    counts = np.ones((2, BUCKETS))
    for words, label in zip(texts_words, labels):
        if words:
            counts[int(label), np.unique(np.concatenate([known[word] for word in words]))] += 1
    toxic = labels.sum()
    ratio = np.log((counts[1] / (toxic + 2)) / (counts[0] / (len(labels) - toxic + 2))).astype(np.float32)
    ratio[np.abs(ratio) < TELLING] = 0  # else the many common n-grams drown the few that matter in long texts
    known = [buckets[ratio[buckets] != 0] for buckets in known]
    none = np.empty(0, np.int32)
    features = [np.concatenate([none, *(known[word] for word in words)]) for words in texts_words]

    weights, bias = np.zeros(BUCKETS, np.float32), float(np.log(toxic / (len(labels) - toxic)))
    squares, bias_squares = np.full(BUCKETS, 1e-6, np.float32), 1e-6
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        shuffled = order.permutation(len(features))
        for start in range(0, len(shuffled), BATCH):
            batch = shuffled[start : start + BATCH]
            sizes = [len(features[i]) for i in batch]
            ids, rows = np.concatenate([features[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            margin = np.bincount(rows, weights[ids] * ratio[ids], len(batch)) + bias
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]
            slope = np.bincount(ids, error[rows], BUCKETS) * ratio / len(batch) + DECAY * weights
            squares += slope**2  # AdaGrad: rare n-grams keep a high rate
            weights -= RATE * slope / np.sqrt(squares)
            bias_squares += error.mean() ** 2
            bias -= RATE * error.mean() / np.sqrt(bias_squares)
    return (weights * ratio).astype(np.float32), float(bias)


def toxicity_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Callable[[Column], Column]:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and return the score of a
    text column: 0 to 1, higher where a text is likelier toxic.

    At most ``most`` labelled texts are learnt from, none of them held out (see
    :func:`~tabulon.llm.labelled.held_out`).  Null and empty texts get the score
    of a text without any known word.
    """
    weights, bias = train(training_texts(docs, labels, "toxic", most))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    version = f"{hash(weights.tobytes())}"

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights = shared.value
        of = worker_cache("toxicity", version, lambda word: float(weights[word_buckets(word)].sum())).__getitem__
        margins = np.array([bias + sum(map(of, distinct_words(text or ""))) for text in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return score

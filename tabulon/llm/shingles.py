"""Word n-grams of texts as 64-bit hashes, computed with numpy for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; a longer text is hashed alone.
CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``data``; a word ends at ASCII
    white space and where a text does (``breaks``)."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[breaks[breaks < len(data)]] = True
    starts = np.flatnonzero(~space & before)
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    after[breaks[breaks > 0] - 1] = True
    ends = np.flatnonzero(~space & after) + 1
    # A polynomial over all bytes; a word's share, moved back to power 0, is its hash.
    powers = np.full(len(data) + 1, _BASE)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower + np.uint64(1)) * np.multiply.accumulate(powers)[:-1], out=sums[1:])
    powers[1:] = _INVERSE
    return mix((sums[ends] - sums[starts]) * np.multiply.accumulate(powers)[starts]), starts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct n-grams of ``width`` words as sorted hashes.

    A-Z count as lower case.  A text of fewer words is one n-gram; one without
    words, or null, has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        breaks = offsets[first : last + 1] - offsets[first]
        hashes, starts = _word_hashes(data[offsets[first] : offsets[last]], breaks)
        grams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for k in range(width):
            grams = grams * _STEP + hashes[k : k + len(grams)]
        grams = mix(grams)
        bounds = np.searchsorted(starts, breaks)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    short = short * _STEP + hashes[k : k + 1]
                yield mix(short)
            else:
                yield np.empty(0, np.uint64)
        first = last

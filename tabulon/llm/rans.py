"""A static range asymmetric numeral system (rANS) coder for token ids.

One table of frequencies serves all blocks of a stream.  A block deals its
symbols out to lanes, whose states advance together as numpy vectors.  Every
block has a checkpoint: where its words start, the state of every lane and a
checksum of its symbols, so blocks decode independently, in any order.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Frequencies add up to 2**PRECISION; states stay between 2**31 and 2**63.
PRECISION = 18
LANES = 4096
BLOCK = 1 << 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Frequencies of the ids from 0 up, at least 1 for each that occurs."""
    counts = np.bincount(ids).astype(np.int64)
    present = counts > 0
    total, spare = int(counts.sum()), (1 << PRECISION) - int(present.sum())
    if spare < 0:
        raise ValueError(f"more than {1 << PRECISION} different ids")
    table = np.where(present, 1 + counts * spare // max(total, 1), 0)
    if total:
        table[counts.argmax()] += (1 << PRECISION) - table.sum()
    return table.astype(np.uint64)


def encode_block(ids: np.ndarray, table: np.ndarray) -> tuple[bytes, bytes]:
    """The words and the lane states that :func:`decode_block` starts from."""
    starts = np.cumsum(table) - table
    state = np.full(LANES, _LOW, np.uint64)
    words = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        step = ids[at : at + LANES]
        f, x = table[step], state[: len(step)]
        full = x >= f << np.uint64(63 - PRECISION)
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        q = x // f
        state[: len(step)] = (q << np.uint64(PRECISION)) + (x - q * f) + starts[step]
    return b"".join(w.tobytes() for w in reversed(words)), state.astype("<u8").tobytes()


def decode_block(n: int, words: bytes, states: bytes, table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block.  ``symbols``: see :func:`symbols_by_slot`."""
    starts = np.cumsum(table) - table
    stream, state = np.frombuffer(words, "<u4").astype(np.uint64), np.frombuffer(states, "<u8").astype(np.uint64)
    out, read = np.empty(n, symbols.dtype), 0
    for at in range(0, n, LANES):
        x = state[: min(LANES, n - at)]
        slot = x & np.uint64((1 << PRECISION) - 1)
        step = symbols[slot]
        out[at : at + len(x)] = step
        x = table[step] * (x >> np.uint64(PRECISION)) + slot - starts[step]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | stream[read : read + len(empty)]
        read += len(empty)
        state[: len(x)] = x
    return out


def symbols_by_slot(table: np.ndarray) -> np.ndarray:
    """The id that owns each of the 2**PRECISION slots."""
    return np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))


def encode(ids: np.ndarray) -> dict:
    """``ids`` as a shard: the packed ``table``, the ``words`` of all blocks
    and a checkpoint for each."""
    table = frequencies(ids)
    words, checkpoints, at = [], [], 0
    for start in range(0, len(ids), BLOCK):
        block = ids[start : start + BLOCK]
        coded, states = encode_block(block, table)
        checkpoints.append({"n": len(block), "start": at, "states": states, "crc32": checksum(block)})
        words.append(coded)
        at += len(coded)
    return {
        "table": zlib.compress(table.astype("<u4").tobytes()),
        "words": b"".join(words),
        "checkpoints": checkpoints,
    }


def decode(shard: dict) -> np.ndarray:
    """The ids of a shard from :func:`encode`; damage is an error."""
    table = np.frombuffer(zlib.decompress(shard["table"]), "<u4").astype(np.uint64)
    symbols, blocks = symbols_by_slot(table), []
    ends = [c["start"] for c in shard["checkpoints"][1:]] + [len(shard["words"])]
    for c, end in zip(shard["checkpoints"], ends):
        block = decode_block(c["n"], shard["words"][c["start"] : end], c["states"], table, symbols)
        if checksum(block) != c["crc32"]:
            raise ValueError("checksum of a block of token ids does not match")
        blocks.append(block)
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint32)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())

"""Word and word-window hashes of texts, and a fixed-size filter of repeated hashes.

Words are runs of bytes other than space and ``\\x09-\\x0D``.  Hashes are 64-bit
and the same on every machine, so any task can recompute them instead of
having them shipped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26  # 2**26 bits: 8 MB on every executor, whatever the corpus size
_BASE = 0x9E3779B97F4A7C15
_IS_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def text_key(text_col: str) -> Column:
    """A hash of a text column that, with the id, tells rows apart; null counts as empty."""
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_PLACE_CODES = mix(np.arange(1001, 1065, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = 1 << int(n).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def _word_edges(codes: np.ndarray) -> np.ndarray:
    """Start and end of every word, by turns."""
    return np.flatnonzero(np.diff(np.concatenate(([True], _IS_GAP[codes], [True]))))


def word_starts(data: bytes) -> np.ndarray:
    """Byte offset of each word of ``data``."""
    return _word_edges(np.frombuffer(data, np.uint8))[0::2]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``data`` start and end."""
    edges = _word_edges(np.frombuffer(data, np.uint8))
    return edges[0::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of UTF-8 ``data``, in order."""
    codes = np.frombuffer(data, np.uint8)
    edges = _word_edges(codes)
    starts, ends = edges[0::2], edges[1::2]
    up, down = _powers_to(len(codes) + 1)
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes] * up[:-1], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for place in range(size):
        total += words[place:place + n] * _PLACE_CODES[place]
    return mix(total)


def repeated_filter(rows: DataFrame, hash_col: str, owner_col: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit table marking every hash that occurs with two different owners.

    A hash marked by chance only costs later work; a repeated hash is never
    missed.  The table has a fixed size, so it may be broadcast.  When a corpus
    is so large that most bits are set, later steps look at all rows: they stay
    right and their cost stays linear.
    """
    repeated = (rows.groupBy(F.col(hash_col).alias("hash"))
                .agg(F.min(owner_col).alias("low"), F.max(owner_col).alias("high"))
                .where("low < high"))
    return hash_filter(repeated, "hash", bits)


def hash_filter(rows: DataFrame, hash_col: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit table marking every hash of a column; a fixed size, so it may be broadcast."""
    slot = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))
    words = (rows.select(F.col(hash_col).alias("hash"))
             .groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits"))
             .toArrow())
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` the bit table marks."""
    slot = hashes & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

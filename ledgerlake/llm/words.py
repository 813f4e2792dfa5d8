"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A text is its UTF-8 bytes. A word is a maximal run of bytes outside
``[\\x20\\x09-\\x0D]``; ASCII capitals count as small letters. Arrow text columns
are worked through in blocks of a few megabytes, so that memory stays bounded
whatever the batch holds.

Hashes are polynomials modulo 2**64 over random byte values, taken from prefix
sums: the hash of any span costs two look-ups and a product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_random = np.random.default_rng(20240229)
_BASE = int(_random.integers(1 << 62, 1 << 63)) * 2 + 1
#: A random value for each byte, the same one for a capital and its small letter.
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
EXACT_BYTE_VALUES = BYTE_VALUES.copy()
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_STEP_VALUES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    return _powers(1 << max(16, (n - 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray, values: np.ndarray = EXACT_BYTE_VALUES) -> np.ndarray:
    """``span_hashes`` works on these: ``len(data) + 1`` prefix sums."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end)."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


class Block:
    """Bytes of consecutive texts. ``first`` is the row of the first one in its batch."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column, in blocks of about ``limit`` bytes; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, values = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + limit, "right")) - 1)
        yield Block(a, values[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
        a = b


class Words:
    """Words of a block: start and end byte, hash, and ``bounds``: each text's first word, and the end.

    ``kept`` can mark the bytes that belong to words, where other rules than the usual hold.
    """

    def __init__(self, block: Block, kept: np.ndarray | None = None):
        data, offsets = block.data, block.offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~SPACE[data] if kept is None else kept
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        first[cuts] = inside[1:-1][cuts]
        last[cuts - 1] = inside[1:-1][cuts - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.hash = span_hashes(prefix_hashes(data, BYTE_VALUES), self.start, self.end) if len(data) else np.zeros(0, np.uint64)
        self.bounds = np.searchsorted(self.start, offsets)


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive items (across texts too; callers cut those)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out += hashes[k : len(hashes) - n + 1 + k] * _STEP_VALUES[k]
    return mix(out)


def shingle_sets(block: Block, n: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``n``-word shingle hashes; fewer words make one shingle, none an empty set."""
    words = Words(block)
    runs = sequence_hashes(words.hash, n)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= n:
            runs_here = np.sort(runs[a : b - n + 1])
            yield runs_here[np.r_[True, runs_here[1:] != runs_here[:-1]]]
        else:
            yield sequence_hashes(words.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64)

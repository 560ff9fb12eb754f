"""Words of whole texts as numpy arrays, for Arrow-batched operators.

A word is a run of bytes outside the six ASCII white-space characters. All
hashes depend on content alone, so equal words get equal hashes in every task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20250901).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words of a block of texts: row `i` has words `first[i]` to `first[i + 1]`."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _give_back_memory() -> None:
    """Return freed memory to the system, since Spark keeps Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    # Only the GNU library has this call; others return memory by themselves.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a block's texts hold about `most_bytes` (one row at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
    _give_back_memory()


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Locate the words of each text; a null text has none."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    _, index, content = column.buffers()
    offsets = np.frombuffer(index, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = ~WHITE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) & ~edge[1:] if len(data) else inside
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _span_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial sum of each span, the same wherever the span stands."""
    room = 1 << max(10, int(len(values)).bit_length())
    up, down = _powers(base, room), _powers(pow(base, -1, 2**64), room)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[end] - total[start]) * down[start]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    sums = _span_sums(_BYTE_CODES[words.data], words.start, words.end, _BYTE_BASE)
    return mixed(sums + (words.end - words.start).astype(np.uint64))


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of consecutive words `start` to `end`."""
    return mixed(_span_sums(hashes, start, end, _WORD_BASE) + (end - start).astype(np.uint64))


def windows(first: np.ndarray, size: int) -> np.ndarray:
    """First words of all windows of `size` words that lie within one row."""
    n = np.diff(first)
    counts = np.maximum(n - size + 1, 0)
    at = np.repeat(first[:-1], counts)
    return at + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)


def row_sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of `flags` between consecutive edges."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[edges[1:]] - total[edges[:-1]]

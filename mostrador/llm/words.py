"""Words of whole text columns as 64-bit hashes, computed with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  All texts of an Arrow batch are hashed at
once: every byte gets a random 64-bit weight times a power of an odd base,
so a running sum gives the hash of any byte range.
"""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
SEGMENT_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def worker_cache() -> dict:
    """Objects that live as long as the Python worker process."""
    holder = sys.modules.setdefault("mostrador_worker_cache", types.ModuleType("mostrador_worker_cache"))
    return holder.__dict__.setdefault("entries", {})


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_weights(fold_case: bool) -> np.ndarray:
    weights = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        weights[65:91] = weights[97:123]
    return weights


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    cache = worker_cache()
    if "powers" not in cache or len(cache["powers"][0]) < n:
        size = max(n, SEGMENT_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        cache["powers"] = tuple(tables)
    return cache["powers"]


@dataclass
class Words:
    """Words of a batch of texts: ``first[d]:first[d + 1]`` are those of text
    ``d``; ``starts`` and ``ends`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's offset; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def release_memory() -> None:
    """Give freed memory back to the system.  Workers outlive their tasks, and
    the C library would hold on to what large arrays took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text at most;
    frees unused memory at its end."""
    ends = text_bytes(batch.column(column))[1][1:]
    at = 0
    while at < batch.num_rows:
        low = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, low + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop
    release_memory()


def find_words(column: pa.Array, fold_case: bool = True, kinds: np.ndarray | None = None) -> Words:
    """Words of each text.  ``fold_case`` reads A-Z as a-z.  ``kinds`` may map
    each byte to a class (0: space); a word then also ends where it changes."""
    data, offsets = text_bytes(column)
    if kinds is None:
        kinds = np.ones(256, np.uint8)
        kinds[list(SPACES)] = 0
    kind = kinds[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    inside = kind != 0
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    weights, hashes = _byte_weights(fold_case), np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT_BYTES, "right")))
        low, high = starts[at], ends[stop - 1]
        power, inverse = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(weights[data[low:high]] * power[: high - low], out=sums[1:])
        a, b = starts[at:stop] - low, ends[at:stop] - low
        hashes[at:stop] = mix((sums[b] - sums[a]) * inverse[a])
        at = stop
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size``-word shingles of one text, in text order; a
    shorter text is one shingle of all its words, an empty one has none."""
    n = min(size, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i : len(words) - n + 1 + i]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]

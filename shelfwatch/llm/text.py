"""Words of many texts at once, as numpy arrays over one byte buffer.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return). Nothing here makes a Python object per word, so a task handles millions of
words a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A random odd multiplier and a random value for each byte (or word) make polynomial hashes whose
# 64 bits collide as rarely as random numbers do.
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, size=256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size + 1, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return of(_BASE), of(pow(_BASE, -1, 2**64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers and inverse powers modulo 2^64, at least ``size + 1`` of each."""
    return _powers(1 << max(21, int(size).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`spans` takes the Rabin-Karp hash of any stretch of ``values``."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values))[0][: len(values)], out=out[1:])
    return out


def spans(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[start, end)`` of the sequence behind ``prefix``."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def byte_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[start, end)`` of bytes."""
    return spans(rolling(_BYTE_VALUES[data]), start, end)


@dataclass
class Words:
    """``data``: all bytes; word w is ``data[start[w]:end[w]]``; text d has words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return spans(rolling(_BYTE_VALUES[self.data]), self.start, self.end)

    def byte_prefix(self) -> np.ndarray:
        return rolling(_BYTE_VALUES[self.data])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def raw(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    out = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, dtype=np.uint8)
    return out, at - at[0]


def words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split texts into words; ``lower`` lower-cases A-Z."""
    data, offsets = raw(texts)
    if lower:
        data = _LOWER[data]
    word = ~_IS_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = word
    after = np.zeros(len(data) + 1, dtype=bool)
    after[: len(data)] = word
    before[offsets] = after[offsets] = False
    start = np.flatnonzero(word & ~before[:-1])
    end = np.flatnonzero(word & ~after[1:]) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def slices(table: pa.Table | pa.RecordBatch, column: str, limit: int = BYTES_AT_ONCE) -> Iterator[pa.Table]:
    """Cut rows into runs whose texts have about ``limit`` bytes, so that arrays stay small.

    A single longer text is a run of its own; no text is cut.
    """
    if isinstance(table, pa.RecordBatch):
        table = pa.Table.from_batches([table])
    sizes = np.cumsum(pc.fill_null(pc.binary_length(table[column]), 0).to_numpy())
    at = 0
    while at < len(sizes):
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield table.slice(at, to - at)
        at = to

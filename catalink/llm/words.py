"""Whole-batch word splitting and hashing of UTF-8 text in numpy.

A word is a maximal run of bytes other than space and the control characters tab to
carriage return; A-Z count as a-z. Words are known by 64-bit hashes, so that a task
works on flat number arrays instead of on one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; keeps the work arrays of a task within a few megabytes.
BLOCK = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_CODES[65:91] = _CODES[97:123]
_UP = _powers(_BASE, BLOCK)
_INVERSE = pow(_BASE, -1, 1 << 64)
_DOWN = _powers(_INVERSE, BLOCK)


@dataclass
class Words:
    """Words of a run of documents: flat arrays, and where each document's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    stems: list[np.ndarray]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its document."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and the offsets of its rows in them (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, prefixes: tuple[int, ...] = (), ending: int = 0) -> Words:
    """Words of a text column; `stems` then holds hashes of so many first bytes of each word,
    for each of `prefixes`, and of its last bytes, if `ending` says how many."""
    raw, offsets = text_bytes(column)
    if not len(raw):
        none = np.zeros(0, np.int64)
        nothing = np.zeros(0, _U64)
        return Words(nothing, none, none, np.zeros(len(offsets), np.int64), [nothing] * (len(prefixes) + bool(ending)))
    solid = ~_SPACE[raw]
    before = np.empty_like(solid)
    before[0] = False
    before[1:] = solid[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    before[cuts] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.empty_like(solid)
    after[-1] = False
    after[:-1] = solid[1:]
    after[cuts[1:] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    parts = [(starts, np.minimum(ends, starts + n)) for n in prefixes]
    if ending:
        parts.append((np.maximum(starts, ends - ending), ends))
    hashes, *stems = hash_spans(raw, starts, ends, parts)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), stems)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: Sequence[tuple[np.ndarray, np.ndarray]] = ()) -> np.ndarray:
    """Polynomial hashes by differences of running sums, block by block: one row for the spans
    and one for each of `parts`, which give a part of every span by its start and end."""
    out = np.empty((1 + len(parts), len(starts)), dtype=_U64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        left = starts[i]
        size = int(ends[j - 1] - left)
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, dtype=_U64)
        np.cumsum(_CODES[raw[left : ends[j - 1]]] * up[:size], out=sums[1:])
        for row, (a, b) in zip(out, [(starts, ends), *parts]):
            first = a[i:j] - left
            row[i:j] = (sums[b[i:j] - left] - sums[first]) * down[first]
        i = j
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the index of the document of each.

    A document of fewer words has its whole sequence as its one shingle; without words, none.
    """
    n = len(words.hashes)
    if not n:
        return words.hashes, np.zeros(0, np.int64)
    factors = mix(np.arange(1, size + 1, dtype=_U64)) | _U64(1)
    padded = np.zeros(n + size - 1, dtype=_U64)
    padded[:n] = words.hashes
    owner = words.owners
    left = words.bounds[1:][owner] - np.arange(n)
    first = words.bounds[:-1][owner] == np.arange(n)
    total = padded[:n] * factors[0]
    for k in range(1, size):
        total += np.where(left > k, padded[k : k + n], _U64(0)) * factors[k]
    keep = (left >= size) | first
    return mix(total[keep]), owner[keep]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `limit` bytes of text; a longer text comes alone."""
    if not batch.num_rows:
        return
    offsets = text_bytes(batch.column(text))[1]
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j

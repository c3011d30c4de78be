"""Words, lines and hashes of whole Arrow batches of texts, without a loop per word.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. All functions work on the UTF-8 bytes of a batch at
once, so a task spends its time in numpy. Hashes have 64 bits and depend only
on the bytes hashed: every task and every run gives a word the same number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD = r"[^\x20\x09-\x0D]+"

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A") : ord("Z") + 1] += 32

_SPAN = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20120401).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: list[np.ndarray] = []


class Words(NamedTuple):
    """Where the words of a batch start and end, and how many each text has."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; NULL is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // most_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for first, last in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            yield batch.slice(first, last - first)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words; the end of a text ends its last word."""
    if not len(data):
        return Words(*(np.zeros(0, dtype=np.int64),) * 2, np.zeros(len(offsets) - 1, dtype=np.int64))
    inside = ~BLANK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.r_[False, inside[:-1]] & ~edge[:-1]
    after = np.r_[inside[1:], False] & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.diff(np.searchsorted(starts, offsets)))


def _powers() -> list[np.ndarray]:
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(_SPAN + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that sums and remainders of them look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = AS_IS) -> np.ndarray:
    """A 64-bit hash of each span of bytes, after replacing every byte b by ``letters[b]``.

    A span's hash is a polynomial in its bytes, taken from running sums over
    blocks of the data. Spans longer than a block are hashed one by one.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    up, down = _powers()
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + _SPAN, side="right"))
        if last <= first:
            out[first] = xxhash.xxh3_64_intdigest(letters[data[origin : ends[first]]].tobytes())
            first += 1
            continue
        block = _VALUES[letters[data[origin : ends[last - 1]]]] * up[: ends[last - 1] - origin]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block, out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = mixed((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        first = last
    return out


def chained(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` neighbouring hashes, in order; windows may span texts."""
    n = max(len(hashes) - width + 1, 0)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = mixed(out * np.uint64(_BASE) + hashes[k : k + n])
    return out


def as_signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as a Spark long."""
    return hashes.view(np.int64)

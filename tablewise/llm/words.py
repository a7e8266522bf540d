"""Words of whole Arrow text columns as numpy arrays: offsets, hashes and shingles.

A batch of texts is one byte buffer, so finding and hashing its words takes a few vector
operations and no loop over words. Words are runs of bytes other than space and the
characters 9 to 13, and `A-Z` hash like `a-z`. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text forms a block of its own.
BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C13
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_CASELESS_VALUES = _BYTE_VALUES.copy()
_CASELESS_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        bases = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        for values in bases:
            values[0] = 1
            np.multiply.accumulate(values, out=values)
        _powers, _inverse_powers = bases


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, caseless: bool = True) -> np.ndarray:
    """64-bit hashes of byte ranges. Equal texts hash alike; if caseless, A-Z are as a-z."""
    _grow_powers(len(data) + 1)
    values = _CASELESS_VALUES if caseless else _BYTE_VALUES
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers[: len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _inverse_powers[starts])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    begin = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - begin, lengths)


@dataclass
class TextBlock:
    """Some texts of a column. `data` holds their bytes and `offsets` where each starts."""

    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        inside = ~SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before, after = np.roll(inside, 1), np.roll(inside, -1)
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        #: words[i]:words[i + 1] are the words of text i.
        self.words = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def n_words(self) -> np.ndarray:
        return np.diff(self.words)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per byte over each text."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return np.diff(total[self.offsets])

    def word_hashes(self, caseless: bool = True) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, caseless)

    def shingles(self, k: int = SHINGLE_WORDS, caseless: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words, and where each text's begin (n + 1 offsets).

        A text of fewer words, but not none, has its whole word sequence as its only shingle.
        """
        words, counts = self.word_hashes(caseless), self.n_words()
        per_text = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
        offsets = np.concatenate(([0], np.cumsum(per_text)))
        first = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - self.words[:-1], per_text)
        left = np.repeat(self.words[1:], per_text) - first
        padded = np.concatenate((words, np.zeros(k, np.uint64)))
        out = np.zeros(len(first), np.uint64)
        for i in range(k):
            word = np.where(i < left, padded[first + i], np.uint64(0))
            out = mix(out * np.uint64(0x9FB21C651E98DF25) + word + np.uint64(i + 1))
        return out, offsets


def in_slices(batches: Iterable[pa.Array], rows: int = 1000) -> Iterator[pa.Array]:
    """The batches that Spark sends to a Python worker in smaller parts, which need less memory."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
        pa.default_memory_pool().release_unused()


def split_column(
    column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of blocks of about `size` bytes of a text column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, at, values = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, TextBlock]]:
    """The column's texts in blocks, each with its first row number."""
    for row, data, offsets in split_column(column):
        yield row, TextBlock(data, offsets)

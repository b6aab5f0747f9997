"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These are single bytes in UTF-8, so texts are split
on their bytes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which bounds the
#: memory of a task whatever the batch size; one longer text is a slice alone.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers (splitmix64)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashes as numbers above 0 and at most 1."""
    return ((mix(x, seed) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


class Texts(NamedTuple):
    """Texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def count(self, mask: np.ndarray) -> np.ndarray:
        """True bytes of ``mask`` (one flag per byte) in each text."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class Words(NamedTuple):
    """Words in text order: byte range, hash, and the text each belongs to.

    The words of text i are ``first[i]`` up to, not including, ``first[i + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which n words of one text begin, and a hash of each run."""
        size = len(self.hash)
        if size < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        code = np.zeros(size - n + 1, np.uint64)
        for k in range(n):
            code = code * _STEP + self.hash[k:size - n + 1 + k]
        at = np.flatnonzero(self.text[:size - n + 1] == self.text[n - 1:])
        return at, mix(code[at], n)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in order as parts of about ``size`` bytes, with each part's first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    row = 0
    while row < len(texts):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + size, "right")))
        yield row, texts.slice(row, stop - row)
        row = stop


def raw(texts: pa.Array) -> Texts:
    """The bytes of the texts as they are; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def plain(texts: pa.Array) -> Texts:
    """The texts in lower case, without ASCII punctuation and control characters."""
    found = raw(pc.utf8_lower(texts))
    keep = (LETTER | SPACE)[found.data]
    moved = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))
    return Texts(found.data[keep], moved[found.offsets])


def words(texts: Texts) -> Words:
    """All words of the texts."""
    data, offsets = texts
    size = len(data)
    inner = ~SPACE[data]
    cut = np.zeros(size + 1, bool)
    cut[offsets] = True
    before = np.ones(size, bool)
    before[1:] = ~inner[:-1]
    start = np.flatnonzero(inner & (before | cut[:-1]))
    after = np.ones(size, bool)
    after[:-1] = ~inner[1:]
    end = np.flatnonzero(inner & (after | cut[1:])) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, word_hashes(data, start, end), text, first)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    begins = np.concatenate(([0], np.cumsum(length)[:-1]))
    within = np.arange(int(length.sum())) - np.repeat(begins, length)
    powers = np.full(int(length.max()), _STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    codes = _BYTE_CODE[data[within + np.repeat(start, length)]] * powers[within]
    return mix(np.add.reduceat(codes, begins))


def over_slices(texts: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``work`` applied to each slice of ``texts``, its results joined in order."""
    done = [work(part) for _, part in slices(texts)]
    return pa.concat_arrays(done) if done else work(texts)

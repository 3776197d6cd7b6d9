"""Words, word hashes and word windows of whole Arrow text columns, as numpy arrays.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D). These bytes
never occur inside a multi-byte UTF-8 character, so columns are cut without decoding.
Texts are handled in slices of 256 KB; a longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_RANDOM = np.random.Generator(np.random.PCG64(20240301))
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RANDOM.integers(1 << 61, 1 << 62)) * 8 + 5
_WINDOW_BASE = int(_RANDOM.integers(1 << 61, 1 << 62)) * 8 + 5

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base % 2**64, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            both = []
            for base in (self.base, self.inverse):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                both.append(np.multiply.accumulate(steps))
            self.up, self.down = both
        return self.up[:n], self.down[:n]


_byte_powers, _window_powers = _Powers(_BASE), _Powers(_WINDOW_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sum(x: np.ndarray) -> np.ndarray:
    """Sums of all prefixes, the empty one first (wraps modulo 2**64)."""
    out = np.zeros(len(x) + 1, dtype=np.uint64)
    np.cumsum(x, out=out[1:])
    return out


@dataclass
class TextSlice:
    """Consecutive texts: ``data`` holds their bytes, text i spans
    ``data[offsets[i]:offsets[i + 1]]`` and is row ``first + i`` of its column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of at most ``most`` bytes (one text at least).
    NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield TextSlice(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def row_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The same slices as parts of the column. Yielding a result for each keeps a worker from
    holding those of a whole batch."""
    for part in text_slices(texts, most):
        yield texts[part.first:part.first + len(part.offsets) - 1]


@dataclass
class Words:
    """All words of a slice in order. ``bounds[i]:bounds[i + 1]`` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class RangeHasher:
    """Rabin-Karp hashes of any byte ranges [start, end) of some data."""

    def __init__(self, data: np.ndarray):
        up, self.down = _byte_powers(len(data) + 1)
        self.sums = running_sum(_BYTE_CODES[data] * up[:-1])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def word_ranges(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of ``solid`` bytes, each within one text."""
    n = len(data)
    joined = np.zeros(n + 1, dtype=bool)  # byte i continues the word of byte i - 1
    joined[1:n] = solid[1:] & solid[:-1]
    joined[offsets] = False
    return np.flatnonzero(solid & ~joined[:n]), np.flatnonzero(solid & ~joined[1:]) + 1


def words_of(part: TextSlice, lower: bool = False) -> Words:
    """The words of each text with a 64-bit hash of their bytes; ``lower`` folds A-Z."""
    data = LOWER[part.data] if lower else part.data
    start, end = word_ranges(data, part.offsets, ~SPACE[data])
    return Words(start, end, np.searchsorted(start, part.offsets), RangeHasher(data)(start, end))


def window_hashes(words: Words, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on, in whatever texts they lie."""
    n = len(words.start)
    if n < width:
        return np.zeros(0, np.uint64)
    up, down = _window_powers(n + 1)
    sums = running_sum(words.hashes * up[:n])
    return mix((sums[width:] - sums[:n - width + 1]) * down[:n - width + 1])


def whole_windows(words: Words, width: int) -> np.ndarray:
    """First word of every window of ``width`` words that lies in one text."""
    text = words.text
    return np.flatnonzero(text[width - 1:] == text[:max(0, len(text) - width + 1)])


def covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the ranges [start, end)."""
    steps = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def count_by_text(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marked places each range ``bounds[i]:bounds[i + 1]`` holds."""
    sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]

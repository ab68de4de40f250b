"""Splitting Arrow text columns into hashed words, a slice of documents at a time.

Words are found on the UTF-8 bytes of a whole slice at once, and each gets a
64-bit hash of its bytes.  Hashes are the same on every machine, so they can be
grouped and joined across tasks.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes of text worked on at once; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20

_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32


def _is_alphanumeric() -> np.ndarray:
    """ASCII digits and letters, and every byte of a character beyond ASCII."""
    codes = np.arange(256)
    digits, letters = (codes >= 0x30) & (codes <= 0x39), (codes >= 0x61) & (codes <= 0x7A)
    return digits | letters | (codes >= 0x80)


@dataclass(frozen=True)
class Splitter:
    """Which bytes belong to words, and the value each byte has in a hash."""

    in_word: np.ndarray
    value: np.ndarray


#: Runs of anything but ASCII white space, unchanged.
AS_WRITTEN = Splitter(~_SPACES, _BYTE)
#: The same runs with A-Z in lower case.
LOWER_CASE = Splitter(~_SPACES, _BYTE[_LOWER])
#: Runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case.
ALPHANUMERIC = Splitter(_is_alphanumeric()[_LOWER], _BYTE[_LOWER])


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(length, base, np.uint64), np.full(length, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range, wherever it lies."""
    up, down = _powers(base, 1 << max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """The words of a slice of documents.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one
    entry per word; document ``d`` owns words ``bounds[d]`` to ``bounds[d + 1]``
    and bytes ``offsets[d]`` to ``offsets[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def document(self) -> np.ndarray:
        """The document each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32) if len(texts) else np.zeros(1, int)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, splitter: Splitter) -> Words:
    """Find and hash the words of every text."""
    data, offsets = text_bytes(texts)
    inside = splitter.in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = _range_sums(splitter.value[data], starts, ends, 0x9E3779B97F4A7C15)
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def ranges(splitter: Splitter, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each given range of bytes, equal to that of a word with these bytes."""
    return _range_sums(splitter.value[data], starts, ends, 0x9E3779B97F4A7C15)


def prefix_sums(splitter: Splitter, data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The function ``ranges`` over fixed bytes, for many calls."""
    up, down = _powers(0x9E3779B97F4A7C15, 1 << max(20, int(len(data)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(splitter.value[data] * up[: len(data)], dtype=np.uint64)])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; runs may cross documents."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return _range_sums(hashes, starts, starts + size, 0xBF58476D1CE4E5B9)


def runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each given range of words."""
    return _range_sums(hashes, starts, ends, 0xBF58476D1CE4E5B9)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0)
        total = np.concatenate([[0], np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column: row ``i`` holds values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


def signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers that Spark knows."""
    return hashes.view(np.int64)

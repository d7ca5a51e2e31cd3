"""Words of many texts at once, as arrays of positions and 64-bit fingerprints.

Several operators look at every word of every document. They get Arrow batches
in their tasks and work on them with numpy: a text column is one buffer of
UTF-8 bytes, in which this module finds the words and fingerprints them without
a Python object per word.

A fingerprint is a polynomial over the bytes of a word (or over the
fingerprints of the words of a window) modulo 2**64, mixed at the end. Equal
words always have equal fingerprints; different ones collide with a chance of
about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The white space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19

_WORD_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_values(separators: bytes = WHITE_SPACE, lower: bool = False) -> np.ndarray:
    """A value for each byte: 0 for separators, and the same for ``A`` and ``a`` if ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    i are those from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the windows of ``size`` words inside one text, and each one's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(size, size + n) <= last[:n])
        return combine(self.hashes, size)[at], at


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for every run of ``size`` neighbours, by their order."""
    out = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        out *= np.uint64(_WINDOW_BASE)
        out += hashes[k : len(hashes) - size + 1 + k]
    return mix(out)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column of a batch; null texts are empty."""
    values = batch.column(batch.schema.get_field_index(name))
    if not pa.types.is_string(values.type):
        values = values.cast(pa.string())
    return values.fill_null("") if values.null_count else values


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about SLICE_BYTES together; a longer text has a range of its own."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def split_words(texts: pa.Array, values: np.ndarray) -> Words:
    """Find and fingerprint the words of a slice of texts, given :func:`byte_values`."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    text_at = (offsets - offsets[0]).astype(np.int64)
    size = int(text_at[-1])
    if not size:
        empty = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint8), text_at, empty, empty, empty.astype(np.uint64), np.zeros(len(text_at), np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[0] + size]
    value = values[data]
    inside = value != 0
    begins, stops = inside.copy(), np.zeros(size + 1, bool)
    begins[1:] &= ~inside[:-1]
    stops[1:-1] = inside[:-1] & ~inside[1:]
    stops[-1] = inside[-1]
    cuts = text_at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < size)]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a word that would run into the next text
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    value *= _power(_WORD_BASE, size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(value, out=sums[1:])
    back = _power(pow(_WORD_BASE, -1, 1 << 64), size)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(data, text_at, starts, ends, hashes, np.searchsorted(starts, text_at))

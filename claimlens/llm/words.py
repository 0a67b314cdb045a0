"""Words of whole texts as 64-bit hashes, computed column-wise over Arrow batches.

A word is a maximal run of word bytes in a text's UTF-8 form.  Every word gets
a polynomial hash over its bytes (prefix sums make it one pass over the text),
so a batch of documents is tokenised without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 15
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MULT = np.uint64(0xD1342543DE82EF95)


def _bytes_except(separators: list[range]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for span in separators:
        table[span.start:span.stop] = False
    return table


#: Words are runs without space, tab, line feed, vertical tab, form feed or carriage return.
NON_SPACE = _bytes_except([range(0x20, 0x21), range(0x09, 0x0E)])
#: Words are runs of digits, lower-case ASCII letters and all non-ASCII characters.
ALPHANUMERIC = _bytes_except([range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of consecutive rows: row ``first + i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser); one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _MULT)
    down = np.full(size, np.uint64(pow(int(_MULT), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        origin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        span = int(ends[j - 1] - origin)
        up, down = _powers(1 << max(16, (span + 1).bit_length()))
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin:origin + span]] * up[:span], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - origin] - sums[starts[i:j] - origin]) * down[starts[i:j] - origin]
        i = j
    return mix(out)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of exactly ``size`` consecutive words, in one pass for any size."""
    if len(words) < size:
        return words[:0]
    up, down = _powers(1 << max(16, (len(words) + 1).bit_length()))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(words) - size + 1])


def _text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of runs of rows of about SLICE_BYTES; nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1)
        yield lo, offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]]
        lo = hi


def column_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False, head: int = 0) -> Iterator[Words]:
    """Word hashes of every row of a string column, about a megabyte of text at a time.

    With ``head`` only the first so many bytes of each word count.
    """
    for first, offsets, data in _text_slices(texts):
        if lower:
            data = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True  # a word never runs on into the next row
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        if head:
            ends = np.minimum(ends, starts + head)
        yield Words(first, _hash_words(data, starts, ends), np.searchsorted(starts, offsets))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; a shorter sequence counts as one run."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = out * _MULT + words[i:i + count]
    return mix(out ^ np.uint64(size))

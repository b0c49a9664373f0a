"""Rolling hashes over the texts of an Arrow batch, in numpy.

A block of texts is one byte buffer.  Prefix sums of `value(byte) * P**i`
modulo 2**64 give the hash of any substring in constant time, and the same
sums over word hashes give the hash of any run of words, so no string is ever
built.  Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled together up to this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_P = 0x9E3779B97F4A7C15  # any odd multiplier can be inverted modulo 2**64
_Q = 0xC2B2AE3D27D4EB4F
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that equal inputs alone give equal outputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of a multiplier and of its inverse, grown as longer blocks come."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]))
                for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_P), _Powers(_Q)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0..n values."""
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])


@dataclass
class Words:
    """The words of a block: byte positions, hashes, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]
    prefix: np.ndarray  # hash prefix sums of the bytes

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def substring_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    down = _BYTE_POWERS.get(len(prefix))[1]
    return mix((prefix[end] - prefix[start]) * down[start])


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    n = len(data)
    inside = ~_BLANK[data]
    cut = np.zeros(n + 1, bool)  # a text's first byte starts a word even if no blank precedes it
    cut[offsets] = True
    after_gap = cut[:n].copy()
    after_gap[1:] |= ~inside[:-1]
    before_gap = cut[1:].copy()
    before_gap[:-1] |= ~inside[1:]
    start = np.flatnonzero(inside & after_gap)
    end = np.flatnonzero(inside & before_gap) + 1
    prefix = prefix_sums(_BYTE_VALUES[data] * _BYTE_POWERS.get(n)[0]) if n else np.zeros(1, np.uint64)
    return Words(start, end, substring_hashes(prefix, start, end), np.searchsorted(start, offsets), prefix)


def run_hashes(words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words first:end; blanks between them do not matter."""
    count = len(words.hash)
    up, down = _WORD_POWERS.get(count + 1)
    sums = prefix_sums(words.hash * up[:count])
    return mix((sums[end] - sums[first]) * down[first])


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of n words that stays inside one text."""
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.hash))  # words to the text's end
    first = np.flatnonzero(left >= n)
    return first, run_hashes(words, first, first + n)

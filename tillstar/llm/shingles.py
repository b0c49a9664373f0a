"""Weighted word shingles and consistent weighted samples of them, in numpy.

A text is a bag of five-word shingles; case does not matter.  A shingle weighs
its count in the text times a factor that grows with its inverse document
frequency, so boilerplate that many documents share says less than their own
words.  The factor is the same in every text and stays between 1 and
`RARE_FACTOR`: in a large family of near copies every shingle is frequent, and
the few edited ones must not outweigh the rest.

Consistent weighted sampling (the improved scheme with Gamma(2, 1) draws)
picks a shingle and a level of its weight such that two texts agree on a
sample with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstar.llm.hashing import find_words, ngram_hashes, run_hashes

SHINGLE_WORDS = 5
# A shingle in fewer documents than this share counts as rare, whatever its exact frequency.
RARE_SHARE = 0.005
# Weights up to 1.3 lift no similarity of 0.75 to 0.8 and press none of 0.84 below 0.8.
RARE_FACTOR = 1.3
# A key holds the text's number in a block above the shingle's hash.
_HASH_BITS = 44
_HASH = np.uint64((1 << _HASH_BITS) - 1)


def _gamma_quantiles(steps: int) -> np.ndarray:
    """Gamma(2, 1) values at evenly spaced probabilities."""
    x = np.concatenate([np.geomspace(1e-6, 1, 20_000), np.linspace(1, 30, 40_000)[1:]])
    return np.interp((np.arange(steps) + 0.5) / steps, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles(1 << 16)
_LOG_GAMMA = np.log(_GAMMA)
_INVERSE_GAMMA = 1 / _GAMMA


@dataclass
class Shingles:
    """Distinct shingles of a block's texts, ordered by text."""

    text: np.ndarray
    hash: np.ndarray
    count: np.ndarray


def find_shingles(data: np.ndarray, offsets: np.ndarray) -> Shingles:
    """A text of fewer than five words has one shingle, all of it; one without words has none."""
    words = find_words(data, offsets)
    text = words.text
    first, keys = ngram_hashes(words, SHINGLE_WORDS)
    size = np.diff(words.bounds)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    all_text = np.concatenate([text[first], short]).astype(np.uint64)
    all_keys = np.concatenate([keys, run_hashes(words, words.bounds[short], words.bounds[short + 1])])
    joined = np.sort(all_text << np.uint64(_HASH_BITS) | all_keys >> np.uint64(64 - _HASH_BITS))
    heads = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])) if len(joined) else np.zeros(0, int)
    distinct = joined[heads]
    return Shingles((distinct >> np.uint64(_HASH_BITS)).astype(np.int64), distinct & _HASH,
                    np.diff(np.append(heads, len(joined))))


@dataclass
class Frequencies:
    """Documents that hold each frequent shingle (sorted by hash), of `total` documents."""

    hash: np.ndarray
    documents: np.ndarray
    total: int

    def weights(self, shingles: Shingles) -> np.ndarray:
        factor = np.full(len(shingles.hash), RARE_FACTOR, np.float32)
        if len(self.hash):
            place = np.minimum(np.searchsorted(self.hash, shingles.hash), len(self.hash) - 1)
            known = self.hash[place] == shingles.hash
            rarity = np.minimum(np.log(self.total / self.documents) / np.log(1 / RARE_SHARE), 1)
            factor[known] = (1 + (RARE_FACTOR - 1) * rarity)[place[known]]
        return shingles.count * factor


def sample(shingles: Shingles, weights: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """(texts that have shingles, their samples as one row of 32-bit numbers each)."""
    heads = np.flatnonzero(np.append(True, shingles.text[1:] != shingles.text[:-1])) if len(shingles.text) else np.zeros(0, int)
    found = np.empty((len(heads), samples), np.uint32)
    log_weight = np.log(weights).astype(np.float32)
    for k in range(samples if len(heads) else 0):
        draw = (shingles.hash + np.uint64(k << _HASH_BITS)) * np.uint64(0x9E3779B97F4A7C15)
        draw ^= draw >> np.uint64(32)
        draw *= np.uint64(0xD6E8FEB86659FD93)
        draw ^= draw >> np.uint64(32)
        parts = draw.view(np.uint16).reshape(-1, 4)  # four independent 16-bit draws
        shift = parts[:, 2] * np.float32(2**-16)
        level = np.floor(log_weight * _INVERSE_GAMMA[parts[:, 0]] + shift)
        # ln a = ln c - r (t - b) - r, of which the smallest in a text wins.
        score = _LOG_GAMMA[parts[:, 1]] - _GAMMA[parts[:, 0]] * (level - shift + np.float32(1))
        order = score.view(np.int32)
        order = (order ^ ((order >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64)
        name = (draw >> np.uint64(32)).astype(np.uint32) ^ (level.astype(np.int32).view(np.uint32) * np.uint32(0x85EBCA6B))
        found[:, k] = (np.minimum.reduceat((order << 32) | name, heads) & 0xFFFFFFFF).astype(np.uint32)
    return shingles.text[heads], found


def similarities(left: Shingles, left_weights: np.ndarray, right: Shingles, right_weights: np.ndarray, texts: int) -> np.ndarray:
    """Weighted Jaccard similarity of each text of one block and the same text of the other."""
    key = lambda s: s.text.astype(np.uint64) << np.uint64(_HASH_BITS) | s.hash
    _, i, j = np.intersect1d(key(left), key(right), assume_unique=True, return_indices=True)
    shared = np.bincount(left.text[i], np.minimum(left_weights[i], right_weights[j]), texts)
    total = np.bincount(left.text, left_weights, texts) + np.bincount(right.text, right_weights, texts) - shared
    return shared / np.maximum(total, 1e-9)

"""Hashed word shingles of texts, computed for many words at a time."""

from __future__ import annotations

import numpy as np

WORDS = 5
# Shingle hashes keep 48 bits: two texts of thousands of words share one by chance less than once in ten million.
BITS = 48
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# Odd factors by place in a word and random-looking numbers by byte; a word's hash is the sum of their products.
_PLACE = np.cumprod(np.full(1024, _ODD, np.uint64))
_BYTE = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ (np.arange(1, 257, dtype=np.uint64) << np.uint64(40))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a UTF-8 text: what lies between ASCII white space, A to Z in lower case."""
    return placed_words(text, _SMALL)[1]


def placed_words(text: bytes, letters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a UTF-8 text starts, and its hash; ``letters`` maps bytes that count as equal."""
    raw = np.frombuffer(text, np.uint8)
    word = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(np.r_[False, word, False]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(raw)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(raw)]))
    terms = _BYTE[raw if letters is None else letters[raw]] * _PLACE[place & 1023]
    terms[~word] = 0
    return starts, mixed(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def shingles(text: bytes) -> np.ndarray:
    """The distinct hashes of a text's five-word shingles, sorted; with fewer words, one of all of them."""
    words = word_hashes(text)
    n = min(WORDS, len(words))
    if not n:
        return words
    found = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        found = mixed(found * _ODD + words[k : len(words) - n + 1 + k])
    return np.unique(found >> np.uint64(64 - BITS))

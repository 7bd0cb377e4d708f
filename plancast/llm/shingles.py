"""Hashed words and word shingles of whole batches of texts.

Words are what stands between ASCII white space, with A-Z lower-cased.  Each is
told apart by a 64-bit hash of its UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from plancast.llm.pretokens import powers, slices

SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_HASH = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
#: Words in a shingle.
SIZE = 5


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit function of ``x``, another one for each seed."""
    x = (x + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@dataclass
class WordHashes:
    """Word hashes of several texts; those of text i end at ``ends[i]``."""

    words: np.ndarray
    ends: np.ndarray


def word_hashes(texts: list[str], breaks: np.ndarray = SPACE) -> WordHashes:
    """``breaks`` says for each byte whether it stands between words."""
    data = [t.encode("utf-8", "replace") for t in texts]
    codes = np.frombuffer(b" ".join([*data, b""]), np.uint8)
    ends = np.fromiter((len(d) + 1 for d in data), np.int64, len(data)).cumsum()
    inside = ~breaks[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, stop = edges[::2], edges[1::2]
    if not len(first):
        return WordHashes(np.zeros(0, np.uint64), np.zeros(len(texts), np.int64))
    size = stop - first
    at = np.flatnonzero(inside)
    value = BYTE_HASH[codes[at]] * powers(int(size.max()))[at - np.repeat(first, size)]
    return WordHashes(mixed(np.add.reduceat(value, size.cumsum() - size)), np.searchsorted(first, ends))


def joined(words: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mixed(total)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingles of every text.

    A text with fewer words than a shingle has its whole word sequence as one;
    a text without words has none.
    """
    out = []
    for part in slices(texts):
        found = word_hashes(part)
        runs = joined(found.words) if len(found.words) >= SIZE else found.words[:0]
        begin = 0
        for end in found.ends.tolist():
            n = end - begin
            own = runs[begin : end - SIZE + 1] if n >= SIZE else joined(found.words[begin:end], n) if n else runs[:0]
            out.append(np.unique(own))
            begin = end
    return out

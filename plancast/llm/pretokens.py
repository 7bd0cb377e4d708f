"""Split whole batches of texts into pre-tokens with array operations.

Byte-level tokenizers first cut a text into pre-tokens with a pattern such as

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and then work on each pre-token alone.  The same few hundred thousand
pre-tokens make up most of a corpus, so a batch is split once, its distinct
pre-tokens are tokenized once, and the results are spread over the texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import regex

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Code points handled at once; bounds the memory of the arrays below.
SLICE = 2_000_000
#: Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0
    every = points.tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            table[run.start() : run.end()] = kind
    table[WHITE_SPACE] = SPACE
    return table


@functools.cache
def hash_table() -> np.ndarray:
    """A random 64-bit number for every code point below 2^16, reused above it."""
    return np.random.default_rng(20240607).integers(1, 2**63, 1 << 16, dtype=np.uint64)


def token_starts(codes: np.ndarray, begins: np.ndarray, join_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where pre-tokens begin in ``codes``, and each code point's class.

    ``begins`` marks the first code point of each text.  With ``join_space`` a
    single space joins the run after it, and numbers stay whole; without it,
    each number character stands alone.
    """
    kind = classes()[codes]
    n = len(codes)
    start = np.ones(n, bool)
    start[1:] = kind[1:] != kind[:-1]
    start |= begins
    if join_space:
        # the last white-space character before a word leaves its run; a plain space joins the word
        last = np.zeros(n, bool)
        last[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~begins[1:]
        start |= last
        start[1:] &= ~(last & (codes == 32))[:-1]
    else:
        start |= kind == NUMBER
    marks = np.flatnonzero(start & (codes == 39))
    if len(marks):
        ends = np.append(np.flatnonzero(begins)[1:], n)
        room = ends[np.searchsorted(ends, marks, side="right")] - marks
        at = lambda k: codes[np.minimum(marks + k, n - 1)]
        one = (room > 1) & np.isin(at(1), [ord(c) for c in "stmd"])
        two = (room > 2) & (
            ((at(1) == ord("r")) | (at(1) == ord("v"))) & (at(2) == ord("e")) | (at(1) == ord("l")) & (at(2) == ord("l"))
        )
        start[marks[one | two] + 1] = False
        for found, length in ((one, 2), (two, 3)):
            after = marks[found & (room > length)] + length
            start[after[kind[after] == LETTER]] = True
    return start, kind


@dataclass
class Words:
    """The distinct pre-tokens of a batch, and for each text the numbers of its own."""

    distinct: list[str]
    each: np.ndarray  # number in ``distinct`` of every pre-token, text after text
    ends: np.ndarray  # where each text's pre-tokens end in ``each``


def slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > SLICE:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def split(texts: list[str], join_space: bool) -> Words:
    """Pre-tokens of every text; white space counts only with ``join_space``.

    Pre-tokens are told apart by a 64-bit hash of their code points.
    """
    hashes, counts, found_hashes, found_words = [], [], [], []
    for part in slices(texts):
        whole = "".join(part)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        ends = lengths.cumsum()
        if not len(codes):
            counts.append(np.zeros(len(part), np.int64))
            continue
        begins = np.zeros(len(codes), bool)
        begins[(ends - lengths)[lengths > 0]] = True
        start, kind = token_starts(codes, begins, join_space)
        first = np.flatnonzero(start)
        stop = np.append(first[1:], len(codes))
        # the hash of a pre-token is the sum of c(x)·B^position, taken back to position 0
        value = hash_table()[codes & 0xFFFF] + (codes >> 16).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        place = np.arange(len(codes)) - np.repeat(first, stop - first)
        value *= powers(int(place.max()) + 1)[place]
        digest = np.add.reduceat(value, first)
        digest ^= digest >> np.uint64(31)
        digest = digest * np.uint64(0xBF58476D1CE4E5B9) + (stop - first).astype(np.uint64)
        if not join_space:
            real = kind[first] != SPACE
            first, stop, digest = first[real], stop[real], digest[real]
        counts.append(np.diff(np.searchsorted(first, ends, side="left"), prepend=0))
        hashes.append(digest)
        fresh, where = np.unique(digest, return_index=True)
        found_hashes.append(fresh)
        found_words.append([whole[a:b] for a, b in zip(first[where].tolist(), stop[where].tolist())])
    ends = np.concatenate(counts).cumsum() if counts else np.zeros(0, np.int64)
    if not hashes:
        return Words([], np.zeros(0, np.int64), ends)
    keys, where = np.unique(np.concatenate(found_hashes), return_index=True)
    words = [w for part in found_words for w in part]
    each = np.concatenate([np.searchsorted(keys, h).astype(np.int32) for h in hashes])
    return Words([words[i] for i in where.tolist()], each, ends)


_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """B^0 to B^(n-1) modulo 2^64 for an odd B."""
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 1024), 0xD6E8FEB86659FD93, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers

"""Byte-level BPE encoding and decoding with a rank queue.

BPE merges the adjacent pair of lowest rank until none is left.  Here all
distinct pre-tokens of a batch share one queue: a bucket per merge rank holds
positions in linked lists of symbols, a hierarchical bitmap finds the lowest
rank that has any, and entries that an earlier merge made stale are skipped.
Pre-tokens never touch each other, so a whole bucket merges at once, and a
pre-token of a million bytes costs no more per byte than a short one.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.llm import pretokens
from plancast.llm.columns import with_batch_columns

NONE = np.int32(2**31 - 1)
#: Bytes of text that share a queue; each takes about twenty more while it is encoded.
PART = 2 << 20


class RankBitmap:
    """A set of small integers; each level's bit says whether 64 bits below have any."""

    def __init__(self, size: int):
        self.levels = []
        while True:
            size = size // 64 + 1
            self.levels.append([0] * size)
            if size == 1:
                break

    def add(self, rank: int) -> None:
        for level in self.levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def pop_first(self) -> int:
        """Remove and return the smallest member, or -1."""
        if not self.levels[-1][0]:
            return -1
        at = 0
        for level in reversed(self.levels):
            word = level[at]
            at = at * 64 + (word & -word).bit_length() - 1
        rank = at
        for level in self.levels:
            at, bit = divmod(at, 64)
            level[at] &= ~(1 << bit)
            if level[at]:
                break
        return rank


class Vocabulary:
    """Ranks of a byte-level BPE vocabulary, with every pair of tokens that joins into a third."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.token_of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        # tokens that a pair of lower rank can take up at once: their merges go one at a time in each pre-token
        self.hasty = np.zeros(self.size, bool)
        for side in (self.keys // self.size, self.keys % self.size):
            self.hasty[side[self.merged < side]] = True
        by_rank = [b""] * self.size
        for token, rank in ranks.items():
            by_rank[rank] = token
        self.lengths = np.fromiter(map(len, by_rank), np.int64, self.size)
        self.offsets = self.lengths.cumsum() - self.lengths
        self.bytes = np.frombuffer(b"".join(by_rank), np.uint8)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, NONE where they don't join."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], NONE)


@functools.lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary in the lines ``base64-token rank`` of a rank file."""
    return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a})


def ordered(at: np.ndarray) -> np.ndarray:
    """Sorted, each value once."""
    at.sort()
    return at[np.append(True, at[1:] != at[:-1])] if len(at) else at


def encode_words(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, word after word, and each word's number of tokens."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    token = vocab.token_of_byte[np.frombuffer(b"".join(words), np.uint8)]
    n = len(token)
    if not n:
        return token, np.zeros(len(words), np.int64)
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    after = np.arange(1, n + 1, dtype=np.int32)
    before = np.arange(-1, n - 1, dtype=np.int32)
    last = sizes.cumsum()[sizes > 0] - 1
    after[last] = -1
    before[last[:-1] + 1] = -1
    rank = np.full(n, NONE, np.int32)
    buckets: dict[int, list[np.ndarray]] = {}
    waiting = RankBitmap(vocab.size)

    def put(at: np.ndarray) -> None:
        """File the pairs that begin at these positions under their ranks."""
        follower = after[at]
        found = np.where(follower >= 0, vocab.joined(token[at], token[follower]), NONE)
        rank[at] = found
        real = found != NONE
        at, found = at[real], found[real]
        if not len(at):
            return
        order = np.argsort(found, kind="stable")
        at, found = at[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        edges = [0, *cuts.tolist(), len(at)]
        for r, a, b in zip(found[np.append(0, cuts)].tolist(), edges, edges[1:]):
            if r in buckets:
                buckets[r].append(at[a:b])
            else:
                buckets[r] = [at[a:b]]
                waiting.add(r)

    put(np.arange(n, dtype=np.int32))
    while (r := waiting.pop_first()) >= 0:
        filed = buckets.pop(r)
        at = filed[0] if len(filed) == 1 else ordered(np.concatenate(filed))
        at = at[rank[at] == r]  # the rest is stale
        if len(at) > 1:
            if vocab.hasty[r]:
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                if not first.all():
                    buckets[r] = [at[~first]]
                    waiting.add(r)
                    at = at[first]
            else:
                touching = np.append(False, after[at[:-1]] == at[1:])
                if touching.any():  # aaaa: the pairs at 0 and 2 merge, those at 1 and 3 are gone
                    place = np.arange(len(at))
                    head = np.maximum.accumulate(np.where(touching, 0, place))
                    at = at[(place - head) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        follower = after[gone]
        token[at] = r
        token[gone] = -1
        rank[gone] = NONE
        after[at] = follower
        real = follower >= 0
        before[follower[real]] = at[real]
        ahead = before[at]
        put(ordered(np.concatenate([at, ahead[ahead >= 0]])))
    left = token >= 0
    return token[left], np.bincount(word[left], minlength=len(words))


def spread(lengths: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Indices of the items of each picked group, group after group."""
    size = lengths[picks]
    shift = offsets[picks] - (size.cumsum() - size)
    return np.repeat(shift, size) + np.arange(int(size.sum()))


def encode_texts(texts: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, text after text, and where each text's ids end."""
    words = pretokens.split(texts, join_space=True)
    ids, sizes = encode_words([w.encode("utf-8", "replace") for w in words.distinct], vocab)
    offsets = sizes.cumsum() - sizes
    out, ends, done, begin = [], [], 0, 0
    for stop in words.ends.tolist():
        own = words.each[begin:stop]
        out.append(ids[spread(sizes, offsets, own)])
        done += len(out[-1])
        ends.append(done)
        begin = stop
    return np.concatenate(out) if out else ids, np.array(ends, np.int64)


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of column ``text`` as an array column ``ids``.

    ``ranks`` is the content of a rank file.  Texts are encoded whole and
    without special tokens.  A null or empty text has no ids.  Repeated rows
    are kept; other columns pass through; an old column ``ids`` is replaced.
    """

    def make():
        vocab = vocabulary(ranks)

        def run(column: pa.Array) -> list[pa.Array]:
            flat, ends = encode_texts([t or "" for t in column.to_pylist()], vocab)
            edges = np.concatenate([[0], ends]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(edges), pa.array(flat, pa.int32()))]

        return run

    return with_batch_columns(df, text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], make, PART)


def decode(df: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids of column ``ids`` stand for.

    Null or empty ids give empty bytes.
    """

    def make():
        vocab = vocabulary(ranks)

        def run(column: pa.Array) -> list[pa.Array]:
            out = []
            for row in column:
                own = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32)
                out.append(vocab.bytes[spread(vocab.lengths, vocab.offsets, own)].tobytes())
            return [pa.array(out, pa.binary())]

        return run

    return with_batch_columns(df, ids, [T.StructField(decoded, T.BinaryType())], make)


def ids_digest(ids: str) -> Column:
    """SHA-256 of the decimal ids, joined by commas."""
    return F.sha2(F.concat_ws(",", F.col(ids).cast("array<string>")), 256)

"""Find benchmark items inside documents.

Windows of a document as long as the items get SimHash fingerprints of their
words.  A multi-index of 16-bit blocks finds every item fingerprint within
RADIUS bits: two fingerprints that close agree, but for one bit at most, in one
of four blocks.  What it finds is verified by the exact weighted similarity of
five-word shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.columns import parts
from plancast.llm.pretokens import slices
from plancast.llm.shingles import SIZE, SPACE, joined, word_hashes

#: Words are what stands between ASCII characters that are neither letters nor digits.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)]) | SPACE
BLOCKS, RADIUS = 4, 7
#: Least similarity of an item and a passage.
SIMILARITY = 0.8
#: Start words between fingerprinted windows; items have a fingerprint for each shift below it.
STRIDE = 4
#: Words in the longest window; of a longer item, its windows up to this length are searched.
LONGEST = 120
#: Items that one pass over the documents looks for; more take more passes.
ITEMS_PER_PASS = 20_000
#: A byte's bits, each in a byte of its own.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
HIGH, GATHER = np.uint64(0x8080808080808080), np.uint64(0x0102040810204080)


def bit_sums(words: np.ndarray) -> np.ndarray:
    """Running sums of each hash bit over the words; eight one-byte counters share a number.

    The counters run over, but the difference of two sums up to 255 words apart is exact.
    """
    lanes = SPREAD[np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8)]
    return np.concatenate([np.zeros((1, 8), np.uint64), lanes.cumsum(axis=0, dtype=np.uint64)])


def fingerprints(sums: np.ndarray, starts: slice, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` words: each bit is that of most words."""
    counts = sums[length:][starts] - sums[: len(sums) - length][starts]
    counts += np.uint64(int.from_bytes(bytes([127 - length // 2]) * 8, "little"))
    counts &= HIGH
    counts >>= np.uint64(7)
    counts *= GATHER
    counts >>= np.uint64(56)
    return np.ascontiguousarray(counts.astype(np.uint8)).view(np.uint64).ravel()


@dataclass
class Index:
    """Fingerprints of all item windows of one length, and the lists of those near each block value."""

    length: int
    stride: int
    prints: np.ndarray
    items: np.ndarray
    shifts: np.ndarray
    lists: list[tuple[np.ndarray, np.ndarray]]

    def search(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint's place in ``found`` and an item window within RADIUS bits."""
        places, windows = [], []
        for block, (edges, members) in enumerate(self.lists):
            value = (found >> np.uint64(16 * block)).astype(np.uint16).astype(np.int32)
            size = edges[value + 1] - edges[value]
            hit = np.flatnonzero(size)
            size = size[hit]
            place = np.repeat(hit, size)
            window = members[np.repeat(edges[value[hit]] - (size.cumsum() - size), size) + np.arange(len(place))]
            near = np.bitwise_count(found[place] ^ self.prints[window]) <= RADIUS
            places.append(place[near])
            windows.append(window[near])
        return np.concatenate(places), np.concatenate(windows)


def window_length(n: int) -> int:
    """The length of the windows that find items of ``n`` words, on a ladder of steps of about a sixth."""
    most, length = min(LONGEST, max(n * 4 // 5, n - STRIDE + 1 if n < 5 * STRIDE else 1, 1)), 1
    while (longer := max(length + 1, length * 7 // 6)) <= most:
        length = longer
    return length


def build(items: list[np.ndarray]) -> list[Index]:
    """An index for each window length."""
    by_length: dict[int, list[tuple[int, int]]] = {}
    for i, words in enumerate(items):
        if len(words):
            by_length.setdefault(window_length(len(words)), []).append((i, len(words)))
    out = []
    for length, members in by_length.items():
        stride = min(STRIDE, min(n for _, n in members) - length + 1)
        prints, owners, shifts = [], [], []
        for i, n in members:
            own = fingerprints(bit_sums(items[i]), slice(None), length)
            last = len(own) - stride
            for shift in sorted({*range(stride), *range(max(0, last), len(own))}):
                prints.append(own[shift])
                owners.append(i)
                shifts.append(shift)
        prints, lists = np.array(prints, np.uint64), []
        for block in range(BLOCKS):
            value = (prints >> np.uint64(16 * block)).astype(np.uint16)
            near = np.concatenate([value, *[value ^ np.uint16(1 << bit) for bit in range(16)]])
            order = np.argsort(near, kind="stable")
            lists.append((np.searchsorted(near[order], np.arange(65537)), order % len(prints)))
        out.append(Index(length, stride, prints, np.array(owners), np.array(shifts), lists))
    return out


def shingle_counts(words: np.ndarray) -> Counter:
    return Counter((joined(words) if len(words) >= SIZE else joined(words, len(words))).tolist())


class Matcher:
    """Finds items in texts.  A shingle that several items share weighs less by as much."""

    def __init__(self, texts: list[str]):
        found = word_hashes(texts, BREAKS)
        self.items = np.split(found.words, found.ends[:-1]) if texts else []
        self.counts = [shingle_counts(w) if len(w) else Counter() for w in self.items]
        self.holders = Counter(s for c in self.counts for s in c)
        self.indexes = build(self.items)

    def similarity(self, item: int, words: np.ndarray) -> float:
        a, b = self.counts[item], shingle_counts(words)
        both = every = 0.0
        for s in a.keys() | b.keys():
            weight = 1 / (self.holders[s] or 1)
            both += weight * min(a[s], b[s])
            every += weight * max(a[s], b[s])
        return both / every

    def best(self, item: int, words: np.ndarray, begin: int) -> tuple[float, int]:
        """The highest similarity of a passage that begins near ``begin``, and its first word."""
        n, top = len(self.items[item]), (0.0, 0)
        around = shingle_counts(words[max(0, begin - 2) : max(0, begin) + n + 4])
        a = self.counts[item]
        shared = sum(min(a[s], around[s]) / self.holders[s] for s in a.keys() & around.keys())
        if shared < SIMILARITY * sum(k / self.holders[s] for s, k in a.items()) * (1 - 1e-9) and n >= SIZE + 2:
            return top  # no passage here can hold enough of the item
        for grow in (0, -1, 1, -2, 2):
            for move in (0, -1, 1, -2, 2):
                a = max(0, begin + move)
                if a < len(words) and n + grow > 0:
                    top = max(top, (self.similarity(item, words[a : a + n + grow]), -a))
            if top[0] >= 0.999:
                break
        return top[0], -top[1]

    def find(self, texts: list[str]) -> list[tuple[int, int, float, int]]:
        """Text, item, similarity and first word of each item's best passage in each text."""
        out: dict[tuple[int, int], tuple[float, int]] = {}
        done = 0
        for part in slices(texts):
            found = word_hashes(part, BREAKS)
            sums = bit_sums(found.words)
            starts = np.append(0, found.ends)
            tried = set()
            for index in self.indexes:
                if len(found.words) < index.length:
                    continue
                place, window = index.search(fingerprints(sums, slice(None, None, index.stride), index.length))
                begin = place * index.stride - index.shifts[window]
                owner = np.searchsorted(found.ends, place * index.stride, side="right")
                tried |= set(zip(owner.tolist(), index.items[window].tolist(), begin.tolist()))
            for text, item, begin in tried:
                known = out.get((done + text, item), (0.0, 0))
                if known[0] < 0.999:
                    a, b = int(starts[text]), int(starts[text + 1])
                    score, first = self.best(item, found.words[a:b], begin - a)
                    if score >= SIMILARITY and score > known[0]:
                        out[done + text, item] = score, first
            done += len(part)
        return [(text, item, *rest) for (text, item), rest in sorted(out.items())]


def leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """A row for each document and benchmark item that it holds: both keys, ``similarity`` and ``first_word``.

    Documents are searched whole.  Null and empty texts and items hold and match
    nothing; an empty benchmark gives no rows.  Repeated rows give repeated rows.
    Words are compared with A-Z lower-cased and without ASCII punctuation.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).cast("long").alias("i"), F.col(item_text).alias("t"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    out = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == k).toArrow()
        numbers, texts = rows["i"].to_pylist(), rows["t"].to_pylist()

        def run(batches: Iterator[pa.RecordBatch], numbers=numbers, texts=texts) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(texts)
            for batch in parts(batches):
                keys = batch.column("key")
                found = matcher.find([t or "" for t in batch.column("text").to_pylist()])
                at, what, score, first = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(at, pa.int64())), pa.array([numbers[i] for i in what], pa.int64()),
                     pa.array(score, pa.float64()), pa.array(first, pa.int64())],
                    names=[key, "item_id", "similarity", "first_word"])

        source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        found = source.mapInArrow(run, f"`{key}` long, item_id long, similarity double, first_word long")
        out = found if out is None else out.unionByName(found)
    return out

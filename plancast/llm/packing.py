"""Pack token sequences of documents into windows of one size with little padding.

Whole windows are cut off each document first.  What is left of a few hundred
documents is then spread over as few windows as can hold it by multiway
differencing (Karmarkar and Karp): every remainder starts as a partition of its
own, and the two partitions of largest imbalance merge, the fullest window of
one with the emptiest of the other, until one is left.  If a window then holds
more than it may, the number of windows rises and the differencing starts anew.
The shortest documents are cut into crumbs first, which level out the rest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plancast.llm.columns import with_batch_columns
from plancast.llm.vocabularies import byte_level

#: Document remainders that are spread over windows together.
GROUP = 256
#: Share of a group's tokens that is cut into crumbs, and the tokens in a crumb of a window of 1024.
CRUMBS, CRUMB = 0.1, 1 / 16
#: Rows that leave a task at once.
ROWS = 2048


def with_tokens(df: DataFrame, tokenizer: str, end: int, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of column ``text``, then ``end``, as 32-bit little-endian numbers in ``ids``.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file.  Strings
    of special tokens in a text become those tokens.  A null or empty text has
    only ``end``.
    """

    def make():
        vocab, last = byte_level(tokenizer, special=True), np.array([end], "<u4").tobytes()

        def run(column: pa.Array) -> list[pa.Array]:
            found, counts = vocab.ids([t or "" for t in column.to_pylist()])
            data, ends = found.astype("<u4").tobytes(), 4 * np.append(0, counts.cumsum())
            return [pa.array([data[a:b] + last for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary())]

        return run

    return with_batch_columns(df, text, [T.StructField(ids, T.BinaryType())], make)


def balanced(sizes: np.ndarray, ways: int) -> np.ndarray:
    """A window from 0 to ``ways`` - 1 for each size, so that the windows' sums are nearly equal."""
    joined = np.arange(len(sizes))  # leads from an item to one that shares its window
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums, items = np.zeros(ways, np.int64), np.full(ways, -1)
        sums[0], items[0] = size, item
        heap.append((-size, item, sums, items))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, _, other_sums, other_items = heapq.heappop(heap)
        sums, other_items = sums + other_sums[::-1], other_items[::-1]
        both = (items >= 0) & (other_items >= 0)
        joined[other_items[both]] = items[both]
        order = np.argsort(-sums, kind="stable")
        sums, items = sums[order], np.where(items >= 0, items, other_items)[order]
        sums -= sums[-1]
        heapq.heappush(heap, (-int(sums[0]), made, sums, items))
        made += 1
    while (joined[joined] != joined).any():
        joined = joined[joined]
    return np.unique(joined, return_inverse=True)[1]


def windows(sizes: np.ndarray, most: int) -> np.ndarray:
    """A window for each size, as few as differencing needs to keep all sums within ``most``."""
    ways = -(-int(sizes.sum()) // most)
    while np.bincount(found := balanced(sizes, ways), sizes).max() > most:
        ways += 1
    return found


def crumbled(rests: list[tuple], size: int) -> list[tuple]:
    """The pieces with the shortest cut into crumbs, which together hold CRUMBS of the tokens."""
    rests = sorted(rests, key=lambda r: len(r[3]))
    crumb, spare, out = max(1, int(size * CRUMB)), CRUMBS * sum(len(r[3]) for r in rests), []
    for key, total, start, ids in rests:
        cuts = range(0, len(ids), crumb if spare > 0 else len(ids))
        out += [(key, total, start + a, ids[a : a + cuts.step]) for a in cuts]
        spare -= len(ids)
    return out


def pack(df: DataFrame, key: str, size: int = 1024, ids: str = "ids") -> DataFrame:
    """The pieces of every document in ``df``, placed in sequences of at most ``size`` tokens.

    ``ids`` holds each document's token ids as 32-bit little-endian numbers.  A
    row of the result is a piece: the document's ``key``, ``start`` (its tokens
    before the piece), ``length``, ``ids``, ``doc_tokens`` (all its tokens), and
    the piece's ``sequence_id`` and ``offset`` there.  Every token lies in one
    piece, and a sequence has no gaps.  A document without tokens (null or empty
    ``ids``) has no piece.  Repeated rows and rows without a key are packed as
    documents of their own.  A task packs what it reads, so no document moves.
    """
    fields = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    if key.lower() in fields:
        raise ValueError(f"the key column cannot be named {key}")
    own = df.schema[key]
    schema = T.StructType([own] + [
        T.StructField(f, T.BinaryType() if f == "ids" else T.LongType()) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        rests, rows, kind = [], [], None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            keys, starts, pieces, totals, sequences, offsets = zip(*rows)
            numbers = lambda values: pa.array(values, pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, kind), numbers(starts), numbers([len(p) for p in pieces]),
                 pa.array([p.tobytes() for p in pieces], pa.binary()), numbers(totals), numbers(sequences), numbers(offsets)],
                names=schema.names)

        def placed(rests: list[tuple], first: int) -> tuple[list[tuple], int]:
            cut = crumbled(rests, size)
            found = windows(np.array([len(c[3]) for c in cut]), size)
            filled = [0] * (int(found.max()) + 1)
            out = []
            for (name, total, start, part), window in zip(cut, found.tolist()):
                out.append((name, start, part, total, first + window, filled[window]))
                filled[window] += len(part)
            return out, first + len(filled)

        for batch in batches:
            kind = batch.column(key).type
            for name, data in zip(batch.column(key).to_pylist(), batch.column(ids)):
                tokens = np.frombuffer(data.as_buffer(), "<u4") if data.is_valid and len(data.as_buffer()) else np.zeros(0, "<u4")
                whole = len(tokens) // size * size
                for start in range(0, whole, size):
                    rows.append((name, start, tokens[start : start + size], len(tokens), sequence, 0))
                    sequence += 1
                    if len(rows) >= ROWS:
                        yield batch_of(rows)
                        rows = []
                if len(tokens) > whole:
                    rests.append((name, len(tokens), whole, tokens[whole:].copy()))
                if len(rests) == GROUP:
                    more, sequence = placed(rests, sequence)
                    yield batch_of(rows + more)
                    rests, rows = [], []
        if rests:
            more, sequence = placed(rests, sequence)
            rows += more
        if rows:
            yield batch_of(rows)

    return df.select(key, ids).mapInArrow(run, schema)

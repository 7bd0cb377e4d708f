"""Ranked lexical search with bit-sliced Bloom signatures.

Documents are taken in blocks.  A block's signature has a row of bits for each
hash value and a bit in it for each document, so the documents that may hold a
term are those whose bits stand in all of the term's rows: no document that
holds it is missed, some others are found too.  A term that a document repeats
is also entered as repeated, at the LEVELS, which tells frequent terms from rare ones.
Summed with the weights of an item's terms, the rows bound each document's
score from above.  The documents of highest bound are scored exactly first; then
all whose bound the k-th best score found so far does not exclude.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.llm.columns import parts
from plancast.llm.pretokens import slices
from plancast.llm.shingles import mixed, word_hashes

#: Terms are what stands between ASCII characters that are neither letters nor digits.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Occurrences from which on a term is entered once more.
LEVELS = (1, 2, 4)
#: Rows of a signature, and those that an entry sets.
ROWS, HASHES = 8192, 2
#: Documents of highest bound that are scored before the others.
FIRST = 64
#: Items that one pass over the documents looks for; more take more passes.
ITEMS_PER_PASS = 5_000
#: Groups of partitions whose winners meet before all do.
GROUPS = 256
#: What a term adds at most, were it repeated without end, for a weight of 1.
FULL = 1_000_000


def term_part(times: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term that occurs ``times`` adds to a document's score, for a weight of 1."""
    return 1_000_000_000 * times // np.maximum(1, 1000 * times + 12 * measure)


def rows_of(terms: np.ndarray, level: int) -> np.ndarray:
    """The signature rows of each term at one level."""
    return np.stack([mixed(terms, 1 + HASHES * level + h) % np.uint64(ROWS) for h in range(HASHES)]).astype(np.int64)


class Block:
    """Terms of a block of documents: ``sizes`` counts them, ``term``, ``owner`` and ``times`` list the distinct ones."""

    def __init__(self, texts: list[str]):
        found = word_hashes(texts, BREAKS)
        self.sizes = np.diff(found.ends, prepend=0)
        owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.keys, first, self.times = np.unique(self.key(found.words, owner), return_index=True, return_counts=True)
        self.term, self.owner = found.words[first], owner[first]

    @staticmethod
    def key(terms: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """One number for a term in a document."""
        return mixed(terms ^ (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))

    def count(self, terms: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """How often each document holds each term: a row for each document."""
        wanted = self.key(terms[None, :], owner[:, None])
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.times[at], 0)

    def signature(self) -> np.ndarray:
        """For each row the bits of all documents, eight in a byte."""
        bits = np.zeros((ROWS, len(self.sizes)), bool)
        for level, least in enumerate(LEVELS):
            often = self.times >= least
            for rows in rows_of(self.term[often], level):
                bits[rows, self.owner[often]] = True
        return np.packbits(bits, axis=1)


def statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms with repeats, and the documents that hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 2, np.int64)
        for batch in parts(batches):
            for part in slices([t or "" for t in batch.column("text").to_pylist()]):
                block = Block(part)
                at = np.minimum(np.searchsorted(terms, block.term), len(terms) - 1)
                counts[:-2] += np.bincount(at[terms[at] == block.term], minlength=len(terms))
                counts[-2] += np.count_nonzero(block.sizes)
                counts[-1] += block.sizes.sum()
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["term", "n"])

    out = np.zeros(len(terms) + 2, np.int64)
    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return int(out[-2]), int(out[-1]), out[:-2]


class Item:
    """An item's distinct terms with their weights, repeats included, and the best documents found for it."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        self.terms, self.weights = terms, weights
        self.rows = [rows_of(terms, level) for level in range(len(LEVELS))]
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def bounds(self, signature: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
        """No document of the block scores more than this."""
        total = np.zeros(len(steps[0]))
        for rows, step in zip(self.rows, steps):
            held = np.unpackbits(np.bitwise_and.reduce(signature[rows]), axis=1, count=len(step))
            total += step * (self.weights.astype(float) @ held)
        return total

    def search(self, block: Block, signature: np.ndarray, steps: list[np.ndarray], measure: np.ndarray, ids: np.ndarray, k: int) -> None:
        bound = self.bounds(signature, steps)
        possible = np.flatnonzero(bound > 0)
        head = possible
        if len(possible) > FIRST:
            head = possible[np.argpartition(-bound[possible], FIRST)[:FIRST]]
            bound[head] = -bound[head]
        self.add(block, head, measure, ids, k)
        least = self.scores[-1] if len(self.scores) == k else 1
        if len(head) < len(possible):
            self.add(block, np.flatnonzero(bound >= least), measure, ids, k)

    def add(self, block: Block, docs: np.ndarray, measure: np.ndarray, ids: np.ndarray, k: int) -> None:
        """Score documents exactly and keep the best k of all so far; of equal scores the smaller ids."""
        if not len(docs):
            return
        scores = term_part(block.count(self.terms, docs), measure[docs][:, None]) @ self.weights
        scores, found = np.append(self.scores, scores), np.append(self.docs, ids[docs])
        best = np.lexsort([found, -scores])[:k]
        best = best[scores[best] > 0]
        self.scores, self.docs = scores[best], found[best]


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents of highest score for each item: ``item_id``, ``rank``, the document's ``key`` and ``score``.

    Terms are compared with A-Z lower-cased.  With N documents that have terms,
    L terms in all and n in one document, a term in df documents weighs
    floor(1000 ln((2N + 2) / (2df + 1))), and adds that times
    10^9 tf div (1000 tf + 12 m) where it occurs tf times, with m = 75 + 25nN div L.
    Documents without a common term have no rank; equal scores rank by
    ascending key.  Null and empty texts and items match nothing.  Documents
    without a key count for N, L and df but are not returned.  Repeated
    documents each take a rank; repeated items are searched once.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    wanted = items.select(F.col(item).cast("long").alias("i"), F.col(item_text).alias("t")).where("t != ''").distinct()
    passes = max(1, -(-wanted.count() // ITEMS_PER_PASS))
    out = None
    for turn in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == turn).toArrow()
        found = searched(source, rows["i"].to_pylist(), rows["t"].to_pylist(), k, turn * ITEMS_PER_PASS * 2)
        out = found if out is None else out.unionByName(found)
    # partial winners meet in groups first, so that no task gets those of all partitions
    for group in (["item", "group"], ["item"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "key")
        out = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return out.select("item_id", "rank", F.col("key").alias(key), "score")


def searched(source: DataFrame, numbers: list[int | None], texts: list[str], k: int, first: int) -> DataFrame:
    """The best ``k`` documents that each partition has for each item; ``item`` numbers the items from ``first`` on."""
    found = word_hashes(texts, BREAKS)
    terms = np.unique(found.words)
    own = [np.unique(w, return_counts=True) for w in np.split(found.words, found.ends[:-1])] if texts else []
    n_docs, n_terms, holders = statistics(source, terms) if len(terms) else (0, 0, terms)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [(i, Item(t, times * weights[np.searchsorted(terms, t)])) for i, (t, times) in enumerate(own) if len(t)]
        for batch in parts(batches):
            batch = batch.filter(batch.column("key").is_valid())
            ids, done = batch.column("key").to_numpy(), 0
            for part in slices([t or "" for t in batch.column("text").to_pylist()]) if items else ():
                block = Block(part)
                if len(block.keys):
                    measure = 75 + 25 * block.sizes * n_docs // n_terms
                    caps = [term_part(np.int64(level - 1), measure) for level in LEVELS[1:]] + [np.full(len(part), FULL)]
                    steps = [b - a for a, b in zip([0, *caps], caps)]
                    signature = block.signature()
                    for _, item in items:
                        item.search(block, signature, steps, measure, ids[done : done + len(part)], k)
                done += len(part)
        sizes = [len(item.docs) for _, item in items]
        if any(sizes):
            each = np.repeat([i for i, _ in items], sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(each + first), pa.array(np.full(len(each), TaskContext.get().partitionId() % GROUPS)),
                 pa.array([numbers[i] for i in each.tolist()], pa.int64()),
                 pa.array(np.concatenate([item.docs for _, item in items])), pa.array(np.concatenate([item.scores for _, item in items]))],
                names=["item", "group", "item_id", "key", "score"])

    return source.mapInArrow(run, "item long, group long, item_id long, key long, score long")

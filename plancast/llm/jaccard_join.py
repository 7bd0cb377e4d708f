"""Similarity join of texts on word shingles by prefix filters under several token orders.

Two sets whose Jaccard similarity reaches the threshold must share one of the
first tokens of each, in any order of all tokens.  Pairs are found through the
first tokens in one order, and must then also share one of the first in a
second, unrelated order before they are verified.  Both orders put tokens that
many texts have last, so a common passage finds no pairs.

Groups of similar texts can be huge, and all pairs of one would be far more.  So
all holders of a token are first compared with one of them only.  That links
most groups; after it only holders that are still in different components are
compared with each other, and only at tokens that can be the first that two
similar sets share.  No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.llm.columns import parts
from plancast.llm.components import components
from plancast.llm.shingles import mixed, shingle_sets
from plancast.llm.storage import small, written

#: Least similarity, in percent.
PERCENT = 80
#: Bits of the sketch that bounds how far two sets differ.
SKETCH = 512
SKETCHES = [f"s{i}" for i in range(SKETCH // 64)]
#: Bits of the finer one, made only of sets that have a likely partner.
FINE_SKETCH = 2048
#: Tokens in so many texts of one batch count as common there; the most common ones get known to all tasks.
COMMON_IN_BATCH, MAX_COMMON = 3, 1 << 18


def set_number(tokens: np.ndarray) -> int:
    """A number that stands for the whole set (0 for the empty one)."""
    if not len(tokens):
        return 0
    return int((mixed(tokens, 1).sum(dtype=np.uint64) ^ np.uint64(len(tokens))).view(np.int64)) or 1


def sketch(tokens: np.ndarray, bits: int = SKETCH) -> np.ndarray:
    """Parity of the number of tokens in each cell of the hash space; sets differ in at least as many tokens as bits."""
    odd = np.bincount((tokens >> np.uint64(65 - bits.bit_length())).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def first_tokens(tokens: np.ndarray, common: np.ndarray, seed: int) -> np.ndarray:
    """The tokens of which similar sets share at least one: the first in an order by frequency, then by hash."""
    n = len(tokens)
    size = n - -(-PERCENT * n // 100) + 1
    place = mixed(tokens, seed) >> np.uint64(20)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        place = np.where(common[at] == tokens, place | np.uint64(1 << 62), place)
    chosen = np.argpartition(place, size - 1)[:size] if size < n else np.arange(n)
    return tokens[chosen[np.argsort(place[chosen], kind="stable")]]


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def profiles(docs: DataFrame) -> DataFrame:
    """For each document its set's number, size and sketch; further rows hold tokens common in a batch, with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = shingle_sets([t or "" for t in batch.column("text").to_pylist()])
            marks = np.array([sketch(s) for s in sets]).reshape(len(sets), len(SKETCHES))
            columns = [batch.column("id").cast(pa.int64()), pa.array([set_number(s) for s in sets]), pa.array([len(s) for s in sets], pa.int64())]
            empty = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, *map(signed, marks.T), empty], names=names)
            distinct = list({s.tobytes(): s for s in sets}.values())
            tokens, counts = np.unique(np.concatenate([*distinct, np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= COMMON_IN_BATCH
            n = int(often.sum())
            empty = pa.nulls(n, pa.int64())
            yield pa.RecordBatch.from_arrays([empty, empty, pa.array(counts[often]), *[empty] * len(SKETCHES), signed(tokens[often])], names=names)

    names = ["id", "node", "n", *SKETCHES, "common"]
    return docs.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def prefixes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Each distinct set's first tokens in the first order, and each token's place in it from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = shingle_sets([t or "" for t in batch.column("text").to_pylist()])
            own = {set_number(s): first_tokens(s, common, 2) for s in sets if len(s)}
            if own:
                nodes = np.repeat(np.array(list(own)), [len(t) for t in own.values()])
                places = np.concatenate([np.arange(len(t), dtype=np.int32) for t in own.values()])
                yield pa.RecordBatch.from_arrays(
                    [signed(np.concatenate(list(own.values()))), pa.array(nodes), pa.array(places)], names=["token", "node", "place"])

    return docs.mapInArrow(run, "token long, node long, place int")


def may_begin(a: str, b: str) -> Column:
    """Whether a shared token can be the first that two similar sets share: enough tokens must follow it in both.

    A link takes p / (100 + p) of |A| + |B| tokens in common.  Pairs of equal size
    thus meet in half as many first tokens as a set has to look for others by.
    """
    shared = PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n"))
    return ((100 + PERCENT) * (F.col(f"{a}.n") - F.col(f"{a}.place")) >= shared) & ((100 + PERCENT) * (F.col(f"{b}.n") - F.col(f"{b}.place")) >= shared)


def close(size_a: Column, size_b: Column, marks: list[tuple[Column, Column]]) -> Column:
    """Whether two sketches allow the similarity: |A△B| is at most (100 - p) / (100 + p) of |A| + |B|."""
    apart = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in marks), F.lit(0))
    return (100 + PERCENT) * apart <= (100 - PERCENT) * (size_a + size_b)


def may_link(a: str, b: str) -> Column:
    """Whether sizes and sketches allow the similarity."""
    size_a, size_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    marks = [(F.col(f"{a}.{s}"), F.col(f"{b}.{s}")) for s in SKETCHES]
    return (100 * F.least(size_a, size_b) >= PERCENT * F.greatest(size_a, size_b)) & close(size_a, size_b, marks)


def texts_of(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, common: np.ndarray, known: DataFrame | None = None) -> DataFrame:
    """The text, size, finer sketch and first tokens in the second order of each set in ``pairs``.

    Those in ``known`` are not read again.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if known is not None:
        wanted = wanted.join(known.select("node"), "node", "left_anti")
    wanted = written(nodes.join(wanted, "node").select("node", "id"), "wanted")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = shingle_sets([t or "" for t in batch.column("text").to_pylist()])
            other = [(first_tokens(s, common, 3) >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([set_number(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([sketch(s, FINE_SKETCH) for s in sets], pa.list_(pa.int64())), pa.array(other, pa.list_(pa.int32())),
                 batch.column("text")], names=["node", "found", "n", "fine", "other", "text"])

    texts = docs.join(small(wanted), "id").select("node", "text").mapInArrow(
        read, "node long, found long, n long, fine array<long>, other array<int>, text string")
    found = written(texts.where("node = found").drop("found"), "texts")
    return found if known is None else known.unionByName(found)


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose similarity reaches the threshold, both orders having let them pass."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                keep = []
                for x, y in zip(*(shingle_sets(part.column(c).to_pylist()) for c in ("x", "y"))):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = texts.select("node", "n", "fine", "other")
    marks = [(F.get("p.fine", F.lit(i)), F.get("q.fine", F.lit(i))) for i in range(FINE_SKETCH // 64)]
    passed = (
        pairs.join(sets.alias("p"), F.col("a") == F.col("p.node")).join(sets.alias("q"), F.col("b") == F.col("q.node"))
        .where(close(F.col("p.n"), F.col("q.n"), marks) & F.arrays_overlap("p.other", "q.other")).select("a", "b").distinct()
    )
    passed = small(written(passed, "passed"))
    side = lambda node, name: texts.select(F.col("node").alias(node), F.col("text").alias(name)).join(passed, node)
    both = side("a", "x").join(side("b", "y"), ["a", "b"]).select("a", "b", "x", "y")
    return both.mapInArrow(compare, "a long, b long").distinct()


def linked_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its key, ``n_shingles`` and ``component_id``.

    Two texts link when their sets of distinct five-word shingles have a Jaccard
    similarity of PERCENT or more.  A text of fewer words has its whole word
    sequence as one shingle; a null text or one without words has none and links
    with nothing.  ``component_id`` is the smallest key that links lead to, the
    row's own included.  Keys are integers and not null.
    """
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = written(profiles(docs), "profiles")
    often = rows.where("common is not null").groupBy("common").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "common").limit(MAX_COMMON)
    common = np.sort(np.array([r["common"] for r in often.select("common").toArrow().to_pylist()], np.int64).view(np.uint64))
    members = rows.where("common is null").drop("common")
    nodes = written(members.where("node != 0").groupBy("node", "n", *SKETCHES).agg(F.min("id").alias("id")), "nodes")

    by_token = Window.partitionBy("token").orderBy("node")
    holders = written(
        prefixes(docs, common).withColumn("first", F.first("node").over(by_token)).where("node != first"), "holders")
    stars = holders.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    slim = nodes.drop("id")
    near = (
        stars.join(slim.alias("p"), F.col("a") == F.col("p.node")).join(slim.alias("q"), F.col("b") == F.col("q.node"))
        .where(may_link("p", "q")).select("a", "b")
    )
    near = written(near, "pairs")
    texts = texts_of(near, docs, nodes, common)
    links = written(verified(near, texts), "links")

    roots = components(links)
    placed = (
        holders.groupBy("token", "node").agg(F.min("place").alias("place")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    open_tokens = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("token")
    rest = written(placed.join(open_tokens, "token").join(slim, "node"), "open-holders")
    more = (
        rest.alias("p").join(rest.alias("q"), (F.col("p.token") == F.col("q.token")) & (F.col("p.node") < F.col("q.node"))
                             & (F.col("p.root") != F.col("q.root")) & may_begin("p", "q") & may_link("p", "q"))
        .select(F.col("p.node").alias("a"), F.col("q.node").alias("b")).distinct()
    )
    more = written(more, "pairs")
    found = written(verified(more, texts_of(more, docs, nodes, common, texts)), "links")

    roots = components(links.unionByName(found))
    owned = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = owned.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = owned.join(lowest, "root").select(F.col("node").alias("class"), "component_id")
    return members.join(classes, F.col("node") == F.col("class"), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )

"""Approximate nearest neighbours by balanced posting lists.

Vectors are filed in lists under centroids.  The centroids come from a bounded
sample and are cut so that lists hold about equally many vectors; vectors near
a boundary are filed in several lists.  A graph of neighbouring centroids, held
in memory by every task, leads a vector to its centroids, and a query reads the
lists whose centroid is not much farther than the closest.  All vectors of
those lists are compared exactly.

Nearness is the largest inner product.  One more component gives all vectors the
same length, so that the nearest centroid is the one at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.llm.storage import written

#: Vectors that centroids are fitted on, at most, and vectors in a list, about.
SAMPLE, LIST = 50_000, 400
#: A centroid's links in the graph, and centroids that a search keeps.
LINKS, BEAM = 16, 64
#: A vector is filed under up to COPIES centroids within this ratio of its smallest distance.
COPIES, COPY_RATIO = 8, 1.1
#: A query reads the lists within this ratio of its smallest distance, but at least so many.
READ_RATIO, LEAST_LISTS = 1.15, 48
#: Larger lists, and larger sets of queries for one list, are dealt to several tasks.
VECTORS_PER_TASK, QUERIES_PER_TASK = 20_000, 2_000


@dataclass
class Centroids:
    """Unit centroids, the graph between them, the entries to it, and the greatest length of a vector."""

    points: np.ndarray
    graph: np.ndarray
    entries: np.ndarray
    longest: float

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Vectors of length 1 at most become unit vectors with one more component."""
        x = x / self.longest
        return np.column_stack([x, np.sqrt(np.clip(1 - (x * x).sum(axis=1), 0, None))]).astype(np.float32)

    def aim(self, x: np.ndarray) -> np.ndarray:
        """Queries as unit vectors without the component, so that the smallest angle is the largest inner product."""
        return np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))]).astype(np.float32)

    def search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest centroids of each unit vector, by best-first steps in the graph, and their distances."""
        width = min(BEAM, len(self.points))
        near, far = [], []
        for a in range(0, len(x), 500):
            part = x[a : a + 500]
            beam = np.broadcast_to(self.entries, (len(part), len(self.entries)))
            score = part @ self.points[self.entries].T
            top = -np.inf
            while True:
                order = np.argsort(-score, axis=1, kind="stable")[:, :width]
                beam, score = np.take_along_axis(beam, order, 1), np.take_along_axis(score, order, 1)
                if score.sum() <= top:
                    break
                top = score.sum() + 1e-6
                more = np.sort(np.concatenate([beam, self.graph[beam].reshape(len(part), -1)], axis=1), axis=1)
                again = np.concatenate([np.zeros((len(part), 1), bool), more[:, 1:] == more[:, :-1]], axis=1)
                score = np.einsum("nkd,nd->nk", self.points[more], part)
                score[again] = -np.inf
                beam = more
            near.append(beam)
            far.append(np.sqrt(np.clip(2 - 2 * score, 0, None)))
        return np.concatenate(near), np.concatenate(far)


def halves(x: np.ndarray, most: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Centres of parts of equal size: cut at the median between two far points until parts are small."""
    if len(x) <= most:
        return [x.mean(axis=0)]
    a = x[((x - x.mean(axis=0)) ** 2).sum(axis=1).argmax()]
    b = x[((x - a) ** 2).sum(axis=1).argmax()]
    side = x @ (a - b) + rng.random(len(x)) * 1e-6
    order = np.argsort(side)
    return halves(x[order[: len(x) // 2]], most, rng) + halves(x[order[len(x) // 2 :]], most, rng)


def fit(sample: np.ndarray, total: int, longest: float) -> Centroids:
    """Centroids for lists of about LIST vectors of ``total``, as far as the sample can tell them apart."""
    model = Centroids(np.zeros((1, sample.shape[1] + 1), np.float32), np.zeros((1, 1), int), np.zeros(1, int), longest)
    x = model.lift(sample)
    most = max(8, LIST * len(x) // max(total, 1))
    points = np.array(halves(x, most, np.random.default_rng(0)), np.float32)
    for _ in range(6):
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        own = np.concatenate([(x[a : a + 5000] @ points.T).argmax(axis=1) for a in range(0, len(x), 5000)])
        size = np.bincount(own, minlength=len(points))
        sums = np.zeros_like(points)
        np.add.at(sums, own, x)
        # an empty list takes over half of the fullest one
        for empty, full in zip(np.flatnonzero(size == 0), np.argsort(-size)):
            sums[empty] = x[own == full][::2].sum(axis=0)
        points = sums
    model.points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    near = np.argsort(-(model.points @ model.points.T), axis=1)[:, 1 : LINKS + 1]
    ring = (np.arange(len(points)) + 1) % len(points)  # every centroid can be reached
    model.graph = np.column_stack([near, ring])
    model.entries = np.unique(np.linspace(0, len(points) - 1, max(BEAM, int(len(points) ** 0.5))).astype(int))
    return model


def matrix(column: pa.ListArray) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def filed(vectors: DataFrame, model: Centroids, reading: bool) -> DataFrame:
    """A row for each list that a vector is filed in, or that a query reads, the closest as ``place`` 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            lists, far = model.search((model.aim if reading else model.lift)(matrix(batch.column("vector"))))
            place = np.broadcast_to(np.arange(lists.shape[1]), lists.shape)
            if reading:
                keep = (far <= READ_RATIO * far[:, :1]) | (place < LEAST_LISTS)
            else:
                keep = ((far <= COPY_RATIO * far[:, :1]) & (place < COPIES)) | (place == 0)
            row, _ = np.nonzero(keep)
            chosen = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [chosen.column("id"), chosen.column("vector"), pa.array(lists[keep], pa.int32()), pa.array(place[keep], pa.int32())],
                names=["id", "vector", "list", "place"])

    return vectors.mapInArrow(run, "id long, vector array<float>, list int, place int")


def compared(k: int):
    """For one list: each query's ``k`` nearest of its vectors, ties to the smaller id."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [], [], []
        if len(queries) and len(vectors):
            q, v = (matrix(t["vector"].combine_chunks()).astype(np.float64) for t in (queries, vectors))
            own, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
            for a in range(0, len(q), 100):
                rough = q[a : a + 100] @ v.T
                rough[own[a : a + 100, None] == ids[None, :]] = -np.inf
                for i, scores in enumerate(rough, a):
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least)) if least > -np.inf else scores > -np.inf))
                    exact = (v[near] * q[i]).sum(axis=1)  # the same sum for equal vectors, wherever they stand
                    best = np.lexsort((ids[near], -exact))[:k]
                    found[0].append(np.full(len(best), own[i]))
                    found[1].append(ids[near][best])
                    found[2].append(exact[best])
        flat = [np.concatenate(f) if f else [] for f in found]
        return pa.table([pa.array(flat[0], pa.int64()), pa.array(flat[1], pa.int64()), pa.array(flat[2], pa.float64())], names=["query_id", "found", "score"])

    return run


def search(vectors: DataFrame, queries: DataFrame, k: int, key: str, vector: str) -> DataFrame:
    """Each query's ``k`` nearest vectors but itself: query_id, rank (from 1), ``key`` and score.

    Scores are exact inner products in double precision.  Ties go to the
    smaller key.  With fewer vectors than ``k`` all are returned.  Vectors that
    are null, all zero, hold null or non-finite components, or have another
    number of components than most take no part.  Keys are integers.
    """
    spark = vectors.sparkSession
    names = dict(schema="query_id long, rank int, `%s` long, score double" % key)
    valid = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector")).where(
        F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("vector", lambda c: c != 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, c: s + c.cast("double") * c))
    sizes = valid(vectors).groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("total"), F.max(length).alias("longest"))
    usual = sizes.orderBy(F.desc("total"), "n").first()
    if usual is None:
        return spark.createDataFrame([], **names)
    ours = lambda df: valid(df).where(F.size("vector") == usual["n"])
    sample = ours(vectors).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    model = fit(matrix(sample["vector"].combine_chunks()), usual["total"], usual["longest"])

    postings = written(filed(ours(vectors), model, reading=False), "postings")
    readings = written(filed(ours(queries), model, reading=True), "readings")
    # one row per list at most, so this is as small as the centroids
    size = postings.groupBy("list").agg(F.ceil(F.count("*") / VECTORS_PER_TASK).cast("int").alias("parts"))
    asked = readings.groupBy("list").agg(F.ceil(F.count("*") / QUERIES_PER_TASK).cast("int").alias("turns"))
    plan = F.broadcast(size.join(asked, "list"))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = readings.join(plan, "list").withColumn("turn", dealt("turns")).withColumn("part", every("parts"))
    right = postings.join(plan, "list").withColumn("part", dealt("parts")).withColumn("turn", every("turns"))
    groups = [x.select("list", "part", "turn", "id", "vector").groupBy("list", "part", "turn") for x in (left, right)]
    found = groups[0].cogroup(groups[1]).applyInArrow(compared(k), "query_id long, found long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    ranked = found.dropDuplicates(["query_id", "found"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found").alias(key), "score")

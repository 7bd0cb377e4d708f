"""Align the tokens of two tokenizers over the bytes that both stand for.

All texts of a batch are laid end to end, and each tokenizer gives a sorted
list of the bytes where its tokens end.  Both lists are merged in lockstep:
texts are cut into stretches, and one array holds, for every stretch, a
pointer into either list.  A step moves each stretch's pointer with the earlier
end, or both where they agree, which is a cut; finished stretches drop out.  A
long text is many stretches, so the number of steps stays small.

Cuts part the tokens into groups that cover the same bytes, and each token of
the first tokenizer in a group is linked with each of the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.llm.columns import with_batch_columns
from plancast.llm.storage import small, written
from plancast.llm.vocabularies import Vocabulary, byte_level, pieces, repeated

#: Bytes of a stretch, and of the texts aligned at once.
STRETCH, PART = 1024, 2 << 20
#: A group with more links than this is counted by distinct tokens.
LARGE = 4096


def cuts(a: np.ndarray, b: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that both hold; ``borders`` begin and end the stretches."""
    edges_a, edges_b = np.searchsorted(a, borders, side="right"), np.searchsorted(b, borders, side="right")
    state = np.stack([edges_a[:-1], edges_b[:-1]])
    stop = np.stack([edges_a[1:], edges_b[1:]])
    found = []
    while True:
        alive = (state < stop).all(axis=0)
        if not alive.all():
            state, stop = state[:, alive], stop[:, alive]
        if not state.shape[1]:
            break
        end_a, end_b = a[state[0]], b[state[1]]
        same = end_a == end_b
        if same.any():
            found.append(state[:, same])
        state = state + np.stack([end_a <= end_b, end_b <= end_a])
    both = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    both.sort(axis=1)  # cuts come in the same order in both lists
    return both[0], both[1]


class Side:
    """One tokenizer's tokens of all texts of a batch."""

    def __init__(self, vocab: Vocabulary, texts: list[str]):
        self.vocab = vocab
        self.ids, self.counts = vocab.ids(texts)

    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, and how many each text has."""
        lengths = self.vocab.lengths[self.ids]
        ends = np.append(0, lengths.cumsum())
        return self.vocab.bytes[repeated(self.vocab.offsets[self.ids], lengths)], np.diff(ends[np.append(0, self.counts.cumsum())])

    def keep(self, texts: np.ndarray) -> None:
        """Take the tokens of the other texts away."""
        self.ids = self.ids[np.repeat(texts, self.counts)]
        self.counts = np.where(texts, self.counts, 0)


def wrong(side: Side, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Texts whose bytes differ from those of the tokens."""
    spelled, lengths = side.spelling()
    bad = lengths != sizes
    same = ~bad
    text = np.repeat(np.arange(len(sizes)), sizes)[np.repeat(same, sizes)]
    bad[text[data[np.repeat(same, sizes)] != spelled[np.repeat(same, lengths)]]] = True
    return bad


class Speller:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.second = 2 * a.tokens
        self.parts = [f"{i}{mark}" for i in range(a.tokens) for mark in ",|"] + [f"{i}{mark}" for i in range(b.tokens) for mark in ",;"]

    def spell(self, a: Side, b: Side, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        codes_a, codes_b = 2 * a.ids, 2 * b.ids + self.second
        codes_a[last_a] += 1
        codes_b[last_b] += 1
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        out = np.empty(len(codes_a) + len(codes_b), np.int64)
        out[np.arange(len(codes_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = codes_a
        out[np.arange(len(codes_b)) + np.repeat(last_a + 1, sizes_b)] = codes_b
        parts, texts, done = self.parts, [], 0
        for end in (a.counts + b.counts).cumsum().tolist():
            texts.append("".join([parts[c] for c in out[done:end].tolist()])[:-1])
            done = end
        return texts


def link_counts(a: Side, b: Side, text: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, ids and number of links of each linked pair of ids, in order of texts; ``text`` is that of each group."""
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    links = sizes_a * sizes_b
    usual = links <= LARGE
    token_a = repeated((last_a + 1 - sizes_a)[usual], sizes_a[usual])
    width = np.repeat(sizes_b[usual], sizes_a[usual])
    token_b = repeated(np.repeat((last_b + 1 - sizes_b)[usual], sizes_a[usual]), width)
    pair = (np.repeat(text[usual], links[usual]) * a.vocab.tokens + np.repeat(a.ids[token_a], width)) * b.vocab.tokens + b.ids[token_b]
    pair, count = np.unique(pair, return_counts=True)
    for g in np.flatnonzero(~usual).tolist():
        ids_a, times_a = np.unique(a.ids[last_a[g] + 1 - sizes_a[g] : last_a[g] + 1], return_counts=True)
        ids_b, times_b = np.unique(b.ids[last_b[g] + 1 - sizes_b[g] : last_b[g] + 1], return_counts=True)
        pair = np.concatenate([pair, ((text[g] * a.vocab.tokens + ids_a)[:, None] * b.vocab.tokens + ids_b).ravel()])
        count = np.concatenate([count, (times_a[:, None] * times_b).ravel()])
    if not usual.all():
        pair, place = np.unique(pair, return_inverse=True)
        count = np.bincount(place, count).astype(np.int64)
    rest, id_b = np.divmod(pair, b.vocab.tokens)
    return *np.divmod(rest, a.vocab.tokens), id_b, count


FIELDS = [
    T.StructField("n_a", T.LongType()),
    T.StructField("n_b", T.LongType()),
    T.StructField("n_groups", T.LongType()),
    T.StructField("n_links", T.LongType()),
    T.StructField("groups", T.StringType()),
    T.StructField("links", T.ArrayType(T.StructType([T.StructField(f, T.IntegerType()) for f in ("a", "b", "n")]))),
]


def align(df: DataFrame, bytes_file: str, pieces_file: bytes, text: str = "text") -> DataFrame:
    """``df`` with the aligned tokens of column ``text``, after a leading space, by two tokenizers.

    ``bytes_file`` and ``pieces_file`` are the contents of a byte-level
    tokenizer's JSON file and of a word-piece model.  Special tokens in a text
    are plain text.  Added columns: the numbers ``n_a`` and ``n_b`` of tokens,
    ``n_groups`` and ``n_links``; ``groups``, the token ids of each group as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, each linked pair of ids with its number
    of links.  Texts that are null, empty or not spelled out by either
    tokenizer's tokens have no tokens, groups or links.  Old columns with these
    names are replaced; repeated rows stay.
    """

    def make():
        first, second = byte_level(bytes_file), pieces(pieces_file)
        speller = Speller(first, second)

        def run(column: pa.Array) -> list[pa.Array]:
            texts = [" " + t if t else "" for t in column.to_pylist()]
            a, b = Side(first, texts), Side(second, texts)
            data = [t.encode() for t in texts]
            sizes = np.fromiter(map(len, data), np.int64, len(data))
            flat = np.frombuffer(b"".join(data), np.uint8)
            good = ~(wrong(a, flat, sizes) | wrong(b, flat, sizes))
            a.keep(good)
            b.keep(good)
            ends_a, ends_b = first.lengths[a.ids].cumsum(), second.lengths[b.ids].cumsum()
            edges = np.where(good, sizes, 0).cumsum()
            total = int(edges[-1]) if len(edges) else 0
            last_a, last_b = cuts(ends_a, ends_b, np.union1d(np.append(0, edges), np.arange(0, total, STRETCH)))
            group = np.searchsorted(edges, ends_a[last_a])
            text_of, id_a, id_b, count = link_counts(a, b, group, last_a, last_b)
            links = np.diff(last_a, prepend=-1) * np.diff(last_b, prepend=-1)
            n_links = np.zeros(len(texts), np.int64)
            np.add.at(n_links, group, links)
            starts = np.append(0, np.bincount(text_of, minlength=len(texts)).cumsum()).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (id_a, id_b, count)], names=["a", "b", "n"])
            return [
                pa.array(a.counts), pa.array(b.counts), pa.array(np.bincount(group, minlength=len(texts))), pa.array(n_links),
                pa.array(speller.spell(a, b, last_a, last_b), pa.string()), pa.ListArray.from_arrays(pa.array(starts), pairs),
            ]

        return run

    return with_batch_columns(df, text, FIELDS, make, PART)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids ``a`` and ``b`` the number of ``documents`` that link it, and whether
    no other pair of that ``a`` has more (``best``)."""
    found = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy("a"))  # of one id there are at most as many rows as the other vocabulary has ids
    return found.withColumn("best", F.col("documents") == most)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with how common they are in all of it: ``n_best``, the links whose pair
    no other pair of their first id outdoes in documents, and ``count_sum``, the sum of documents over all links.

    ``aligned`` is read twice, so it should be written first.  Rows without links get zeros.
    """
    counts = written(pair_counts(aligned), "pair-counts")
    kept = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    links = aligned.withColumn("_row", F.monotonically_increasing_id()).select("_row", *kept, F.explode_outer("links").alias("_l"))
    rated = links.select("*", F.col("_l.a").alias("_a"), F.col("_l.b").alias("_b")).join(
        small(counts.select(F.col("a").alias("_a"), F.col("b").alias("_b"), "documents", "best")), ["_a", "_b"], "left")
    times = F.col("_l.n").cast("long")
    return rated.groupBy("_row", *kept).agg(
        F.coalesce(F.sum(F.when(F.col("best"), times)), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(times * F.col("documents")), F.lit(0)).alias("count_sum"),
    ).drop("_row")

"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the words
that set toxic text apart.  A window of text that compresses clearly better
with the toxic dictionary at hand resembles toxic text.  A text's score comes
from its best window and from the gain over all windows, calibrated on labelled
texts that the dictionaries have not seen.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.llm.columns import with_batch_columns

WORD = re.compile(r"[^\W\d_]+")
#: Words in a window.
WINDOW = 10
#: A fit reads at most so many labelled texts of each class.
MAX_TOXIC, MAX_ORDINARY = 3_000, 6_000
DICTIONARY_BYTES = 65_536
#: Lower levels miss matches in a dictionary, depending on where its trainer happens to put a word.
LEVEL = 9
#: Least standard score of a word's share of toxic over ordinary texts.
DISTINCT = 6.0


@dataclass
class Model:
    """Dictionaries and calibration; ``weights`` belong to bias, best window and mean gain."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: list[float] = field(default_factory=lambda: [-3.0, 0.0, 0.0])


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    book = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    book.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=book, write_content_size=False, write_dict_id=False)


def gains(texts: list[str], model: Model) -> np.ndarray:
    """For each text its largest window gain in bytes and its gains' sum over the root of their number."""
    out = np.zeros((len(texts), 2))
    if not model.toxic:
        return out
    plain, other = compressor(model.ordinary).compress, compressor(model.toxic + model.ordinary).compress
    for i, text in enumerate(texts):
        words = WORD.findall(text.lower())
        best = total = n = 0
        for a in range(0, len(words), WINDOW):
            window = f" {' '.join(words[a : a + WINDOW])} ".encode()
            gain = len(plain(window)) - len(other(window))
            n += 1
            if gain > 0:
                total += gain
                best = max(best, gain)
        out[i] = best, total / math.sqrt(n or 1)
    return out


def scores(texts: list[str], model: Model) -> np.ndarray:
    bias, *weights = model.weights
    return 1 / (1 + np.exp(-np.clip(bias + np.log1p(gains(texts, model)) @ np.array(weights), -30, 30)))


def without_copies(texts: list[str]) -> list[str]:
    """One text of each group of near copies, so that copies don't make a word look common."""
    kept, seen = [], set()
    for text in texts:
        words = WORD.findall(text.lower())
        digests = sorted({zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))})
        keys = {digests[0], digests[-1], min(digests, key=lambda d: d * 2654435761 % 2**32)}
        if not keys & seen:
            kept.append(text)
        seen |= keys
    return kept


def fit(toxic: list[str], ordinary: list[str]) -> Model:
    """Train both dictionaries on three quarters of the texts and calibrate on the rest."""
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    if len(toxic) < 4 or len(ordinary) < 4:
        return Model()
    learn = [t for i, t in enumerate(toxic) if i % 4], [t for i, t in enumerate(ordinary) if i % 4]
    counts = [Counter(w for t in texts for w in set(WORD.findall(t.lower()))) for texts in learn]
    n, m = map(len, learn)

    def standard_score(word: str) -> float:
        a, b = counts[0][word], counts[1][word]
        share = (a + b) / (n + m)
        return (a / n - b / m) / math.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)

    marked = {w: s for w in counts[0] if counts[0][w] >= 3 and (s := standard_score(w)) >= DISTINCT}
    if not marked:
        return Model()
    pieces = [
        text[i : i + 200].encode()
        for text in (" ".join(WORD.findall(t.lower())) for t in learn[1])
        for i in range(0, len(text), 200)
    ]
    pick = np.random.default_rng(0).permutation(len(pieces))[:60_000]
    base = trained([pieces[i] for i in pick], DICTIONARY_BYTES)
    own = [f" {' '.join(w for w in WORD.findall(t.lower()) if w in marked)} ".encode() for t in learn[0]]
    # the strongest words come last, where matches cost least
    words = f" {' '.join(sorted(marked, key=marked.get))} ".encode()[-DICTIONARY_BYTES // 4 :]
    model = Model(base, trained([o for o in own if len(o) > 8], DICTIONARY_BYTES // 8) + words)
    held = toxic[::4], ordinary[::4]
    x = np.log1p(np.vstack([gains(texts, model) for texts in held]))
    y = np.repeat([1.0, 0.0], [len(held[0]), len(held[1])])
    model.weights = logistic(x, y)
    return model


def trained(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Bias and weights of a lightly regularised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.diag([0.01, *[0.1] * (len(w) - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w.tolist()


def fit_on(docs: DataFrame, labels: DataFrame, key: str, text: str = "text", label: str = "toxic") -> Model:
    """Fit on the texts of ``docs`` that ``labels`` marks with 1 or 0.

    At most MAX_TOXIC and MAX_ORDINARY keys are picked, in the order of a hash,
    so the rows that meet the documents and the number of texts that reach the
    driver are bounded; each text is read whole, as it is when scored.  Rows
    with a null label or text are not used.
    """
    texts = {}
    for value, most in ((1, MAX_TOXIC), (0, MAX_ORDINARY)):
        picked = (
            labels.where(F.col(label) == value).select(F.col(key).alias("_key")).distinct()
            .orderBy(F.xxhash64("_key"), "_key").limit(most)
        )
        found = docs.where(F.col(text).isNotNull()).join(F.broadcast(picked), F.col(key) == F.col("_key"), "left_semi")
        rows = found.select(F.xxhash64(key).alias("h"), F.col(text).alias("t")).toArrow()
        texts[value] = [t for _, t in sorted(zip(rows["h"].to_pylist(), rows["t"].to_pylist()))][:most]
    return fit(texts[1], texts[0])


def score(df: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``df`` with the toxicity of the whole of column ``text``, from 0 to 1.

    Null and empty texts get the score of a text without any toxic window, as
    all texts do if the model saw too few labels.  Repeated rows are kept; other
    columns pass through; an old column ``out`` is replaced.
    """

    def make():
        return lambda column: [pa.array(scores([t or "" for t in column.to_pylist()], model), pa.float64())]

    return with_batch_columns(df, text, [T.StructField(out, T.DoubleType())], make)

"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM reads a page's blocks in order, each as a vector of the
elements around it and of its hashed words, and labels every block with the
whole page in view.  It learns from page layouts that are composed here, so
that every block's label is known.
"""

from __future__ import annotations

import functools
import random
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.llm.columns import with_batch_columns
from plancast.llm.html_blocks import Block, Place, blocks, nested

PATH, WORDS, HIDDEN = 128, 32, 16
INPUTS = PATH + WORDS + 4
#: Pages composed for training, and passes over them.
TRAINING_PAGES, EPOCHS = 1_200, 14
#: Words that training pages are written with.  Only their hashes count, and these meet every place of a word vector.
FILLER = [f"word{i}" for i in range(1000)]


@functools.lru_cache(maxsize=20_000)
def names_vector(names: str) -> np.ndarray:
    """Hashed name of an element, its classes and their first letters."""
    v = np.zeros(PATH, np.float32)
    element, *own = re.findall(r"[a-z]+|\d+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()) or ["?"]
    for key in {f"<{element}", *own, *(w[:5] + "~" for w in own)}:
        digest = zlib.crc32(key.encode())
        v[digest % PATH] += 1 if digest & 1 << 20 else -1
    return v


def path_vector(place: Place | None) -> np.ndarray:
    """Sum over all elements around a block, where the innermost three weigh more.

    A place keeps its sum, so each element is added once for all blocks inside it.
    """
    fresh, near, at = [], np.zeros(PATH, np.float32), place
    while at and at.total is None:
        fresh.append(at)
        at = at.around
    total = at.total if at else near
    for p in reversed(fresh):
        total = p.total = total + names_vector(p.names)
    for _ in range(3):
        if place:
            near = near + names_vector(place.names)
            place = place.around
    return 0.7 * total + 0.3 * near


def word_vectors(texts: list[str]) -> np.ndarray:
    """For each text the hashes of all its words, over their number."""
    words = [t.lower().encode(errors="replace").split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    digests = np.fromiter((zlib.crc32(w) for own in words for w in own), np.int64, sizes.sum())
    places = np.repeat(np.arange(len(texts)), sizes) * WORDS + digests % WORDS
    sums = np.bincount(places, np.where(digests & 1 << 20, 1, -1), len(texts) * WORDS)
    return sums.reshape(-1, WORDS) / (sizes[:, None] + 4)


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block: path, hashed words, length, links and place in the page."""
    x = np.zeros((len(page), INPUTS), np.float32)
    if page:
        x[:, PATH : PATH + WORDS] = word_vectors([b.text for b in page])
    for i, b in enumerate(page):
        x[i, :PATH] = path_vector(b.place)
        x[i, -4:] = np.log1p(len(b.text)) / 5 - 0.5, b.links, i / len(page), b.text[-1:] in ".!?"
    return x


@dataclass
class Labeller:
    """Weights of the forward and backward LSTM and of the output."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Probabilities for padded sequences: ``x`` is time × pages × inputs, ``mask`` 1 where a block is."""
        states, memory = [], []
        for side in "fb":
            wx, wh, b = (self.weights[f"{side}_{n}"] for n in ("x", "h", "b"))
            order = range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
            inputs = x @ wx + b
            h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
            out, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
            for t in order:
                z = inputs[t] + h @ wh
                gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
                i, f, o = np.split(gates, 3, axis=1)
                g = np.tanh(z[:, 3 * HIDDEN :])
                m = mask[t][:, None]
                new = f * c + i * g
                squashed = np.tanh(new)
                if keep:
                    steps.append((t, i, f, o, g, c, h, squashed, m))
                c, h = m * new + (1 - m) * c, m * o * squashed + (1 - m) * h
                out[t] = h
            states.append(out)
            memory.append(steps)
        both = np.concatenate(states, axis=2)
        p = 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"])))
        return (p, both, memory) if keep else p

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by back-propagation through time."""
        p, both, memory = self.forward(x, mask, keep=True)
        error = ((p - y) * mask / mask.sum()).astype(np.float32)
        grads = {"out": np.einsum("tnk,tn->k", both, error), "bias": error.sum(keepdims=True).reshape(1)}
        back = error[:, :, None] * self.weights["out"]
        for k, side in enumerate("fb"):
            wh = self.weights[f"{side}_h"]
            dz_all, gh = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(wh)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, i, f, o, g, c, h, squashed, m in reversed(memory[k]):
                dh = dh + back[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                live = dh * m
                inner = dc * m + live * o * (1 - squashed**2)
                dz = np.concatenate(
                    [inner * g * i * (1 - i), inner * c * f * (1 - f), live * squashed * o * (1 - o), inner * i * (1 - g**2)], axis=1)
                dz_all[t] = dz
                gh += h.T @ dz
                dh, dc = dz @ wh.T + dh * (1 - m), inner * f + dc * (1 - m)
            flat = dz_all.reshape(-1, 4 * HIDDEN)
            grads |= {f"{side}_x": x.reshape(-1, INPUTS).T @ flat, f"{side}_h": gh, f"{side}_b": flat.sum(axis=0)}
        return grads

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page which blocks are main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # pages of similar length together, at most 20,000 blocks at once unless one page has more
            n = 1
            while n < len(order) and len(pages[order[n]]) * (n + 1) <= 20_000:
                n += 1
            part, order = order[:n], order[n:]
            p = self.forward(*padded([pages[i] for i in part]))
            for k, i in enumerate(part):
                out[i] = p[: len(pages[i]), k] >= 0.5
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


#: Containers of main text and of the rest, as pages commonly name them; layouts for training are composed of these.
MAIN = """article|main|div class=content|div id=main-content|div class=article-body|div class=post-content|section class=story
div class=entry-content|div id=article|div class=text|section|div class=story-body|td class=content
div class=post|div class=entry|div id=main|div class=page-content|div class=blog-post|div class=body|div id=story|div|div""".replace("\n", "|").split("|")
AROUND = """nav|nav class=main-menu|div class=menu|ul class=navigation|div id=navbar|header|div class=header|div id=top-bar|div class=breadcrumbs
footer|div class=footer|div id=site-footer|div class=copyright|aside|aside class=sidebar|div class=sidebar|div id=right-column|div class=widget
div class=ad|div class=advert|div class=ads|div class=advertisement|div class=banner|div class=sponsored|div class=promo|div class=promotion
div class=cookie-notice|div class=cookies|div id=consent|div class=notice|div class=alert|div class=popup|div class=modal|div class=disclaimer
form|form class=search|div class=newsletter|form class=subscribe|div class=signup|div class=login
section class=comments|div id=comments|div class=comment-list|ol class=commentlist|div class=reader-comments|div class=discussion|div class=replies
div class=related|div class=recommended|div class=share|div class=social|div class=tags|div class=pagination|div class=toolbar|div role=navigation
div role=complementary|div role=banner|div role=contentinfo""".replace("\n", "|").split("|")
TEXT = ["p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "div", "td"]


def compose(words: list[str], rng: random.Random) -> tuple[list[Block], list[int]]:
    """An invented page layout: its blocks, and for each whether it is main text."""
    page: list[Block] = []
    labels: list[int] = []
    shell = ("html", "body", *(["div class=page"] if rng.random() < 0.3 else []), *(["div id=wrapper"] if rng.random() < 0.2 else []))

    def say(low: int, high: int) -> str:
        return " ".join(rng.choice(words) for _ in range(int(low * (high / low) ** rng.random()))) + rng.choice(["", "."])

    def put(path: tuple[str, ...], main: int, text: str, links: float = 0.0) -> None:
        page.append(Block(text, nested(p.replace("class=", "").replace("id=", "").replace("role=", "") for p in path), links))
        labels.append(main)

    def rest(path: tuple[str, ...]) -> None:
        box = rng.choice(AROUND)
        inner = ("article class=comment",) if "comment" in box and rng.random() < 0.4 else ()
        for _ in range(rng.choice([1, 1, 1, 2, 3, 6, 8])):
            kind = rng.choice([(), ("ul", "li"), ("ul", "li"), ("p",), ("p",), ("div",), ("h1",), ("h3",), ("button",), ("label",)])
            put((*path, box, *inner, *kind), 0, say(1, 60 if inner or "comment" in box else 25), rng.choice([0.0, 0.0, 1.0]))

    if rng.random() < 0.8:
        put(("html", "head", "title"), 0, say(2, 15))
    for _ in range(rng.randrange(5)):
        rest(shell)
    box = (*shell, *(["main"] if rng.random() < 0.3 else []), rng.choice(MAIN))
    if rng.random() < 0.8:
        put((*box, *(["header"] if rng.random() < 0.15 else []), "h1"), 1, say(2, 30))
    for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 12, 20])):
        if rng.random() < 0.06:
            rest(box)
        kind = rng.choice(TEXT)
        put((*box, *(["ul"] if kind == "li" else []), kind), 1, say(1, 200), rng.choice([0.0, 0.0, 0.0, 0.1, 0.5]))
    for _ in range(rng.randrange(5)):
        rest(shell if rng.random() < 0.8 else box)
    return page, labels


def train(words: list[str] = FILLER, seed: int = 0) -> Labeller:
    """Learn from pages composed of ``words`` by Adam, with steps that shrink; the same seed gives the same model."""
    rng, noise = random.Random(seed), np.random.default_rng(seed)
    made = sorted((compose(words, rng) for _ in range(TRAINING_PAGES)), key=lambda made: len(made[0]))
    made = [(vectors(page), np.array(labels, np.float32)) for page, labels in made if page]
    shape = lambda *s: (noise.standard_normal(s) * 0.1).astype(np.float32)
    weights = {"out": shape(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for side in "fb":
        weights |= {f"{side}_x": shape(INPUTS, 4 * HIDDEN), f"{side}_h": shape(HIDDEN, 4 * HIDDEN), f"{side}_b": np.zeros(4 * HIDDEN, np.float32)}
    model = Labeller(weights)
    batches = []
    for a in range(0, len(made), 32):
        x, mask = padded([v for v, _ in made[a : a + 32]])
        y = np.zeros_like(mask)
        for k, (_, labels) in enumerate(made[a : a + 32]):
            y[: len(labels), k] = labels
        batches.append((x, mask, y))
    mean, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        for k in noise.permutation(len(batches)):
            step += 1
            rate = 0.01 * (1 - step / (EPOCHS * len(batches) + 1))
            for name, g in model.gradients(*batches[k]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g**2
                weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
    return model


def extract(df: DataFrame, model: Labeller, html: str = "html", out: str = "main_text") -> DataFrame:
    """``df`` with the main text of the whole of column ``html``: its main blocks, joined by spaces.

    Character references are decoded and white space inside a block becomes one
    space.  A null or empty page, or one without main text, gives an empty text.
    Repeated rows are kept, other columns pass through, and an old column
    ``out`` is replaced.
    """

    def make():
        def run(column: pa.Array) -> list[pa.Array]:
            texts = []
            for a in range(0, len(column), 1000):
                pages = [blocks(p or "") for p in column.slice(a, 1000).to_pylist()]
                for page, main in zip(pages, model.label([vectors(p) for p in pages])):
                    texts.append(" ".join(b.text for b, keep in zip(page, main) if keep))
            return [pa.array(texts, pa.string())]

        return run

    return with_batch_columns(df, html, [T.StructField(out, T.StringType())], make)

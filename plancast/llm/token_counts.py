"""Token counts from a BPE tokenizer compiled to a finite-state transducer.

To count tokens nothing has to be merged.  Reading a word symbol by symbol, the
last token of the BPE encoding of what was read so far depends only on which
tokens may still be unfinished and on the tokens before those.  That is a
state.  Each transition carries the number of tokens that it adds, so a word's
count is a sum along its path.  States are compiled when a word first needs
them and kept for all later words.

White space brings the transducer back to its start.  So what a chunk of text
does to the state is known without its left context, but for the word that it
begins in: the chunk's map is its head, the count between, and its tail.  Maps
of neighbouring chunks compose, and a tree of compositions gives the count of a
text of any length from chunks of bounded size.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plancast.llm import pretokens
from plancast.llm.columns import with_batch_columns

#: Code points in a chunk.
CHUNK = 65_536
#: White space at which chunks may be cut apart.
BREAK = re.compile(r"[ \t\n\r]")
#: Compiled states are thrown away beyond this number, which bounds their memory.
MAX_STATES = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Transducer:
    """Counts the tokens of a word, given as bytes."""

    def __init__(self, merges: list[tuple[str, str]], end: str):
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        #: the last symbol of a word carries the end mark; it is one symbol, here a character of its own
        self.end, self.mark = end, "\0"
        spelled = [t.replace(end, self.mark) for pair in merges for t in ["".join(pair)]]
        self.tokens = {*spelled, *self.symbols, *(s + self.mark for s in self.symbols)}
        self.prefixes = {t[:i] for t in self.tokens for i in range(len(t.removesuffix(self.mark)))}
        self.pairs = {(a.replace(end, self.mark), b.replace(end, self.mark)): r for (a, b), r in self.rank.items()}
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.numbers = {("", (("", 0),)): 0}
        self.states = [("", (("", 0),))]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]
        self.finals: list[dict[int, int]] = [{}]

    def merge(self, parts: list[str]) -> list[str]:
        """Plain BPE: merge the first pair of lowest rank until none is left."""
        while len(parts) > 1:
            rank, at = min((self.pairs.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def parts(self, text: str) -> list[str]:
        return [*text[:-2], text[-2:]] if text[-1] == self.mark else list(text)

    def stand_together(self, left: str, right: str) -> bool:
        """Whether BPE leaves these two tokens as they are, side by side."""
        known = self.adjacent.get((left, right))
        if known is None:
            known = self.merge(self.parts(left + right)) == [left, right]
            if len(self.adjacent) > 4 * MAX_STATES:
                self.adjacent.clear()
            self.adjacent[left, right] = known
        return known

    def last_token(self, state: int, symbol: str) -> tuple[str, int]:
        """The last token after reading ``symbol``, and the tokens added."""
        open_text, before = self.states[state]
        for start, (left, count) in self.open_positions(open_text, before):
            token = open_text[start:] + symbol
            if token in self.tokens and (not left or self.stand_together(left, token)):
                return token, count + 1
        raise ValueError(f"the vocabulary has no encoding that ends in {symbol!r}")

    def open_positions(self, open_text: str, before: tuple) -> list[tuple[int, tuple[str, int]]]:
        return list(zip((i for i in range(len(open_text) + 1) if open_text[i:] in self.prefixes), before))

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Compile the transition for a byte that doesn't end the word."""
        symbol = self.symbols[byte]
        token, added = self.last_token(state, symbol)
        open_text, before = self.states[state]
        still = [(i, (left, n - added)) for i, (left, n) in self.open_positions(open_text, before) if open_text[i:] + symbol in self.prefixes]
        key = (open_text[still[0][0] :] + symbol if still else "", (*(entry for _, entry in still), (token, 0)))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            self.steps.append({})
            self.finals.append({})
        self.steps[state][byte] = number, added
        return number, added

    def final(self, state: int, byte: int) -> int:
        """Compile the output for a byte that ends the word."""
        added = self.last_token(state, self.symbols[byte] + self.mark)[1]
        self.finals[state][byte] = added
        return added

    def count(self, word: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self.reset()
        state = total = 0
        steps = self.steps
        for byte in word[:-1]:
            state, added = steps[state].get(byte) or self.step(state, byte)
            total += added
        return total + (self.finals[state].get(word[-1]) or self.final(state, word[-1]))


@dataclass
class Tokenizer:
    transducer: Transducer
    special: re.Pattern | None


@functools.lru_cache(maxsize=2)
def compile_tokenizer(content: str) -> Tokenizer:
    """Compile the JSON of a lower-casing byte-level BPE tokenizer with word ends."""
    spec = json.loads(content)
    model = spec["model"]
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    special = "|".join(re.escape(t["content"]) for t in spec["added_tokens"])
    return Tokenizer(Transducer(merges, model["end_of_word_suffix"]), re.compile(special) if special else None)


def normalise(text: str) -> str:
    """Composed characters in lower case, each character by itself (no final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@dataclass
class ChunkMap:
    """What a chunk does: the pieces of words at its edges and the tokens between.

    ``tail`` is None when the chunk has no white space, so that one word may run
    through it; ``head`` is then the whole chunk.
    """

    head: str
    tokens: int
    tail: str | None


def compose(maps: list[ChunkMap], count) -> ChunkMap:
    """One map for neighbouring chunks, joined in pairs level by level.

    ``count`` gives the numbers of tokens of a list of texts, so that all joints
    of a level are counted at once.
    """
    while len(maps) > 1:
        pairs = list(zip(maps[::2], maps[1::2]))
        joints = [(a.tail or "") + b.head if a.tail is not None and b.tail is not None else "" for a, b in pairs]
        joined = [
            ChunkMap(a.head + b.head, 0, b.tail) if a.tail is None and b.tail is None
            else ChunkMap(a.head + b.head, b.tokens, b.tail) if a.tail is None
            else ChunkMap(a.head, a.tokens, a.tail + b.head) if b.tail is None
            else ChunkMap(a.head, a.tokens + b.tokens + n, b.tail)
            for (a, b), n in zip(pairs, count(joints))
        ]
        maps = joined + maps[2 * len(pairs) :]
    return maps[0]


def chunk_map(chunk: str) -> tuple[ChunkMap, str]:
    """A chunk's map without its count, and the text to count for it."""
    first = BREAK.search(chunk)
    if not first:
        return ChunkMap(chunk, 0, None), ""
    last = len(chunk) - 1 - BREAK.search(chunk[::-1]).start()
    return ChunkMap(chunk[: first.start()], 0, chunk[last + 1 :]), chunk[first.start() : last]


def count_texts(texts: list[str], tokenizer: Tokenizer, chunk: int = CHUNK) -> list[int]:
    """The number of tokens of every text."""

    def count(parts: list[str]) -> np.ndarray:
        words = pretokens.split(parts, join_space=False)
        sizes = np.fromiter((tokenizer.transducer.count(w.encode("utf-8", "replace")) for w in words.distinct), np.int64, len(words.distinct))
        sums = np.concatenate([[0], sizes[words.each].cumsum()]) if len(words.each) else np.zeros(1, np.int64)
        return np.diff(sums[words.ends], prepend=0)

    totals, maps, middles, owners = [0] * len(texts), [], [], []
    for i, text in enumerate(texts):
        pieces = [text]
        if tokenizer.special and tokenizer.special.search(text):
            pieces = tokenizer.special.split(text)
            totals[i] = len(pieces) - 1
        for piece in map(normalise, pieces):
            own = [chunk_map(piece[a : a + chunk]) for a in range(0, len(piece), chunk)]
            if own:
                owners.append((i, len(maps), len(maps) + len(own)))
                maps += [m for m, _ in own]
                middles += [middle for _, middle in own]
    for m, n in zip(maps, count(middles).tolist()):
        m.tokens = n
    whole = [compose(maps[a:b], count) if b - a > 1 else maps[a] for _, a, b in owners]
    edges = count([m.head for m in whole] + [m.tail or "" for m in whole]).tolist()
    for (i, _, _), m, head, tail in zip(owners, whole, edges, edges[len(whole) :]):
        totals[i] += head + m.tokens + tail
    return totals


def count_tokens(
    df: DataFrame, tokenizer: str, text: str = "text", tokens: str = "n_tokens", chunk: int = CHUNK
) -> DataFrame:
    """``df`` with the number of tokens of column ``text`` in column ``tokens``.

    ``tokenizer`` is the JSON of a lower-casing byte-level BPE tokenizer with
    word ends.  Texts are counted whole; the names of special tokens inside a
    text count as one token each; none are added around it.  A null or empty
    text has 0 tokens.  Repeated rows are kept; other columns pass through; an
    old column ``tokens`` is replaced.
    """

    def make():
        compiled = compile_tokenizer(tokenizer)
        return lambda column: [pa.array(count_texts([t or "" for t in column.to_pylist()], compiled, chunk), pa.int64())]

    return with_batch_columns(df, text, [T.StructField(tokens, T.LongType())], make)

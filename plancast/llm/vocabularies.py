"""Token ids of whole texts from the tokenizer libraries, with the bytes that each token stands for."""

from __future__ import annotations

import functools
import itertools
import json
import re

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters stand for themselves, the other bytes for characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def repeated(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(int(sizes.sum()))


def flat(found: list) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists, one after another, and how many each has."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(itertools.chain.from_iterable(found), np.int64, int(sizes.sum())), sizes


class Vocabulary:
    """The bytes of every token of a tokenizer, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = len(tokens)
        self.lengths = np.fromiter(map(len, tokens), np.int64, self.tokens)
        self.offsets = self.lengths.cumsum() - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, text after text, and how many each text has."""
        raise NotImplementedError


class ByteLevel(Vocabulary):
    """A byte-level tokenizer, from the content of its JSON file.

    With ``special``, strings of special tokens in a text become those tokens.
    """

    def __init__(self, content: str, special: bool = False):
        spec, alphabet = json.loads(content), byte_alphabet()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        tokens = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            tokens[i] = token
        super().__init__(tokens)
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.allowed = set(added) if special else set()
        self.slow = Tokenizer.from_str(content)
        self.slow.encode_special_tokens = not special

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:  # the pattern engine gives up on white space of hundreds of thousands of characters
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode(t) for t in texts]
        return np.concatenate([np.zeros(0, np.int64), *found]), np.fromiter(map(len, found), np.int64, len(found))


class Pieces(Vocabulary):
    """A tokenizer of word pieces with byte fallback, from the content of its model file.

    It adds a space before a text, which ``ids`` expects there already.  No
    piece reaches from one word into the space before the next, so the distinct
    words of many texts are encoded once, each with the spaces before it.
    """

    words = re.compile(" +[^ ]*")

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in n.lstrip("▁") for n in names):
            raise ValueError("a piece of this model reaches over the end of a word")
        super().__init__(
            [bytes([int(n[1:-1], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        )
        self.space = self.model.piece_to_id("▁")

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known: dict[str, int] = {}
        word, words = flat([[known.setdefault(w, len(known)) for w in self.words.findall(t)] for t in texts])
        found = self.model.encode([w[1:] for w in known], num_threads=1)
        if " " in known:  # a last space alone, which the model would add before nothing
            found[known[" "]] = [self.space]
        ids, sizes = flat(found)
        ends = np.append(0, sizes[word].cumsum())[np.append(0, words.cumsum())]
        return ids[repeated((sizes.cumsum() - sizes)[word], sizes[word])], np.diff(ends)


@functools.lru_cache(maxsize=2)
def byte_level(content: str, special: bool = False) -> ByteLevel:
    return ByteLevel(content, special)


@functools.lru_cache(maxsize=2)
def pieces(content: bytes) -> Pieces:
    return Pieces(content)

"""Token counts and byte-level BPE against the libraries that the vocabularies are made for."""

import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from plancast.llm import byte_bpe, jobs, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    alphabets = ["abc de'st ", "aaaa  \n\t", "ÀÉß ΣΑΣ σς İı", "漢字かな交じり ", "0123 ½²٣", "👩‍👧🏽e\u0301 \u00a0\u3000\x85", "<|endoftext|> ", "!?-—…\"' "]
    mixed = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.choice([1, 9, 80, 700]))) for _ in range(400)]
    return mixed + ["", " ", "a" * 30_000, "ab" * 9_000 + " x", " " * 5_000, "It's we'LL <|endoftext|>a<|startoftext|>", "word " * 20_000]


@pytest.mark.parametrize("chunk", [7, token_counts.CHUNK])
def test_counts_are_those_of_the_library(spark, texts, chunk):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if chunk < 100:
        texts = [t for t in texts if len(t) < 1_000]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(-1, None, None)]
    df = spark.createDataFrame(rows, "id long, text string, N_Tokens string")
    with open(path, encoding="utf-8") as f:
        got = {r["id"]: r["n_tokens"] for r in token_counts.count_tokens(df, f.read(), chunk=chunk).collect()}
    assert got.pop(-1) == 0
    assert [got[i] for i in range(len(texts))] == expected


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, texts):
    ranks = jobs.byte_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    rows = [(i, t) for i, t in enumerate(texts)] + [(-1, None), (0, texts[0])]
    df = spark.createDataFrame(rows, "id long, text string")
    found = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r["text"] or ""
        assert r["ids"] == library.encode_ordinary(text), text[:50]
        assert bytes(r["decoded"]) == text.encode()
    assert byte_bpe.encode(df.where("id < -1"), ranks).count() == 0


def test_bitmap_pops_members_in_order():
    rng, bitmap = random.Random(5), byte_bpe.RankBitmap(300_000)
    members = {rng.randrange(300_000) for _ in range(500)} | {0, 63, 64, 299_999}
    for m in members:
        bitmap.add(m)
    assert [bitmap.pop_first() for _ in range(len(members) + 1)] == [*sorted(members), -1]

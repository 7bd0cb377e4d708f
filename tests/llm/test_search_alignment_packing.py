"""Ranked search, token alignment and packing against brute-force versions."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from plancast.llm import alignment, jobs, packing, ranked_search

ODD = [None, "", " ", "a", " a  b ", "x" * 3000, "ab " * 4000, " " * 300, "\n\t \n", "É漢字かな 👩‍👧🏽é  　\x85 ½²", "a▁b", "<|endoftext|> </s><unk> <0x41>",
       "<|endoftext|>", "I'm \n we'LL\n  x", "０１ é", "\x00 a\x1c b"]


def prose(rng, n):
    words = ["the", "tion", "Straße", "año", "run", "it's", "x,", "42", "(so)", "naïveté", "漢字", "\n", "", "Über-all.", "zzyzx"]
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return ODD + [prose(rng, rng.choice([1, 5, 60, 400, 3000])) for _ in range(150)] + [ODD[8]] * 2


def ranking(docs, items, k):
    """Every document scored for every item, as the definition says."""
    split = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                       for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(i, Counter(split(t))) for i, t, *_ in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            if i is None or not c:
                continue
            m = 100 - 25 + (25 * c.total() * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 12 * m))
                for w in split(text) if c[w])
            if score > 0:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranking_is_that_of_all_documents(spark, texts):
    rng = random.Random(9)
    docs = [(i, t, "kept") for i, t in enumerate(texts, 1)] + [(None, "the run", "x"), (3, "run zzyzx", "y")]
    docs += [(1000 + i, " ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(rng.choice([8, 40]))), None) for i in range(1200)]
    items = [(1, "The run, the RUN; Straße 42"), (2, None), (3, ""), (4, "nowhere"), (5, "zzyzx"), (6, " ".join(f"w{i}" for i in range(0, 90, 3)))]
    items += [(7 + i, " ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(20))) for i in range(10)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(5)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search(df, wanted, 20)
    assert sorted(map(tuple, found.collect())) == ranking(docs, items, 20)
    assert ranked_search.search(df.limit(0), wanted).count() == 0
    assert ranked_search.search(df, wanted.limit(0)).count() == 0


def test_search_skips_documents_that_cannot_rank(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.expovariate(0.01))}" for _ in range(60)) for _ in range(3000)]
    block = ranked_search.Block(texts)
    measure = 75 + 25 * block.sizes // 60
    caps = [ranked_search.term_part(np.int64(level - 1), measure) for level in ranked_search.LEVELS[1:]] + [np.full(3000, ranked_search.FULL)]
    steps = [b - a for a, b in zip([0, *caps], caps)]
    terms, weights = np.unique(block.term[:40]), np.arange(1, len(np.unique(block.term[:40])) + 1)
    item, scored = ranked_search.Item(terms, weights), []
    exact = ranked_search.term_part(block.count(terms, np.arange(3000)), measure[:, None]) @ weights
    assert (item.bounds(block.signature(), steps) >= exact).all()
    add = item.add
    item.add = lambda block, docs, *rest: (scored.append(len(docs)), add(block, docs, *rest))
    item.search(block, block.signature(), steps, measure, np.arange(3000), 20)
    assert item.scores.tolist() == sorted(exact.tolist(), reverse=True)[:20]
    assert sum(scored) < 1000


def alignments(texts):
    """Tokens of both tokenizers, grouped by comparing every end."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(letters.values())))}
    out = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        code = first.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(code.ids, code.tokens)] if text else []
        b = []
        for i in second.encode(text or ""):
            name = second.id_to_piece(i)
            b.append((i, bytes([int(name[1:-1], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()))
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            out.append([])
            continue
        groups, x, y = [], 0, 0
        while x < len(a):
            left, right, size_a, size_b = [], [], 0, 0
            while not left or size_a != size_b:
                if size_a <= size_b:
                    left.append(a[x][0])
                    size_a += len(a[x][1])
                    x += 1
                else:
                    right.append(b[y][0])
                    size_b += len(b[y][1])
                    y += 1
            groups.append((left, right))
        out.append(groups)
    return out


def test_alignment_is_that_of_all_ends(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH", 50)
    files = jobs.tokenizer_file("byte_bpe_50k.json").decode(), jobs.tokenizer_file("piece_bpe_32k.model")
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, Links string").repartition(3)
    aligned = alignment.align(df, *files).drop("text").cache()
    found = {r["id"]: r for r in aligned.collect()}
    expected = alignments(texts)
    documents = Counter(p for groups in expected for p in {(a, b) for left, right in groups for a in left for b in right})
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(n, best.get(a, 0))
    rated = {r["id"]: (r["n_best"], r["count_sum"]) for r in alignment.rate_links(aligned).collect()}
    for i, groups in enumerate(expected):
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        row = found[i]
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), texts[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total())
        assert {(x["a"], x["b"]): x["n"] for x in row["links"]} == links
        assert rated[i] == (sum(n for p, n in links.items() if documents[p] == best[p[0]]), sum(n * documents[p] for p, n in links.items()))


def test_large_groups_are_counted_like_small_ones(monkeypatch):
    files = jobs.tokenizer_file("byte_bpe_50k.json").decode(), jobs.tokenizer_file("piece_bpe_32k.model")
    a, b = (alignment.Side(v, [" 漢字かな交じり文", " naïveté zzyzx"]) for v in (alignment.byte_level(files[0]), alignment.pieces(files[1])))
    last = np.array([a.counts[0] - 1, len(a.ids) - 1]), np.array([b.counts[0] - 1, len(b.ids) - 1])
    usual = alignment.link_counts(a, b, np.arange(2), *last)
    monkeypatch.setattr(alignment, "LARGE", 3)
    for x, y in zip(usual, alignment.link_counts(a, b, np.arange(2), *last)):
        assert x.tolist() == y.tolist()


@pytest.mark.parametrize("size", [1024, 7])
def test_pieces_rebuild_every_document_and_fill_sequences(spark, texts, size):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if size == 7:
        texts = [t for t in texts if len(t or "") < 300]
    expected = {i: [*e.ids, 0] for i, e in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False))}
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, Offset string").repartition(2)
    rows = packing.pack(packing.with_tokens(df, jobs.tokenizer_file("byte_bpe_50k.json").decode(), 0), "id", size).collect()
    docs, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert len(ids) == r["length"] > 0 and r["doc_tokens"] == len(expected[r["id"]])
        docs.setdefault(r["id"], []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, ids in expected.items():
        whole = []
        for start, part in sorted(docs[i]):
            assert start == len(whole)
            whole += part
        assert whole == ids
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    tokens = sum(map(len, expected.values()))
    assert len(sequences) * size <= tokens * 1.03 + 2 * size


def test_balanced_windows_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 60, 300)
    sums = np.bincount(packing.balanced(sizes, 20), sizes)
    assert len(sums) == 20 and sums.max() - sums.min() <= 2


def test_documents_without_tokens_and_a_clashing_key(spark):
    df = spark.createDataFrame([(1, None), (2, bytearray())], "id long, ids binary")
    assert packing.pack(df, "id").count() == 0
    with pytest.raises(ValueError):
        packing.pack(df.withColumnRenamed("id", "Start"), "Start")

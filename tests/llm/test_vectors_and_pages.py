"""Nearest neighbours against brute force, and main text of pages that the labeller has not seen."""

import time

import numpy as np
import pytest

from plancast.llm import main_text, nearest
from plancast.llm.html_blocks import blocks

VECTORS = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(np.float64)
    out = {}
    for q in queries:
        scores = x @ x[ids == q][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


def test_nearest_vectors(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.5 * rng.standard_normal(16)).astype(np.float32).tolist()) for i in range(6000)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] + [1.0] * 15), (9060, [None] + [1.0] * 15), (9080, [float("inf")] * 16), (9100, [])]
    df = spark.createDataFrame([(*r, "other") for r in rows + odd], VECTORS)
    found = nearest.search(df, df.where("vec_id % 20 = 0"), 20, "vec_id", "embedding").collect()
    expected = brute(rows, range(0, 6000, 20), 20)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(expected) and all(len(g) == 20 for g in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)
    exact = {i: np.array(v, np.float32).astype(np.float64) for i, v in rows}
    for q, near in got.items():
        assert near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert all(abs(score - exact[q] @ exact[i]) < 1e-9 for i, score in near)


def test_vectors_of_mixed_lengths_in_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST", 25)
    rng = np.random.default_rng(10)
    x = rng.standard_normal((60, 32))[rng.integers(0, 60, 8000)] + rng.standard_normal((8000, 32))
    x *= rng.uniform(0.1, 1, (8000, 1)) / np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v) for i, v in enumerate(x.astype(np.float32).tolist())]
    df = spark.createDataFrame([(*r, None) for r in rows], VECTORS)
    expected = brute(rows, range(0, 8000, 100), 20)
    got = {}
    for r in nearest.search(df, df.where("vec_id % 100 = 0"), 20, "vec_id", "embedding").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert sum(len(got[q] & {i for i, _ in expected[q]}) for q in expected) >= 0.9 * 20 * len(expected)


def test_few_equal_and_no_vectors(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0], None) for i in (5, 3, 0, 9)], VECTORS)
    found = nearest.search(df, df.where("vec_id = 0"), 20, "vec_id", "embedding").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 3, 5.0), (0, 2, 5, 5.0), (0, 3, 9, 5.0)]
    assert nearest.search(df.where("vec_id < 0"), df, 20, "vec_id", "embedding").count() == 0


@pytest.fixture(scope="module")
def labeller():
    return main_text.train()


def test_main_text_of_a_page(spark, labeller):
    body = ["A title &amp; more", "The first  paragraph\n says &#233;verything &lt;here&gt;.", "A second one with <a href='/x'>a link</a> in it.", "The end."]
    page = f"""<!doctype html><html><head><title>Site name</title><style>p {{ color: red }}</style><script>var x = "<p>no</p>";</script></head>
    <body><nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
    <article><h1>{body[0]}</h1><p>{body[1]}</p><p>{body[2]}</p><p>{body[3]}</p></article>
    <aside class="sidebar"><p>Most read this week</p></aside>
    <section class="comments"><p>I disagree with all of this.</p></section>
    <footer><p>All rights reserved</p></footer></body></html>"""
    rows = [(1, page, "old"), (2, None, None), (3, "", None), (1, page, "old"), (4, "<p", None), (5, "<div>" * 3000, None)]
    df = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = main_text.extract(df, labeller).collect()
    assert len(found) == len(rows)
    expected = "A title & more The first paragraph says éverything <here>. A second one with a link in it. The end."
    assert {r.main_text for r in found if r.page_id == 1} == {expected}
    assert {r.main_text for r in found if r.page_id in (2, 3, 5)} == {""}
    assert main_text.extract(df.where("page_id < 0"), labeller).count() == 0


# Made-up pages in layouts of different kinds; text in capitals is no main text.
STORY = ["Rain stops the harvest", "Farmers in the valley waited a third week for dry fields.", "The mill has grain for ten days, its owner said on Monday."]
LAYOUTS = {
    "blog": """<body><div id="header"><a href="/">MY BLOG</a></div><div class="post"><h2>{0}</h2><p>{1}<p>{2}</div>
        <div id="comments"><ol><li><p>FIRST! AND I HAVE MUCH MORE TO SAY ABOUT RAIN.</p></li><li><p>SO DO I</p></li></ol></div></body>""",
    "news": """<body><header><nav><a href=/a>POLITICS</a> <a href=/b>SPORT</a></nav></header><div class="cookie-banner"><p>WE USE COOKIES.</p><button>OK</button></div>
        <main><article class="story"><h1>{0}</h1><p>{1}</p><div class="advertisement"><p>BUY A NEW CAR TODAY.</p></div><p>{2}</p></article></main>
        <aside><h3>MOST READ</h3><ul><li><a href=/c>A DOG BITES</a></li></ul></aside><footer><p>ALL RIGHTS RESERVED</p></footer></body>""",
    "search": """<body><form action=/s><label>SEARCH</label><input name=q></form><section class="article-text"><h1>{0}</h1><p>{1}</p><p>{2}</p></section>
        <form class="newsletter"><p>GET OUR LETTER EVERY WEEK</p></form></body>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_in_several_layouts(labeller, layout):
    page = blocks(LAYOUTS[layout].format(*STORY))
    assert [b.text for b, keep in zip(page, labeller.label([main_text.vectors(page)])[0]) if keep] == STORY


def test_words_far_into_a_block_count():
    a, b = (blocks(f"<p>{'same ' * 500}{last}</p>") for last in ("one", "two"))
    assert (main_text.vectors(a) != main_text.vectors(b)).any()


@pytest.mark.parametrize("piece", ["<a ", "<a href='", '<p x=">"', "<!", "<!--", "<div>x", "<div>x</b>", "</p", "<", "&"])
def test_long_broken_pages_take_seconds(piece):
    start = time.monotonic()
    main_text.vectors(blocks(piece * (1_000_000 // len(piece))))
    assert time.monotonic() - start < 30


def test_quotes_and_cut_off_tags():
    texts = lambda page: [b.text for b in blocks(page)]
    assert texts("<p title='a > b'>one<p class=it's>don't<p>two<p title=\"cut") == ["one", "don't", "two"]

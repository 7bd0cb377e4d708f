"""Near-duplicate join, benchmark decontamination and licence scan against brute force."""

import random
import re

import numpy as np
import pytest

from plancast.llm import decontamination, jaccard_join, jobs, license_scan

DOCS = "doc_id long, text string, node string, score double"


def words(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def changed(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
    return text


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(rows):
    sets = [(k, shingles(t)) for k, t in rows]
    root = {k: k for k, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return sorted((k, len(s), root[k]) for k, s in sets)


def test_groups_are_those_of_all_pairs(spark):
    rng = random.Random(1)
    texts, shared = [], words(rng, 60)
    for _ in range(25):
        base = words(rng, rng.choice([6, 20, 80, 300]))
        # copies of copies, some just above and some just below the threshold
        for _ in range(rng.randrange(1, 7)):
            texts.append(" ".join(base))
            base = changed(rng, base, rng.choice([0, 1, 1, 2, 4]))
    texts += [" ".join(words(rng, 15) + shared) for _ in range(30)]
    texts += [None, None, "", " \t\n", "One two", "one  TWO", "two one", "É a b c d", "é a b c d", "a " * 5000, "a " * 9]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 1))
    df = spark.createDataFrame([(k, t, "other", 1.0) for k, t in rows], DOCS).repartition(5)
    assert sorted(map(tuple, jaccard_join.linked_texts(df).collect())) == components(rows)


def test_repeated_rows_and_empty_tables_of_documents(spark):
    df = spark.createDataFrame([(7, "a b c d e f", None, None)] * 3 + [(5, "A b c d e f", None, None)], DOCS)
    assert sorted(map(tuple, jaccard_join.linked_texts(df).collect())) == [(5, 2, 5), (7, 2, 5), (7, 2, 5), (7, 2, 5)]
    assert jaccard_join.linked_texts(df.where("doc_id < 0")).count() == 0


def test_planted_benchmark_items_are_found_and_nothing_else(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([8, 12, 25, 60, 90, 250])]
    docs, planted = [], set()
    for k in range(120):
        text = words(rng, rng.choice([5, 100, 900]))
        if k % 3 == 0:
            i, item = items[k // 3 % len(items)]
            own = item.split()
            if len(own) >= 60:
                own = changed(rng, own, 1)
            at = rng.randrange(len(text))
            text[at:at] = [own[0].upper() + ",", *own[1:]]
            planted.add((k, i))
        docs.append((k, " ".join(text), None, None))
    docs += [(900, None, None, None), (901, "", None, None)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    df = spark.createDataFrame(docs, DOCS)
    found = decontamination.leaks(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(r.similarity >= 0.8 for r in found)
    assert decontamination.leaks(df, benchmark.where("item_id < 0")).count() == 0
    assert decontamination.leaks(df.where("doc_id < 0"), benchmark).count() == 0


def test_licences_are_found_where_a_window_holds_them(spark):
    rng = random.Random(3)
    templates = [("short", "Released under the terms of this licence"), ("long", " ".join(words(rng, 70))), ("none", ""), ("null", None)]
    long = templates[1][1].split()
    docs = [
        (1, " ".join(words(rng, 500) + long + words(rng, 500)), None, None),
        (2, "RELEASED under\tthe  terms of this licence", None, None),
        (3, " ".join(words(rng, 33) + changed(rng, long, 1)), None, None),
        (4, " ".join(long[:30]), None, None),
        (5, None, None, None), (6, "", None, None), (7, "two words", None, None),
        (2, "RELEASED under\tthe  terms of this licence", None, None),
    ]
    df = spark.createDataFrame(docs, DOCS)
    known = spark.createDataFrame(templates, "license string, template string")
    found = {(r.doc_id, r.license): r.containment for r in license_scan.scan(df, known).collect()}
    assert set(found) == {(1, "long"), (2, "short"), (3, "long")}
    assert found[1, "long"] == found[2, "short"] == 1 > found[3, "long"] >= 0.8
    assert license_scan.scan(df.where("doc_id < 0"), known).count() == 0
    assert license_scan.scan(df, known.where("license = 'none'")).count() == 0


GPL_HEADER = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" """
THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission."""


def test_licence_texts_and_headers_but_not_those_of_relatives(spark, tmp_path):
    texts = {
        GPL_HEADER: {"GPL-3.0"},
        GPL_HEADER.replace("version 3", "version 2"): set(),
        GPL_HEADER.replace("GNU", "GNU Lesser"): set(),
        GPL_HEADER.replace("GNU", "GNU Affero"): set(),
        MIT_TEXT: {"MIT"},
        MIT_TEXT.split(", subject to")[0] + ".": set(),
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except': {"Apache-2.0"},
        BSD_TEXT.format(""): {"BSD", "BSD-2-Clause"},
        BSD_TEXT.format(THIRD_CLAUSE): {"BSD", "BSD-3-Clause"},
        MIT_TEXT + " plain words " * 50 + GPL_HEADER: {"MIT", "GPL-3.0"},
    }
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_licenses(spark, str(tmp_path)).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


@pytest.mark.parametrize("bits", [jaccard_join.SKETCH, jaccard_join.FINE_SKETCH])
def test_sketches_never_differ_in_more_bits_than_the_sets_in_tokens(bits):
    rng = np.random.default_rng(3)
    for size, apart in [(1, 0), (5, 1), (400, 80), (400, 100), (5_000, 900)]:
        tokens = np.unique(rng.integers(0, 2**64, size + apart, dtype=np.uint64))
        a, b = jaccard_join.sketch(tokens, bits), jaccard_join.sketch(tokens[apart:], bits)
        assert len(a) == bits // 64
        assert np.bitwise_count((a ^ b).view(np.uint64)).sum() <= apart

"""Jobs that run the corpus operators over a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import (
    alignment, byte_bpe, decontamination, jaccard_join, license_scan, main_text, nearest, packing, ranked_search, secret_scan,
    token_counts, toxicity, url_filter,
)
from plancast.llm.storage import written
from plancast.session import fresh_folder

#: Folds of the labelled documents; one of them never reaches a fit.
FOLDS, HELD_OUT = 4, 2
#: Documents from this toxicity score on count as toxic.
TOXIC = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str = "doc_id"):
    """The fold of a document: the CRC-32 of its number, written out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS



def toxicity_scores(spark: SparkSession, folder: str, threshold: float = TOXIC) -> DataFrame:
    """Each document's toxicity score, from labels outside the held-out fold."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold() != HELD_OUT)
    model = toxicity.fit_on(docs, labels, "doc_id")
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (fold() == HELD_OUT).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts and places by kind.

    With the ``ledger`` of earlier runs only new texts and new rules are scanned.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, ledger or fresh_folder(spark, "secret-ledger"), "doc_id")
    base = ("assign", "access", "hex")
    of = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(secret_scan.spelled(of(*base)), 256).alias("base_sha256"),
        secret_scan.spelled(F.col("findings")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they are more than ``limit``."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, spec).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def byte_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; without a path, of the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def document_byte_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as digests."""
    content = byte_ranks(ranks)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, content).drop("text"), content)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_bpe.ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_file(name: str, path: str | None = None) -> bytes:
    """The content of a tokenizer's file; without a path, of the named one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def benchmark_matches(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` documents that rank highest for each benchmark item."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k)


def aligned_documents(spark: SparkSession, folder: str, bytes_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align(
        docs, tokenizer_file("byte_bpe_50k.json", bytes_path).decode(), tokenizer_file("piece_bpe_32k.model", pieces_path))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    kept = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links")
    rated = alignment.rate_links(written(kept, "aligned"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_documents(spark: SparkSession, folder: str, path: str | None = None, size: int = 1024, end: int = 0) -> DataFrame:
    """Where each piece of every document lies in sequences of at most ``size`` tokens; ``end`` ends a document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tokens = packing.with_tokens(docs, tokenizer_file("byte_bpe_50k.json", path).decode(), end)
    return packing.pack(tokens, "doc_id", size).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


#: Hosts and paths whose verdict is settled.
URL_RULES = [
    url_filter.UrlRule("org/", True),
    url_filter.UrlRule("example.org/es/", False),
    url_filter.UrlRule("example.org/en/1", False),
    url_filter.UrlRule("com/fr/", True),
    url_filter.UrlRule("com/de/", False),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the rules or else by the language model."""
    judged = url_filter.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return jaccard_join.linked_texts(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    return main_text.extract(pages, main_text.train()).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings of every vector whose number ``every`` divides."""
    vectors = table(spark, folder, "embeddings")
    return nearest.search(vectors, vectors.where(F.col("vec_id") % every == 0), k, "vec_id", "embedding")


#: Short notices by which works name their licence.  BSD licences of two and three clauses begin alike.
LICENSE_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", "Licensed under the MIT License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
]

#: Passages that every copy of a licence's text or standard header holds.  Each is cut so that
#: a relative (another version, the Lesser or Affero GPL, MIT-0) holds too little of it.
LICENSE_PASSAGES = [
    ("MIT", "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 '
                   "through 9 of this document."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3 of the License"),
    ("GPL-3.0", '0. Definitions. "This License" refers to version 3 of the GNU General Public License. "Copyright" also means copyright-like laws'),
    ("CC-BY-4.0", 'terms and conditions of this Creative Commons Attribution 4.0 International Public License ("Public License")'),
    ("CC-BY-NC-4.0", 'terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License ("Public License")'),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without "
                     "specific prior written permission"),
    ("MPL-2.0", '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.'),
]


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts, standard headers and notices in every document."""
    templates = spark.createDataFrame(LICENSE_NOTICES + LICENSE_PASSAGES, "license string, template string")
    return license_scan.scan(table(spark, folder, "documents"), templates)

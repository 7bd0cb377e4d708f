"""Stages of the corpus preparation."""

import base64

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from plancast.llm import jobs, toxicity
from plancast.llm.vocabularies import PATTERN


def test_one_row_of_each_group_stays_whatever_its_number(spark, tmp_path):
    text = "one two three four five six seven"
    rows = [(7, text), (7, text), (3, text), (None, text), (3, text), (None, "a b c d e f g"), (None, "a b c d e f g"), (3, "other words"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    expected = [(3, text), (None, "a b c d e f g"), (3, "other words"), (None, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_documents_that_count_as_toxic_are_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_on", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda df, model, text="text", out="score": df.withColumn(out, F.col(text).cast("double")))
    spark.createDataFrame([(i, str(i / 10)) for i in range(10)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.reject_toxic(spark, jobs.table(spark, str(tmp_path), "documents"), str(tmp_path))
    harmless = jobs.toxicity_scores(spark, str(tmp_path)).where("predicted = 0")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in harmless.collect())


def test_all_stages_judge_rows_and_keep_the_rest(spark, tmp_path, monkeypatch):
    # Made-up documents with a made-up credential; numbers repeat or are missing.
    monkeypatch.setattr(toxicity, "fit_on", lambda *_: toxicity.Model())
    item = " ".join(f"question{i} asks" for i in range(20))
    rows = [
        (None, f"before {item} after"), (None, "a clean one without a number"), (5, f"another {item}"), (5, "a clean one of the same number"),
        (6, "the password = hunter2hunter2x is here"), (7, ""), (8, None), (9, "a clean one of the same number"),
    ]
    docs = [(i, t, "en", "web", None if t is None else len(t)) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, jobs.byte_ranks().splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = sorted(((r.doc_id, library.decode(r.ids)) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()), key=str)
    expected = [(None, "a clean one without a number"), (5, "a clean one of the same number"), (6, "the [SECRET] is here"), (7, ""), (8, "")]
    assert found == sorted(expected, key=str)

"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes the documents that the one before kept, as files that it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import byte_bpe, decontamination, jaccard_join, jobs, secret_scan, toxicity
from plancast.llm.storage import written
from plancast.session import fresh_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels, does not reject."""
    labels = jobs.table(spark, tables, "labels").where(jobs.fold() != jobs.HELD_OUT)
    model = toxicity.fit_on(docs, labels, "doc_id")
    return toxicity.score(docs, model, out="_toxicity").where(F.col("_toxicity") < jobs.TOXIC).drop("_toxicity")


def with_row(docs: DataFrame) -> DataFrame:
    """Documents may repeat a number or lack one: a row's place in its file, ``_row``, tells it from the others."""
    return docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near duplicates the row with the smallest document number; rows without one come last."""
    rows = with_row(docs)
    classes = written(jaccard_join.linked_texts(rows, "_row"), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = classes.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    copies = written(classes.join(kept, "_row", "left_anti").select("_row"), "copies")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item, judged row by row."""
    rows = with_row(docs)
    leaks = written(decontamination.leaks(rows, jobs.table(spark, tables, "benchmark"), "_row"), "leaks")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with their secrets masked."""
    clean = secret_scan.masked(docs, fresh_folder(spark, "secret-ledger"), "doc_id")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's token ids and their number."""
    return byte_bpe.encode(docs, jobs.byte_ranks()).select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", reject_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a tables folder after all stages."""
    docs = jobs.table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

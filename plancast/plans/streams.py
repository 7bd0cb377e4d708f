"""Streaming jobs run over a tables folder: each starts its stream, lets it
consume everything that has landed (``availableNow``), and returns the
resulting table.  Output and checkpoints go to a fresh folder per run unless
``base`` names an existing one to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plancast.operators import targets as tg
from plancast.session import fresh_folder
from plancast.sources import landing, tables
from plancast.sources.targets_table import TargetsTable
from plancast.streaming.edits import EditReplay, run_replay
from plancast.streaming.ingest import FileIngest, run_ingest, table_stream

SALES_COLUMNS = ["file_path", "line_no", "landed_at", *landing.SALES.columns]
STORE_COLUMNS = ["file_path", "line_no", "landed_at", *landing.STORES.columns]


def _ingest(spark: SparkSession, folder: str, kind: landing.FileKind, base: str | None, revenue: bool) -> FileIngest:
    base = base or fresh_folder(spark, f"{kind.name}-stream")
    sink = FileIngest(spark, kind, base, monthly_revenue=revenue)
    stream = table_stream(spark, folder, "landing_lines").where(
        landing.file_kind("file_path") == kind.name
    )
    run_ingest(spark, stream, sink, f"{base}/checkpoint")
    return sink


def sales_stream_ingest(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    return _ingest(spark, folder, landing.SALES, base, False).rows().select(*SALES_COLUMNS)


def store_stream_ingest(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    return _ingest(spark, folder, landing.STORES, base, False).rows().select(*STORE_COLUMNS)


def streaming_region_revenue(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    return _ingest(spark, folder, landing.SALES, base, True).region_revenue()


def target_edit_replay(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Replay the stream of saved edits over the seeded targets.  A new run
    (no ``base``) seeds first; a run given the ``base`` of an earlier one
    resumes its stream where it stopped, and a ``base`` without tables is seeded."""
    base = base or fresh_folder(spark, "edit-replay")
    seeded, current = (TargetsTable.open(spark, f"{base}/{name}") for name in ("seeded", "current"))
    if current is None:
        seeded = TargetsTable(spark, f"{base}/seeded")
        seeded.replace_all(tg.seed_rows(tables.monthly_sales(spark, folder)))
        current = TargetsTable(spark, f"{base}/current", seeded.buckets)
        current.replace_all(seeded.read())
    sink = EditReplay(spark, seeded, current, base)
    run_replay(
        spark, table_stream(spark, folder, "target_edits"), sink, f"{base}/checkpoint"
    )
    return current.read()

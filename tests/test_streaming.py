"""Streams are fed a table split into several Parquet files that appear one
at a time; each run consumes what has landed and stops, the next run resumes
from the same checkpoint."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plancast.operators import targets as tg
from plancast.plans import streams
from plancast.sources import landing, tables
from plancast.sources.targets_table import TargetsTable
from plancast.streaming.edits import EditReplay, run_replay
from plancast.streaming.ingest import FileIngest, run_ingest, source_stream

from .conftest import bag
from .test_targets import EDIT_SCHEMA, edit


def split_by_time(df, column, parts):
    """Split rows into ``parts`` groups by ascending ``column`` (whole values
    stay together)."""
    times = sorted({r[0] for r in df.select(column).distinct().collect()})
    cut = [times[(len(times) * i) // parts] for i in range(1, parts)]
    groups, lo = [], None
    for c in cut + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= F.lit(lo))
        if c is not None:
            cond = cond & (F.col(column) < F.lit(c))
        groups.append(df.where(cond))
        lo = c
    return groups


@pytest.fixture(scope="module")
def landing_parts(spark, odd):
    return split_by_time(tables.landing_lines(spark, odd), "landed_at", 3)


def test_file_ingest_survives_restarts(spark, odd, landing_parts, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "out")
    sink = FileIngest(spark, landing.SALES, base, monthly_revenue=True)
    for i, part in enumerate(landing_parts):
        part.write.mode("append").parquet(source)
        stream = source_stream(spark, source, "landing_lines").where(landing.file_kind("file_path") == "sales")
        run_ingest(spark, stream, sink, f"{base}/checkpoint")
    stream = source_stream(spark, source, "landing_lines").where(landing.file_kind("file_path") == "sales")
    run_ingest(spark, stream, sink, f"{base}/checkpoint")
    want = landing.load_files(tables.landing_lines(spark, odd), landing.SALES).rows
    assert bag(sink.rows().collect()) == bag(want.collect())
    revenue = (
        want.where(F.col("gross_sale").isNotNull() & F.col("sales_cost").isNotNull() & F.col("region").isNotNull() & F.col("month").isNotNull())
        .groupBy("region", "month")
        .agg(F.sum(F.col("gross_sale") - F.col("sales_cost")).alias("revenue"), F.count(F.lit(1)).alias("rows"))
    )
    assert bag(sink.region_revenue().collect()) == bag(revenue.collect())


def test_replayed_batch_and_relanded_file_load_once(spark, landing_parts, tmp_path):
    sink = FileIngest(spark, landing.STORES, str(tmp_path / "out"))
    sink.prepare()
    batch = landing_parts[0].where(landing.file_kind("file_path") == "stores")
    sink(batch, 0)
    first = bag(sink.rows().collect())
    sink(batch, 0)
    assert bag(sink.rows().collect()) == first
    sink(batch, 1)
    assert bag(sink.rows().collect()) == first


def test_edit_replay_survives_restarts(spark, odd, tmp_path):
    sales, edits = tables.monthly_sales(spark, odd), tables.target_edits(spark, odd)
    base, source = str(tmp_path / "replay"), str(tmp_path / "edits")
    seeded = TargetsTable(spark, f"{base}/seeded")
    seeded.replace_all(tg.seed_rows(sales))
    current = TargetsTable(spark, f"{base}/current")
    current.replace_all(seeded.read())
    sink = EditReplay(spark, seeded, current, base)
    for i, part in enumerate(split_by_time(edits, "arrived_at", 3)):
        part.write.mode("append").parquet(source)
        run_replay(spark, source_stream(spark, source, "target_edits"), sink, f"{base}/checkpoint")
    want = tg.apply_edits(tg.seed_rows(sales), edits)
    assert bag(current.read().collect()) == bag(want.collect())
    assert bag(sink.rejected().collect()) == bag(tg.rejected_saves(edits).collect())


def test_small_batches_rewrite_only_their_buckets(spark, tmp_path):
    # Made-up targets and saves: the second batch makes an earlier save invalid, the third repeats a row and deletes all of a region.
    base = str(tmp_path / "replay")
    names = [f"R{i}" for i in range(40)]
    seed = spark.createDataFrame([(n, dt.date(2030, m, 1), Decimal(m)) for n in names for m in (5, 6)], "region string, month date, target_revenue decimal(18,2)")
    seeded, current = TargetsTable(spark, f"{base}/seeded"), TargetsTable(spark, f"{base}/current")
    seeded.replace_all(seed)
    current.replace_all(seed)
    sink = EditReplay(spark, seeded, current, base)
    sink.prepare()
    batches = [
        [edit(1, 1, "R1", "2030-05-01", "upsert", 50, 0), edit(2, 1, "R2", "2030-06-01", "upsert", 60, 9)],
        [edit(1, 2, "R3", "2030-05-01", "upsert", 51, 0)],
        [edit(2, 1, "R2", "2030-06-01", "upsert", 60, 9), edit(3, 1, "R4", "2030-05-01", "delete", None, 1), edit(3, 2, "R4", "2030-06-01", "delete", None, 1)],
    ]
    files = lambda: {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in (tmp_path / "replay/current").glob("region_bucket=*")}
    for i, rows in enumerate(batches):
        before = files()
        for _ in range(2 if i == 1 else 1):  # a batch may run again after a failure
            sink(spark.createDataFrame(rows, EDIT_SCHEMA), i)
        seen = spark.createDataFrame([r for b in batches[: i + 1] for r in b], EDIT_SCHEMA)
        assert bag(current.read().collect()) == bag(tg.apply_edits(seed, seen).collect())
        after = files()
        assert 1 <= len([p for p in after if after[p] != before.get(p)]) <= 3
    assert [r.save_id for r in sink.rejected().collect()] == [1]


def test_replay_into_a_new_folder_starts_from_the_seed(spark, odd, tmp_path):
    base = str(tmp_path / "named")
    want = bag(tg.apply_edits(tg.seed_rows(tables.monthly_sales(spark, odd)), tables.target_edits(spark, odd)).collect())
    assert bag(streams.target_edit_replay(spark, odd, base).collect()) == want
    assert bag(streams.target_edit_replay(spark, odd, base).collect()) == want


def test_streams_read_tables_of_several_part_files(spark, odd, tmp_path):
    folder = str(tmp_path / "parts")
    tables.landing_lines(spark, odd).repartition(5).write.parquet(f"{folder}/landing_lines.parquet")
    assert bag(streams.store_stream_ingest(spark, folder).collect()) == bag(streams.store_stream_ingest(spark, odd).collect())

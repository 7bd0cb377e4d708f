import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.operators import targets as tg
from plancast.operators.outlook import HOST_FORECAST_VS_TARGET_SQL
from plancast.plans import targets as jobs
from plancast.sources import tables
from plancast.sources.targets_table import TargetsTable

from .conftest import bag, duck

EDIT_SCHEMA = T.StructType(
    [
        T.StructField("save_id", T.LongType()),
        T.StructField("edit_seq", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("op", T.StringType()),
        T.StructField("target_revenue", T.DecimalType(18, 2)),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("editor", T.StringType()),
    ]
)


def edit(save, seq, region, month, op, target, saved_min, arrived_min=None, editor="planner_test"):
    base = dt.datetime(2030, 1, 1)
    saved = base + dt.timedelta(minutes=saved_min)
    arrived = base + dt.timedelta(minutes=arrived_min if arrived_min is not None else saved_min + 1)
    m = None if month is None else dt.date.fromisoformat(month)
    t = None if target is None else Decimal(str(target))
    return (save, seq, region, m, op, t, saved, arrived, editor)


SQL_CASES = [
    ("rejected_target_saves", jobs.rejected_target_saves, tg.REJECTED_TARGET_SAVES_SQL),
    ("edited_vs_seeded_targets", jobs.edited_vs_seeded_targets, tg.EDITED_VS_SEEDED_TARGETS_SQL),
    ("apply_target_edits", jobs.apply_target_edits, tg.APPLY_TARGET_EDITS_SQL),
    ("save_targets", jobs.save_targets, tg.SAVE_TARGETS_SQL),
    ("host_forecast_vs_target", jobs.host_forecast_vs_target, HOST_FORECAST_VS_TARGET_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert bag(job(spark, folder).collect()) == bag(duck(folder).execute(sql).fetchall())


def test_current_targets_match_duckdb(spark, odd):
    sales, edits = tables.monthly_sales(spark, odd), tables.target_edits(spark, odd)
    got = jobs.current_targets(sales, edits).collect()
    assert bag(got) == bag(duck(odd).execute(tg.CURRENT_TARGETS_SQL).fetchall())


def test_read_targets_order_matches_duckdb(spark, odd):
    got = [tuple(r) for r in jobs.read_targets(spark, odd).collect()]
    assert got == [tuple(r) for r in duck(odd).execute(tg.READ_TARGETS_SQL).fetchall()]


def test_next_targets_matches_duckdb(spark, small, odd):
    for folder in (small, odd):
        got = jobs.next_targets(spark, folder, 4).collect()
        assert bag(got) == bag(duck(folder).execute(tg.NEXT_TARGETS_SQL).fetchall())


def test_arrival_delay_matches_duckdb(spark, small, odd):
    for folder in (small, odd):
        got = jobs.target_save_arrival_delay(spark, folder).collect()
        assert bag(got) == bag(duck(folder).execute(tg.TARGET_SAVE_ARRIVAL_DELAY_SQL).fetchall())


def test_seed_matches_duckdb_and_replaces(spark, odd, tmp_path):
    path = str(tmp_path / "targets")
    first = jobs.seed_targets(spark, odd, path).collect()
    again = jobs.seed_targets(spark, odd, path).collect()
    assert bag(first) == bag(again) == bag(duck(odd).execute(tg.SEED_TARGETS_SQL).fetchall())


def test_validation_reasons(spark):
    # Made-up saves, one per rejection reason, plus two valid ones.
    rows = [
        edit(1, 1, None, "2030-05-01", "upsert", 5, 0),
        edit(2, 1, "N/E", "2030-05-01", "UPSERT", 5, 1),
        edit(3, 1, "N/E", "2030-05-01", "upsert", None, 2),
        edit(4, 1, "N/E", "2030-05-01", "upsert", 5, 3),
        edit(4, 2, "N/E", "2030-05-01", "delete", None, 3),
        edit(5, 1, "N/E", "2030-05-01", "upsert", 5, 4),
        edit(5, 2, "W", "2030-06-01", "upsert", 5, 4),
        edit(6, 1, "N/E", "2030-05-01", "delete", 7, 5),
        edit(7, 1, "N/E", "2030-07-01", "upsert", 3, 6),
        edit(7, 1, "N/E", "2030-07-01", "upsert", 3, 6),
        edit(8, 1, "N/E", None, "bogus", None, 7),
    ]
    edits = spark.createDataFrame(rows, EDIT_SCHEMA)
    got = {r.save_id: (r.reason, r.rows) for r in tg.rejected_saves(edits).collect()}
    assert got == {
        1: ("null_key", 1), 2: ("unknown_op", 1), 3: ("missing_target", 1),
        4: ("repeated_month", 2), 5: ("mixed_regions", 2), 8: ("null_key", 1),
    }


def brute_force_replay(seed, edit_rows):
    """Apply valid saves one by one in saved_at order (plain Python)."""
    saves = {}
    for r in {(e[0], e[1]): e for e in edit_rows}.values():
        saves.setdefault(r[0], []).append(r)
    valid = []
    for sid, rs in saves.items():
        regions = {r[2] for r in rs if r[2] is not None}
        months = [r[3] for r in rs]
        ok = (
            all(r[2] is not None and r[3] is not None for r in rs)
            and all(r[4] in ("upsert", "delete") for r in rs)
            and all(r[5] is not None for r in rs if r[4] == "upsert")
            and len(months) == len(set(months))
            and len(regions) == 1
        )
        if ok:
            valid.append((min(r[6] for r in rs), sid, rs))
    table = list(seed)
    for _, _, rs in sorted(valid, key=lambda v: (v[0], v[1])):
        for r in rs:
            table = [t for t in table if not (t[0] == r[2] and t[1] == r[3])]
            if r[4] == "upsert":
                table.append((r[2], r[3], r[5]))
    return table


def test_replay_matches_brute_force(spark, hand_sales):
    # Made-up saves arriving out of order, with a copy and a rejected save.
    rows = [
        edit(10, 1, "N/E", "2030-05-01", "upsert", 100, 30, arrived_min=90),
        edit(10, 2, "N/E", "2030-07-01", "upsert", 70, 30, arrived_min=90),
        edit(11, 1, "N/E", "2030-05-01", "delete", None, 10, arrived_min=95),
        edit(11, 2, "N/E", "2030-06-01", "delete", None, 10, arrived_min=95),
        edit(12, 1, "N/E", "2030-07-01", "upsert", 71, 30),
        edit(12, 1, "N/E", "2030-07-01", "upsert", 71, 30),
        edit(13, 1, "S", "2030-05-01", "upsert", 9, 40),
        edit(13, 2, "S", "2030-05-01", "upsert", 9, 40),
        edit(14, 1, "W", "2029-12-01", "upsert", 4, 50),
    ]
    edits = spark.createDataFrame(rows, EDIT_SCHEMA)
    seed = [(r.region, r.month, r.target_revenue) for r in tg.seed_rows(hand_sales).collect()]
    got = tg.apply_edits(tg.seed_rows(hand_sales), edits).collect()
    assert bag(got) == bag(brute_force_replay(seed, rows))


def test_replay_on_real_edits_matches_brute_force(spark, small):
    sales, edits = tables.monthly_sales(spark, small), tables.target_edits(spark, small)
    seed = [tuple(r) for r in tg.seed_rows(sales).collect()]
    want = brute_force_replay(seed, [tuple(r) for r in edits.collect()])
    assert bag(jobs.current_targets(sales, edits).collect()) == bag(want)


def test_save_writes_only_its_region(spark, tmp_path):
    # Made-up regions whose names hold a quote, a dot, a slash, non-ASCII
    # letters, or are longer than a file name may be.
    regions = ["N/E", "Hawke's Bay", "St. Gallen-Nord", "Île/Sud", "x" * 300]
    sales_rows = [
        (dt.date(2030, m, 1), reg, Decimal(m * 10 + i), None, None)
        for i, reg in enumerate(regions) for m in (5, 6, 7)
    ]
    sales = spark.createDataFrame(sales_rows, "month date, region string, target_revenue decimal(18,2), gross_sale decimal(18,2), sales_cost decimal(18,2)")
    table = TargetsTable(spark, str(tmp_path / "t"))
    table.replace_all(tg.seed_rows(sales))
    before = bag(table.read().collect())
    for reg in regions:
        assert table.read(reg).count() == 3
    edits = spark.createDataFrame(
        [edit(1, 1, "Île/Sud", "2030-05-01", "upsert", 1, 0), edit(1, 2, "Île/Sud", "2030-08-01", "upsert", 2, 0),
         edit(1, 3, "Île/Sud", "2030-06-01", "delete", None, 0)],
        EDIT_SCHEMA,
    )
    applied = tg.apply_save(table.read("Île/Sud"), edits, 1)
    after = table.replace_region("Île/Sud", applied).collect()
    others = [r for r in before if r[0] != "Île/Sud"]
    assert bag([r for r in after if r.region != "Île/Sud"]) == others
    mine = sorted((r.month.isoformat(), float(r.target_revenue)) for r in after if r.region == "Île/Sud")
    assert mine == [("2030-05-01", 1.0), ("2030-07-01", 70.0 + 3), ("2030-08-01", 2.0)]
    cleared = table.replace_region("x" * 300, table.read("x" * 300).limit(0))
    assert cleared.where(F.col("region") == "x" * 300).count() == 0
    assert cleared.count() == len(after) - 3


def test_rejected_save_changes_nothing(spark, hand_sales, tmp_path):
    table = TargetsTable(spark, str(tmp_path / "t"))
    table.replace_all(tg.seed_rows(hand_sales))
    edits = spark.createDataFrame([edit(1, 1, "N/E", "2030-05-01", "upsert", None, 0)], EDIT_SCHEMA)
    assert tg.apply_save(table.read(), edits, 1).count() == 0


def test_edited_vs_seeded(spark, hand_sales):
    edits = spark.createDataFrame(
        [edit(1, 1, "N/E", "2030-05-01", "upsert", 18, 0), edit(1, 2, "N/E", "2030-06-01", "delete", None, 0),
         edit(1, 3, "N/E", "2030-02-01", "upsert", 99, 0), edit(2, 1, "S", "2030-05-01", "upsert", 8, 1)],
        EDIT_SCHEMA,
    )
    seeded = tg.seed_rows(hand_sales)
    got = {(r.region, r.month.month): r.change for r in tg.edited_vs_seeded(seeded, tg.apply_edits(seeded, edits)).collect()}
    assert got == {("N/E", 5): "changed", ("N/E", 6): "removed", ("N/E", 2): "added", ("S", 5): "same"}


def test_save_targets_job_keeps_other_regions(spark, small, tmp_path):
    path = str(tmp_path / "job")
    before = bag(jobs.seed_targets(spark, small, path).collect())
    after = jobs.save_targets(spark, small, path=path).collect()
    edits = tables.target_edits(spark, small)
    save_id = jobs.latest_accepted_save(edits)
    region = tg.save_verdicts(edits.where(F.col("save_id") == save_id)).first().region
    assert bag([r for r in after if r.region != region]) == [r for r in before if r[0] != region]


def test_target_forecast_gap_flags(spark):
    from plancast.operators.outlook import target_forecast_gap

    # Made-up matched rows: a close target, a far one, one outside the bounds
    # and one without a forecast.
    rows = [
        ("A", dt.datetime(2030, 5, 1), 100.0, 90.0, 110.0, Decimal("105")),
        ("A", dt.datetime(2030, 6, 1), 100.0, 50.0, 150.0, Decimal("130")),
        ("B", dt.datetime(2030, 5, 1), 100.0, 95.0, 105.0, Decimal("110")),
        ("B", dt.datetime(2030, 6, 1), None, None, None, Decimal("110")),
    ]
    matched = spark.createDataFrame(
        rows, "region string, month timestamp_ntz, forecast double, lower_bound double, upper_bound double, target decimal(18,2)"
    )
    got = {(r.region, r.month.month): (round(r.gap_share, 2), r.outside_bounds) for r in target_forecast_gap(matched, 0.2).collect()}
    assert got == {("A", 6): (0.3, False), ("B", 5): (0.1, True)}


def test_region_bucket_agrees_between_python_and_spark(spark, odd):
    from plancast.sources.targets_table import DEFAULT_BUCKETS, region_bucket, region_bucket_of

    # Made-up awkward names next to every region spelling in the data.
    names = ["", " ", "Île-de-France Sud", "Île", "Metro/Central", "a'b.c d/e", "😀 Region", "x" * 300, "東京/北"]
    names += [r.region for r in tables.monthly_sales(spark, odd).select("region").distinct().collect() if r.region]
    df = spark.createDataFrame([(n,) for n in names], "region string")
    got = {r.region: r.b for r in df.select("region", region_bucket(F.col("region"), DEFAULT_BUCKETS).alias("b")).collect()}
    assert got == {n: region_bucket_of(n, DEFAULT_BUCKETS) for n in names}


def test_arrival_delay_does_not_depend_on_session_time_zone(spark, odd):
    utc = bag(jobs.target_save_arrival_delay(spark, odd).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert bag(jobs.target_save_arrival_delay(spark, odd).collect()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_region_outlook_fixed_columns_match_duckdb(spark, odd):
    got = jobs.region_outlook(spark, odd, None, 4)
    rows = got.collect()
    want = duck(odd).execute(tg.REGION_OUTLOOK_TIMELINE_SQL).fetchall()
    assert bag([(r.region, r.month, r.actual, r.target) for r in rows]) == bag(want)
    history = [r for r in rows if r.actual is not None]
    assert all(r.forecast is None for r in history)


def test_region_outlook_orders_history_then_future(spark, odd):
    rows = jobs.region_outlook(spark, odd, "North West", 4).collect()
    parts = [0 if r.actual is not None else 1 for r in rows]
    assert parts == sorted(parts) and 1 in parts
    for part in (0, 1):
        months = [r.month for r, p in zip(rows, parts) if p == part]
        named = [m for m in months if m is not None]
        assert named == sorted(named) and months[: len(named)] == named


def test_buckets_split_as_the_table_grows(spark, tmp_path):
    rows = lambda names, months: spark.createDataFrame(
        [(n, dt.date(2030 + m // 12, m % 12 + 1, 1), Decimal(m)) for n in names for m in range(months)], T.StructType(EDIT_SCHEMA.fields[2:4] + EDIT_SCHEMA.fields[5:6]))
    table = TargetsTable(spark, str(tmp_path / "t"), buckets=1, rows_per_bucket=50)
    table.replace_all(rows("abcdefgh", 10))
    assert table.buckets == 2
    grown = rows("a", 300)
    table.replace_region("a", grown)
    assert table.buckets == 8 and TargetsTable.open(spark, table.path).buckets == 8
    assert bag(table.read().collect()) == bag(grown.unionByName(rows("bcdefgh", 10)).collect())
    assert bag(table.read("a").collect()) == bag(grown.collect())


def test_saves_in_a_row_build_on_each_other(spark, odd, tmp_path):
    path = str(tmp_path / "targets")
    edits, sales = tables.target_edits(spark, odd), tables.monthly_sales(spark, odd)
    accepted = tg.save_verdicts(edits).where("reason is null").orderBy("saved_at", "save_id").limit(3).collect()
    for save in accepted:
        after = jobs.save_targets(spark, odd, save.save_id, path)
    chosen = edits.where(F.col("save_id").isin([s.save_id for s in accepted]))
    assert bag(after.collect()) == bag(tg.apply_edits(tg.seed_rows(sales), chosen).collect())

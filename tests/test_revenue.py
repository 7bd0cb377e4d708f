import datetime as dt

import pytest
from pyspark.sql import functions as F

from plancast.operators import revenue as ops
from plancast.plans import revenue as jobs

from .conftest import bag, duck

SQL_CASES = [
    ("complete_actuals", jobs.complete_actuals, ops.COMPLETE_ACTUALS_SQL),
    ("revenue_view", jobs.revenue_view, ops.REVENUE_VIEW_SQL),
    ("future_targets", jobs.future_targets, ops.FUTURE_TARGETS_SQL),
    ("target_plan", jobs.target_plan, ops.TARGET_PLAN_SQL),
    ("distinct_regions", jobs.distinct_regions, ops.DISTINCT_REGIONS_SQL),
    ("region_revenue", jobs.region_revenue, ops.REGION_REVENUE_SQL),
    ("monthly_region_revenue", jobs.monthly_region_revenue, ops.MONTHLY_REGION_REVENUE_SQL),
    ("actual_vs_target", jobs.actual_vs_target, ops.ACTUAL_VS_TARGET_SQL),
    ("chart_series", jobs.chart_series, ops.CHART_SERIES_SQL),
    ("sales_row_classes", jobs.sales_row_classes, ops.SALES_ROW_CLASSES_SQL),
    ("duplicate_sales_keys", jobs.duplicate_sales_keys, ops.DUPLICATE_SALES_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder).collect()
    assert bag(got) == bag(duck(folder).execute(sql).fetchall())


def test_distinct_regions_order_is_ascending_nulls_last(spark, odd):
    got = [r.region for r in jobs.distinct_regions(spark, odd).collect()]
    named = [g for g in got if g is not None]
    assert named == sorted(named)
    if None in got:
        assert got[-1] is None


def test_hand_revenue_view(hand_sales):
    rows = ops.revenue_view(hand_sales).collect()
    got = sorted((r.region, r.month.month, float(r.revenue)) for r in rows)
    assert got == [("N/E", 1, 10.0), ("N/E", 2, 13.0), ("N/E", 3, 13.0), ("N/E", 4, 16.0), ("W", 1, -2.0), ("W", 3, 10.0)]
    assert dict(ops.revenue_view(hand_sales).dtypes)["month"] == "timestamp_ntz"


def test_hand_future_targets_and_classes(hand_sales):
    fut = sorted((r.region, r.month.month, float(r.target_revenue)) for r in ops.future_targets(hand_sales).collect())
    assert fut == [("N/E", 5, 17.0), ("N/E", 6, 19.0), ("S", 5, 8.0)]
    classes = {r.region: r for r in ops.sales_row_classes(hand_sales).collect()}
    w = classes["W"]
    assert (w.rows, w.actual_rows, w.future_rows, w.half_rows, w.blank_rows, w.negative_rows) == (4, 2, 0, 1, 1, 1)
    for r in classes.values():
        assert r.actual_rows + r.future_rows + r.half_rows + r.blank_rows == r.rows


def test_hand_region_revenue_and_pivot(hand_sales):
    rev = ops.revenue_view(hand_sales)
    totals = {r.region: float(r.revenue) for r in ops.region_revenue(rev).collect()}
    assert totals == {"N/E": 52.0, "W": 8.0}
    assert [float(r.revenue) for r in ops.region_revenue(rev, "W").collect()] == [8.0]
    pivot = ops.revenue_pivot(rev, ["N/E", "W"]).collect()
    cells = [(r.month.month, r["N/E"], r["W"]) for r in pivot]
    assert [(m, float(a), None if b is None else float(b)) for m, a, b in cells] == [
        (1, 10.0, -2.0), (2, 13.0, None), (3, 13.0, 10.0), (4, 16.0, None)
    ]


def test_pivot_cells_equal_long_form(spark, small):
    regions = [r.region for r in jobs.distinct_regions(spark, small).collect() if r.region][:5]
    rev = ops.revenue_view(jobs.sales(spark, small))
    pivot = ops.revenue_pivot(rev, regions).collect()
    long = {(r.month, r.region): r.revenue for r in ops.monthly_region_revenue(rev).collect()}
    for row in pivot:
        for reg in regions:
            assert row[reg] == long.get((row.month, reg))


def test_actual_vs_target_multiplies_repeated_rows(spark, hand_sales):
    twice = hand_sales.unionByName(hand_sales.where(F.col("month") == F.lit("2030-01-01").cast("date")))
    rows = ops.actual_vs_target(ops.revenue_view(twice), ops.target_plan(twice), "N/E").collect()
    january = [r for r in rows if r.month == dt.datetime(2030, 1, 1)]
    assert len(january) == 4
    march = [r for r in rows if r.month == dt.datetime(2030, 3, 1)]
    assert march[0].target is None


def test_chart_series_keeps_null_points(hand_sales):
    avt = ops.actual_vs_target(ops.revenue_view(hand_sales), ops.target_plan(hand_sales))
    chart = ops.chart_series(avt, ["region", "month"], ["actual", "target"])
    assert chart.count() == 2 * avt.count()
    assert chart.where(F.col("value").isNull()).count() == avt.where(F.col("target").isNull()).count()


def test_revenue_view_is_live(spark, tmp_path, hand_sales):
    folder = str(tmp_path)
    hand_sales.write.parquet(f"{folder}/monthly_sales.parquet")
    view = jobs.revenue_view(spark, folder, "revenue_live_test")
    assert view.count() == 6
    hand_sales.limit(2).write.mode("append").parquet(f"{folder}/monthly_sales.parquet")
    assert spark.table("revenue_live_test").count() == 8


def test_region_name_collisions(spark):
    # Made-up region spellings for the test.
    a = spark.createDataFrame([("Metro/Central",), ("metro / central",), ("Metro/Central",), ("Île-de-France",)], "region string")
    b = spark.createDataFrame([("Ile-de-France",), ("Île-de-France",), (None,)], "region string")
    got = {(r.canonical, r.region, r.rows) for r in ops.region_name_collisions(a, b).collect()}
    assert got == {("metro/central", "Metro/Central", 2), ("metro/central", "metro / central", 1)}
    # Decomposed accents fold to the same name as composed ones.
    c = spark.createDataFrame([("\u00cele Sud",), ("I\u0302le Sud",)], "region string")
    assert ops.region_name_collisions(c).count() == 2



def test_region_name_collisions_match_python(spark, odd):
    import collections
    import re
    import unicodedata

    from plancast.sources import tables

    counts = collections.Counter()
    for name in ("monthly_sales", "store_shares", "target_edits"):
        for r in tables.read_table(spark, odd, name).select("region").collect():
            if r.region is not None:
                counts[r.region] += 1

    def canon(v):
        t = unicodedata.normalize("NFKC", v).casefold().strip()
        return re.sub(r" ?/ ?", "/", re.sub(r"\s+", " ", t))

    groups = collections.defaultdict(list)
    for value in counts:
        groups[canon(value)].append(value)
    want = {(c, v, counts[v]) for c, vs in groups.items() if len(vs) > 1 for v in vs}
    got = {tuple(r) for r in jobs.region_name_collisions(spark, odd).collect()}
    assert got == want and want

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plancast.operators import revenue as ops
from plancast.operators import stores as st
from plancast.plans import stores as jobs

from .conftest import STORE_SCHEMA, bag, duck

SQL_CASES = [
    ("store_revenue", jobs.store_revenue, st.STORE_REVENUE_SQL),
    ("orphan_stores", jobs.orphan_stores, st.ORPHAN_STORES_SQL),
    ("region_share_totals", jobs.region_share_totals, st.REGION_SHARE_TOTALS_SQL),
    ("store_id_conflicts", jobs.store_id_conflicts, st.STORE_ID_CONFLICTS_SQL),
    ("region_centroid", jobs.region_centroid, st.REGION_CENTROID_SQL),
    ("region_viewport", jobs.region_viewport, st.REGION_VIEWPORT_SQL),
    ("store_monthly_allocation", jobs.store_monthly_allocation, st.STORE_MONTHLY_ALLOCATION_SQL),
    ("store_colour", jobs.store_colour, st.STORE_COLOUR_SQL),
    ("store_map", jobs.store_map, st.STORE_MAP_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert bag(job(spark, folder).collect()) == bag(duck(folder).execute(sql).fetchall())


def totals(sales):
    return ops.region_revenue(ops.revenue_view(sales))


def allocated(hand_sales, hand_stores, region=None):
    return st.store_revenue(hand_stores, totals(hand_sales), region)


def test_hand_allocation_and_orphans(hand_sales, hand_stores):
    got = {r.store_id: r.revenue for r in allocated(hand_sales, hand_stores).collect()}
    assert got == {1: 13.0, 2: 39.0, 3: 8.0}
    names = {r.store_name for r in allocated(hand_sales, hand_stores).collect()}
    assert names == {"Store #1", "Store #2", "Store #3"}
    orphans = [(r.store_id, r.reason) for r in st.orphan_stores(hand_stores, ops.region_revenue(ops.revenue_view(hand_sales))).collect()]
    assert orphans == [(4, "no_revenue")]


def test_hand_store_map(hand_sales, hand_stores):
    rows = {r.store_id: r for r in st.store_map(hand_stores, totals(hand_sales)).collect()}
    one, two, three = rows[1], rows[2], rows[3]
    assert (one.centre_lat, one.centre_lon, one.map_zoom) == (11.0, 22.0, 5)
    assert (one.radius, two.radius) == (pytest.approx(1560.0), pytest.approx(4680.0))
    assert one.colour == [173, 160, 95, 140]
    assert one.position == [20.0, 10.0]
    assert (three.map_zoom, three.radius) == (20, pytest.approx(60.0))
    view = {r.region: r for r in st.region_viewport(hand_stores, totals(hand_sales)).collect()}
    assert (view["N/E"].zoom, view["W"].zoom, view["W"].span) == (6, 21, 0.0)
    only_w = st.store_map(hand_stores, totals(hand_sales), "W").collect()
    assert [r.store_id for r in only_w] == [3]


def test_shares_are_not_normalised_and_null_share_gives_null(spark, hand_sales):
    stores = spark.createDataFrame(
        [(1, "N/E", 1.0, 1.0, 0.5), (2, "N/E", None, 2.0, 0.4), (3, "N/E", 1.0, 1.0, None)], STORE_SCHEMA
    )
    rows = {r.store_id: r for r in st.store_map(stores, totals(hand_sales)).collect()}
    assert rows[1].revenue + rows[2].revenue == pytest.approx(0.9 * 52)
    assert rows[3].revenue is None and rows[3].radius is None
    assert rows[2].position is None
    assert rows[1].map_zoom == 20


def test_viewport_does_not_wrap_antimeridian(spark, hand_sales):
    stores = spark.createDataFrame([(1, "W", -17.0, 179.0, 0.5), (2, "W", -18.0, -179.0, 0.5)], STORE_SCHEMA)
    view = st.region_viewport(stores, totals(hand_sales)).collect()[0]
    assert view.span == 358.0 and view.zoom == 1 and view.centre_lon == 0.0


def test_allocations_sum_to_share_times_total(spark, small):
    alloc = jobs.store_revenue(spark, small)
    per_region = alloc.groupBy("region").agg(F.sum("revenue").alias("allocated"), F.sum("pct").alias("shares"))
    totals = ops.region_revenue(ops.revenue_view(jobs.tables.monthly_sales(spark, small)))
    for r in per_region.join(totals, "region").collect():
        if r.shares is not None:
            assert r.allocated == pytest.approx(r.shares * float(r.revenue), rel=1e-9)


def test_monthly_allocation_sums_to_store_revenue(spark, small):
    monthly = jobs.store_monthly_allocation(spark, small)
    summed = monthly.groupBy("region", "store_id").agg(F.sum("revenue").alias("s"), F.count(F.lit(1)).alias("n"))
    alloc = jobs.store_revenue(spark, small).groupBy("region", "store_id").agg(
        F.sum("revenue").alias("total"), F.count(F.lit(1)).alias("copies")
    )
    sales = jobs.tables.monthly_sales(spark, small)
    null_month_regions = {r.region for r in ops.revenue_view(sales).where(F.col("month").isNull()).collect()}
    for r in summed.join(alloc, ["region", "store_id"]).collect():
        if r.region in null_month_regions or r.total is None:
            continue
        assert r.s == pytest.approx(r.total, rel=1e-9)


def test_colour_is_stable_per_name(spark, small):
    a = {r.store_name: r.colour for r in jobs.store_colour(spark, small).collect()}
    b = {r.store_name: r.colour for r in jobs.store_colour(spark, small).collect()}
    assert a == b and all(c[3] == 140 and all(0 <= x <= 255 for x in c[:3]) for c in a.values())


def test_map_tiles_of_one_region_are_summed_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(st, "STORES_PER_TASK", 50)
    rows = [(i, "W", -60.0 + i % 120, -170.0 + i * 7 % 340, 0.5, 0.1 * i) for i in range(400)]
    allocated = spark.createDataFrame(rows, "store_id long, region string, lat double, lon double, pct double, revenue double")
    found = st.store_map_tiles(allocated.repartition(4, "region"), [2, 5, 12])
    tasks = defaultdict(set)
    totals = defaultdict(lambda: [0, 0.0])
    for r in found.withColumn("task", F.spark_partition_id()).collect():
        tasks[r.zoom].add(r.task)
        totals[r.zoom] = [totals[r.zoom][0] + r.stores, totals[r.zoom][1] + r.revenue]
    assert len(tasks[12]) > 1
    assert {z: (n, round(v, 6)) for z, (n, v) in totals.items()} == dict.fromkeys([2, 5, 12], (400, 7980.0))

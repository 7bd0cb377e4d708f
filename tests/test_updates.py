"""Jobs that carry tables forward, against plain-Python versions and runs from scratch."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plancast.operators import forecast as fc
from plancast.operators import revenue as ops
from plancast.plans import landing as files
from plancast.plans import targets as target_jobs
from plancast.plans import updates
from plancast.sources import landing, models, tables
from plancast.sources.sales_table import SalesTable

from .conftest import bag

LANDED = "month date, region string, target_revenue decimal(18,2), gross_sale decimal(18,2), sales_cost decimal(18,2), " \
    "landed_at timestamp_ntz, file_path string, line_no int"


def merged_in_python(sales, statements):
    """The latest statement of each month and region, by arrival, path and line, over the old rows."""
    last = {}
    for month, region, target, gross, cost, landed, path, line in statements:
        if month is not None and region is not None:
            order = (landed, path, line)
            if (month, region) not in last or last[month, region][0] < order:
                last[month, region] = order, (month, region, target, gross, cost)
    return [r for r in sales if (r[0], r[1]) not in last] + [row for _, row in last.values()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merge_is_that_of_plain_python_and_repeatable(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    rows = landing.load_files(tables.landing_lines(spark, folder), landing.SALES).rows
    statements = [tuple(r) for r in rows.select("month", "region", "target_revenue", "gross_sale", "sales_cost", "landed_at", "file_path", "line_no").collect()]
    before = [tuple(r) for r in tables.monthly_sales(spark, folder).collect()]
    want = bag(merged_in_python(before, statements))
    path = str(tmp_path / "state")
    assert bag(updates.sales_restatement_merge(spark, folder, path).collect()) == want
    assert bag(updates.sales_restatement_merge(spark, folder, path).collect()) == want
    rejected = {r.file_path for r in spark.read.parquet(f"{path}/reports/rejected_files").collect()}
    assert rejected == {r.file_path for r in files.landing_file_manifest(spark, folder).where("kind = 'sales' and not accepted").collect()}
    keyless = spark.read.parquet(f"{path}/reports/rows_without_key").count()
    assert keyless == sum(r[0] is None or r[1] is None for r in statements)


def test_files_merged_in_any_order_give_one_table(spark, tmp_path):
    # Made-up statements: equal arrivals, a line stated twice, missing keys and figures, and a day other than the first.
    day, later = dt.datetime(2030, 3, 1), dt.datetime(2030, 4, 1)
    jan, feb, odd_day = dt.date(2030, 1, 1), dt.date(2030, 2, 1), dt.date(2030, 1, 9)
    d = Decimal
    base = [(jan, "N/E", d(1), d(5), d(2)), (jan, "N/E", d(1), d(5), d(2)), (feb, "N/E", d(1), None, None), (None, "N/E", d(9), None, None), (jan, None, d(8), d(1), d(1))]
    parts = [
        [(jan, "N/E", None, d(7), d(2), day, "a.csv", 2), (jan, "N/E", None, d(8), d(2), day, "a.csv", 3), (odd_day, "W", d(3), d(4), None, day, "a.csv", 4)],
        [(jan, "N/E", d(4), None, None, day, "b.csv", 2), (None, "W", d(1), d(1), d(1), day, "b.csv", 3), (jan, None, d(1), d(1), d(1), day, "b.csv", 4)],
        [(feb, "N/E", d(2), d(6), d(1), later, "a2.csv", 9), (odd_day, "W", d(3), d(9), d(1), later, "a2.csv", 2)],
    ]
    sales = spark.createDataFrame(base, LANDED.split(", landed_at")[0])
    want = bag(merged_in_python(base, [s for p in parts for s in p]))
    for name, order in (("forth", [0, 1, 2]), ("back", [2, 1, 0, 1]), ("once", None)):
        table = SalesTable.create(spark, str(tmp_path / name), sales)
        for part in [[s for p in parts for s in p]] if order is None else [parts[i] for i in order]:
            table.merge(spark.createDataFrame(part, LANDED))
        assert bag(table.read().collect()) == want, name
    assert table.merge(spark.createDataFrame(parts[0], LANDED)).count() == 0


def test_empty_sales_table_can_be_read_and_filled(spark, tmp_path):
    path = str(tmp_path / "empty")
    assert SalesTable.open(spark, path) is None
    SalesTable.create(spark, path)
    table = SalesTable.open(spark, path)
    assert table.read().count() == 0 and ops.register_revenue_view(spark, path, "no_revenue").count() == 0
    assert table.merge(spark.createDataFrame([], LANDED)).count() == 0
    table.merge(spark.createDataFrame([(dt.date(2030, 1, 1), "W", None, Decimal(3), Decimal(1), dt.datetime(2030, 2, 1), "a", 2)], LANDED))
    assert spark.newSession().table("no_revenue").collect()[0].revenue == 2
    SalesTable.create(spark, path)
    assert table.read().count() == 0


def test_merge_rewrites_only_restated_months(spark, small, tmp_path):
    table = SalesTable.create(spark, str(tmp_path / "t"), tables.monthly_sales(spark, small))
    written = lambda: {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in (tmp_path / "t").glob("period=*")}
    before = written()
    table.merge(spark.createDataFrame([(dt.date(2026, 10, 1), "North West", None, Decimal(3), Decimal(1), dt.datetime(2026, 11, 1), "a", 2)], LANDED))
    after = written()
    assert {p for p in after if after[p] != before.get(p)} == {"period=202610"}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_refresh_keeps_saved_targets_and_model(spark, request, which, tmp_path):
    folder, path = request.getfixturevalue(which), str(tmp_path / "state")
    first = bag(updates.incremental_refresh(spark, folder, path=path).collect())
    state = updates.Planning.open(spark, path)
    sales = state.sales.read()
    edits, old = tables.target_edits(spark, folder), tables.monthly_sales(spark, folder)
    assert bag(state.targets.read().collect()) == bag(target_jobs.current_targets(old, edits).collect())
    history = bag(ops.actual_vs_target(ops.revenue_view(sales), ops.target_plan(sales)).collect())
    ahead = [r for r in first if r[2] is None]
    assert bag([r[:4] for r in first if r[2] is not None]) == history
    forecasts = {(r.series, r.ts): r.forecast for r in fc.forecast_predict(fc.forecast_fit(fc.observations(ops.revenue_view(old))), 4).collect()}
    found = {(r[0], r[1]): r[4] for r in ahead if r[4] is not None}
    assert found.keys() == forecasts.keys() and all(found[k] == pytest.approx(v, rel=1e-6) for k, v in forecasts.items())
    assert bag(updates.incremental_refresh(spark, folder, path=path).collect()) == first


def histories(sales):
    """Each region's calendar months and revenues, as often as they occur."""
    out = {}
    for r in sales.collect():
        if None not in (r.month, r.region, r.gross_sale, r.sales_cost):
            out.setdefault(r.region, Counter())[r.month.year, r.month.month, r.gross_sale - r.sales_cost] += 1
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_refit_touches_changed_regions_only(spark, request, which, tmp_path):
    folder, path = request.getfixturevalue(which), str(tmp_path / "state")
    rows = updates.incremental_refit(spark, folder, path).collect()
    state = updates.Planning.open(spark, path)
    before, after = histories(tables.monthly_sales(spark, folder)), histories(state.sales.read())
    assert {r.series: r.refitted for r in rows} == {s: before.get(s) != h for s, h in after.items()}
    anew = fc.forecast_fit(fc.observations(ops.revenue_view(state.sales.read())))
    assert bag([r[:5] for r in rows]) == bag(fc.model_summary(anew).collect())
    want = {(r.series, r.ts): r.forecast for r in fc.forecast_predict(anew, 5).collect()}
    got = {(r.series, r.ts): r.forecast for r in fc.forecast_predict(models.load_model(spark, path, updates.MODEL), 5).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(v, rel=1e-6, abs=1e-6) for k, v in want.items())
    assert not any(r.refitted for r in updates.incremental_refit(spark, folder, path).collect())


def test_refit_drops_regions_without_history_and_ignores_targets(spark, hand_sales):
    observations = lambda sales: fc.observations(ops.revenue_view(sales))
    model = fc.fit_marked(observations(hand_sales))
    changed = hand_sales.where("region != 'W'").withColumn("target_revenue", F.lit(1).cast("decimal(18,2)"))
    rows = {r.series: r.refitted for r in fc.refit_changed(model, observations(changed)).collect()}
    assert rows == {"N/E": False}
    doubled = hand_sales.unionByName(hand_sales.where("region = 'W'"))
    assert {r.series: r.refitted for r in fc.refit_changed(model, observations(doubled)).collect()} == {"N/E": False, "W": True}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_landed_outlook_needs_only_the_stored_state(spark, request, which, tmp_path):
    folder, path = request.getfixturevalue(which), str(tmp_path / "state")
    report = updates.landed_outlook(spark, folder, path=path, stores="landed_stores")
    rows = landing.load_files(tables.landing_lines(spark, folder), landing.SALES).rows
    statements = [tuple(r) for r in rows.select("month", "region", "target_revenue", "gross_sale", "sales_cost", "landed_at", "file_path", "line_no").collect()]
    merged = merged_in_python([], statements)
    actual = [(region, dt.datetime.combine(month, dt.time()), target, gross - cost) for month, region, target, gross, cost in merged if None not in (gross, cost)]
    found = report.collect()
    assert bag([r[:4] for r in found if r.actual_revenue is not None]) == bag(actual)
    assert [(r.region, r.month) for r in found] == sorted((r.region, r.month) for r in found)
    assert updates.reported(spark.newSession(), path, 6).where("forecast is not null").count() == 6 * len({a[0] for a in actual})
    stores = landing.load_files(tables.landing_lines(spark, folder), landing.STORES).rows.select(*landing.STORES.columns)
    assert bag(spark.table("landed_stores").collect()) == bag(stores.collect())
    files.load_store_files(spark, folder, "landed_stores")
    assert spark.table("landed_stores").count() == stores.count()
    assert bag(updates.landed_outlook(spark, folder, path=path, stores="landed_stores").collect()) == bag(found)

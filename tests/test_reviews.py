"""Target history, year outlook, restated revenue, map tiles and suspect months against DuckDB and plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plancast.operators import stores as st
from plancast.operators import suspects
from plancast.operators import targets as tg
from plancast.plans import forecasting, revenue, stores, targets
from plancast.sources import tables

from .conftest import STORE_SCHEMA, bag, duck

BOTH = pytest.mark.parametrize("which", ["small", "odd"])


@BOTH
def test_target_history_matches_duckdb_and_gives_the_targets_of_any_day(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = targets.target_history(spark, folder).collect()
    assert Counter(map(str, bag(rows))) == Counter(map(str, bag(duck(folder).execute(tg.TARGET_HISTORY_SQL).fetchall())))
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    times = sorted(r.valid_from for r in rows if r.valid_from)
    for at in (times[len(times) // 2], times[-1]):
        then = targets.current_targets(sales, edits.where(F.col("saved_at") <= F.lit(at))).collect()
        held = [r[:3] for r in rows if (not r.valid_from or r.valid_from <= at) and (not r.valid_to or r.valid_to > at)]
        assert Counter(map(str, bag(held))) == Counter(map(str, bag(then)))


@BOTH
def test_year_outlook_adds_up_months(spark, request, which):
    folder = request.getfixturevalue(which)
    sales = tables.monthly_sales(spark, folder)
    months, actual, last, goal = defaultdict(set), defaultdict(float), {}, defaultdict(list)
    for r in sales.where("region is not null and month is not null and gross_sale is not null and sales_cost is not null").collect():
        last[r.region] = max(last.get(r.region, (0, 0)), (r.month.year, r.month.month))
        if r.month.year == 2026:
            months[r.region].add(r.month.month)
            actual[r.region] += float(r.gross_sale - r.sales_cost)
            goal[r.region] += [r.target_revenue] if r.target_revenue is not None else []
    for r in targets.current_targets(sales, tables.target_edits(spark, folder)).where("year(month) = 2026").collect():
        if r.region in months and (2026, r.month.month) > last[r.region] and r.target_revenue is not None:
            goal[r.region].append(r.target_revenue)
    ahead = defaultdict(list)
    for r in forecasting.forecast_predict(spark, folder, 12).where("year(ts) = 2026").collect():
        ahead[r.series].append(r)
    found = {r.region: r for r in targets.year_outlook(spark, folder).collect()}
    assert set(found) == set(months)
    for region, r in found.items():
        own = ahead[region]
        assert (r.actual_months, r.forecast_months) == (len(months[region]), len(own))
        assert r.projected == pytest.approx(actual[region] + sum(f.forecast for f in own), abs=0.01)
        assert r.target == (sum(goal[region]) if goal[region] else None)
        if any(f.lower_bound is None for f in own):
            assert r.lower_bound is None and r.upper_bound is None
        else:
            assert r.lower_bound <= r.projected <= r.upper_bound
            assert r.upper_bound - r.lower_bound <= sum(f.upper_bound - f.lower_bound for f in own) * (1 + 1e-9) + 1e-6


@BOTH
def test_revenue_on_current_regions_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    monthly = {(r.region, r.month): float(r.revenue) for r in revenue.monthly_region_revenue(spark, folder).collect()}
    latest = max(m for _, m in monthly).date()
    rows = defaultdict(list)
    for r in tables.store_share_history(spark, folder).collect():
        rows[r.store_id].append(r)
    present = {}
    for store, own in rows.items():
        start = max((r.valid_from for r in own if r.valid_from <= latest), default=None)
        regions = {r.region for r in own if r.valid_from == start}
        present[store] = regions.pop() if len(regions) == 1 else None
    out, into = defaultdict(float), defaultdict(float)
    for r in stores.dated_store_allocation(spark, folder).where("revenue is not null").collect():
        if present[r.store_id] not in (None, r.region):
            out[r.region, r.month] += r.revenue
            into[present[r.store_id], r.month] += r.revenue
    found = stores.revenue_on_current_regions(spark, folder).collect()
    assert len(found) == len({(r.region, r.month) for r in found}) == len({*monthly, *into})
    assert out
    for r in found:
        key = r.region, r.month
        want = monthly.get(key, 0.0), out[key], into[key], monthly.get(key, 0.0) - out[key] + into[key]
        assert (float(r.revenue), r.moved_out, r.moved_in, r.restated) == pytest.approx(want, rel=1e-9, abs=1e-3)


@BOTH
def test_map_tiles_match_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    key = lambda r: (r[0], *r[1:4])
    found = {key(r): r[4:] for r in stores.store_map_tiles(spark, folder).collect()}
    want = {key(r): r[4:] for r in duck(folder).execute(st.STORE_MAP_TILES_SQL).fetchall()}
    assert set(found) == set(want)
    for k, values in found.items():
        assert [v is None for v in values] == [v is None for v in want[k]]
        assert [v for v in values if v is not None] == pytest.approx([v for v in want[k] if v is not None])


def test_map_tiles_at_the_edges(spark):
    places = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (91.0, 0.0), (None, 0.0), (float("nan"), 0.0)]
    allocated = spark.createDataFrame([(i, "W", a, o, 0.5) for i, (a, o) in enumerate(places)], STORE_SCHEMA).withColumn("revenue", F.lit(None).cast("double"))
    found = {(r.zoom, r.tile_x, r.tile_y): (r.stores, r.revenue) for r in st.store_map_tiles(allocated, [0, 3]).collect()}
    assert found == {(0, 0, 0): (3, None), (3, 7, 0): (1, None), (3, 0, 7): (1, None), (3, 4, 4): (1, None)}


def expected_without(ts, ys, i):
    """Least squares on all months but one, with levels per calendar month where they are long enough."""
    keep = np.arange(len(ts)) != i
    t, y = ts[keep], ys[keep]
    season = (t % 12 == ts[i] % 12).sum() >= 2 and len(t) >= 24
    levels = sorted(set(t % 12)) if season else [None]
    trend = [1] if len(t) >= 12 else []
    design = lambda t: np.column_stack([*[(t % 12 == s) if season else np.ones(len(t)) for s in levels], *[k * t for k in trend]]).astype(float)
    fit = np.linalg.lstsq(design(t), y, rcond=None)[0]
    return float(np.clip(design(ts[i : i + 1]) @ fit, 2 * y.min() - y.max(), 2 * y.max() - y.min())[0])


def test_suspect_months(spark):
    rng = np.random.default_rng(4)
    series = {"long": np.r_[0:20, 23:60], "year": np.arange(14), "few": np.arange(4), "three": np.arange(3), "one": np.arange(1)}
    values = {k: 100 + t + 20 * (t % 12 == 3) + rng.normal(0, 3, len(t)) for k, t in series.items()}

    def judged(values):
        rows = [(k, int(t), 1, float(y), 0.0) for k, ts in series.items() for t, y in zip(ts, values[k])]
        df = spark.createDataFrame(rows, "series string, t int, n long, sy double, m2 double")
        found = suspects.suspect_months(df).collect()
        assert len(found) == len(rows)
        return {(r.series, (r.month.year - 2000) * 12 + r.month.month - 1): r for r in found}

    first = judged(values)
    for k, ts in series.items():
        for i, t in enumerate(ts):
            r = first[k, int(t)]
            assert (r.expected is None) == (k == "one") and (r.suspect is None) == (r.lower_bound is None) == (k in ("one", "three"))
            if k != "one":
                assert r.expected == pytest.approx(expected_without(ts, values[k], i))
    assert sum(r.suspect for (k, _), r in first.items() if k == "long") <= 1
    wrong = {k: v.copy() for k, v in values.items()}
    wrong["long"][30] = 10 * values["long"].max()
    second = judged(wrong)
    at = "long", int(series["long"][30])
    assert second[at].suspect and second[at][3:6] == first[at][3:6]
    assert all(second[k] == first[k] for k in first if k[0] != "long")


@BOTH
def test_every_actual_month_is_judged(spark, request, which):
    folder = request.getfixturevalue(which)
    found = forecasting.suspect_actuals(spark, folder).collect()
    months = {(r.region, dt.datetime(r.month.year, r.month.month, 1)) for r in revenue.monthly_region_revenue(spark, folder).collect()}
    assert {(r.series, r.month) for r in found} == months and len(found) == len(months)
    assert all(r.lower_bound is None or r.lower_bound <= r.expected <= r.upper_bound for r in found)

"""Successive files, region spellings, forecast comparison and drafted targets against plain-Python versions."""

from collections import Counter, defaultdict

import pytest

from plancast.functions.columns import canonical_region_text
from plancast.operators import forecast as fc
from plancast.operators import revenue as ops
from plancast.operators import targets as tg
from plancast.plans import forecasting, revenue, stores, targets
from plancast.sources import landing, tables

from .conftest import bag


def landed(spark, lines, kind):
    return landing.load_files(lines, kind).rows.collect()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_revisions_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    stated = {}
    for r in sorted(landed(spark, tables.landing_lines(spark, folder), landing.SALES), key=lambda r: r.line_no):
        if None not in (r.month, r.region, r.gross_sale, r.sales_cost):
            stated[r.month, r.region, r.file_path] = r.landed_at, r.file_path, r.gross_sale - r.sales_cost
    by_key = defaultdict(list)
    for (month, region, _), s in stated.items():
        by_key[month, region].append(s)
    want = []
    for key, all_of in by_key.items():
        all_of.sort()
        if len(all_of) > 1:
            money = [s[2] for s in all_of]
            moved = [b[0] for a, b in zip(all_of, all_of[1:]) if a[2] != b[2]]
            want.append((*key, len(money), len(moved), money[0], money[-1], min(money), max(money), moved[-1] if moved else all_of[0][0]))
    assert bag(revenue.revenue_revisions(spark, folder).collect()) == bag(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stale_shares_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = tables.all_landing_lines(spark, folder)
    last_sale, last_store = {}, {}
    for r in landed(spark, lines, landing.SALES):
        last_sale[r.region] = max(r.landed_at, last_sale.get(r.region, r.landed_at))
    rows = [r for r in landed(spark, lines, landing.STORES) if r.store_id is not None]
    for r in rows:
        last_store[r.store_id] = max(r.landed_at, last_store.get(r.store_id, r.landed_at))
    want = {(r.store_id, r.region, r.landed_at, last_sale[r.region]) for r in rows
            if r.region in last_sale and r.region is not None and last_store[r.store_id] == r.landed_at < last_sale[r.region]}
    assert bag(stores.stale_store_shares(spark, folder).collect()) == bag(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_region_names_conform(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    names = ("monthly_sales", "store_shares", "target_edits")
    before = {n: [tuple(r) for r in tables.read_table(spark, folder, n).collect()] for n in names}
    at = {n: [c for c, _ in tables.SCHEMAS[n]].index("region") for n in names}
    rows = Counter(r[at[n]] for n in names for r in before[n] if r[at[n]] is not None)
    main = {}
    for name in sorted(rows, key=lambda n: (-rows[n], n.encode())):
        main.setdefault(canonical_region_text(name), name)
    change = lambda n, r: tuple(main[canonical_region_text(v)] if i == at[n] and v is not None else v for i, v in enumerate(r))
    out, again = str(tmp_path / "out"), str(tmp_path / "again")
    revenue.conform_region_names(spark, folder, out)
    for n in names:
        assert bag(tables.read_table(spark, out, n).collect()) == bag(change(n, r) for r in before[n])
    strays = spark.read.parquet(f"{out}/replaced_spellings.parquet").collect()
    assert {(r.region, r.main, r.rows) for r in strays} == {(s, main[canonical_region_text(s)], k) for s, k in rows.items() if main[canonical_region_text(s)] != s}
    revenue.conform_region_names(spark, out, again)
    assert spark.read.parquet(f"{again}/replaced_spellings.parquet").count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_own_forecasts_see_only_earlier_months(spark, request, which):
    folder = request.getfixturevalue(which)
    observations = fc.observations(forecasting.revenue(spark, folder))
    actual = {(r.region, r.month): float(r.revenue) for r in ops.monthly_region_revenue(forecasting.revenue(spark, folder)).collect()}
    host = {tuple(r) for r in forecasting.series_key(spark, folder).collect()}
    want = {}
    for run in {r[6] for r in host}:
        start = run.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        rows = [r for r in host if r[6] == run and r[2] >= start and (r[1], r[2]) in actual]
        model = fc.forecast_fit(observations.where(f"ts < timestamp_ntz'{start}'"))
        own = {(r.series, r.ts.replace(day=1)): r.forecast for r in fc.forecast_predict(model, 90).collect()} if rows else {}
        for region in {r[1] for r in rows}:
            mine = [r for r in rows if r[1] == region]
            error = lambda values: sum(abs(v - actual[region, r[2]]) for v, r in zip(values, mine)) / len(mine)
            known = [own.get((region, r[2].replace(day=1))) for r in mine]
            want[region, run] = len(mine), error([r[3] for r in mine]), None if None in known else error(known)
    found = {(r.region, r.run_at): r for r in forecasting.own_vs_host_forecast(spark, folder).collect()}
    assert found.keys() == want.keys() and found
    for key, (months, host_mae, own_mae) in want.items():
        r = found[key]
        assert r.months == months and r.host_mae == pytest.approx(host_mae)
        assert r.own_mae == (None if own_mae is None else pytest.approx(own_mae, rel=1e-6))
        assert r.own_better == (None if own_mae is None else own_mae < host_mae)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_drafts_are_saves_that_apply(spark, request, which, tmp_path):
    folder, path = request.getfixturevalue(which), str(tmp_path / "drafts")
    drafts = targets.draft_target_edits(spark, folder, path=path).collect()
    sales, edits = tables.monthly_sales(spark, folder), tables.target_edits(spark, folder)
    current = targets.current_targets(sales, edits)
    totals = defaultdict(lambda: None)
    for r in current.collect():
        if r.region is not None and r.month is not None:
            totals[r.region, r.month] = r.target_revenue if totals[r.region, r.month] is None else totals[r.region, r.month] + (r.target_revenue or 0)
    forecasts = {(r.series, r.ts.date()): r.forecast for r in forecasting.forecast_predict(spark, folder, 12).collect()}
    assert {(r.region, r.month): r.current_target for r in drafts} == {k: v for k, v in totals.items() if k in forecasts}
    assert all(r.forecast == pytest.approx(forecasts[r.region, r.month]) and abs(float(r.proposed_target) - r.forecast) <= 0.5 for r in drafts)
    saves = spark.read.parquet(path)
    assert tg.rejected_saves(saves).count() == 0 and saves.columns == edits.columns
    assert saves.select("region").distinct().count() == saves.select("save_id").distinct().count() == len({r.region for r in drafts})
    after = defaultdict(list)
    for r in tg.apply_edits(current, saves).collect():
        after[r.region, r.month].append(r.target_revenue)
    assert all(after[r.region, r.month] == [r.proposed_target] for r in drafts)

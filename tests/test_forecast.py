import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pytest

from plancast.operators import forecast as fc
from plancast.operators import revenue as ops
from plancast.plans import forecasting as jobs
from plancast.sources import models

Z = NormalDist().inv_cdf(0.975)


def month(y, m):
    return dt.datetime(y, m, 1)


def predictions(df):
    return {(r.series, r.ts): (r.forecast, r.lower_bound, r.upper_bound) for r in df.collect()}


def test_hand_case(hand_sales):
    model = fc.forecast_fit(fc.observations(ops.revenue_view(hand_sales)))
    kinds = {r.series: r for r in model.collect()}
    assert set(kinds) == {"N/E", "W"}
    ne = kinds["N/E"]
    assert ne.kind == "trend" and ne.slope == pytest.approx(1.8) and ne.variance == pytest.approx(0.9)
    got = predictions(fc.forecast_predict(model, 3))
    expected = {
        month(2030, 5): (17.5, 14.56, 20.44),
        month(2030, 6): (19.3, 15.72, 22.88),
        month(2030, 7): (21.1, 16.82, 25.38),
    }
    for ts, (f, lo, hi) in expected.items():
        gf, glo, ghi = got[("N/E", ts)]
        assert (round(gf, 2), round(glo, 2), round(ghi, 2)) == (f, lo, hi)
    for m in (4, 5, 6):
        assert got[("W", month(2030, m))] == (4.0, None, None)
    assert not [k for k in got if k[0] == "S"]


def seasonal_frame(spark, noise=True, gap=False, series=("a", "b"), months=36):
    rng = np.random.default_rng(7)
    rows = []
    for j, s in enumerate(series):
        for i in range(months):
            if gap and i == 17:
                continue
            y, m = 2020 + i // 12, i % 12 + 1
            value = 1000 + 50 * j + 7.5 * i + 40 * math.sin(m) + (rng.normal(0, 5) if noise else 0.0)
            rows.append((s, dt.datetime(y, m, 1), float(value)))
            if noise and i == 5:
                rows.append((s, dt.datetime(y, m, 1), float(value + 3)))
    return spark.createDataFrame(rows, "series string, ts timestamp_ntz, revenue double"), rows


def lstsq_forecast(rows, series, horizon):
    pts = [(ts, v) for s, ts, v in rows if s == series]
    t = np.array([ts.year * 12 + ts.month - 1 for ts, _ in pts], dtype=float)
    y = np.array([v for _, v in pts])
    X = np.zeros((len(t), 13))
    X[np.arange(len(t)), (t % 12).astype(int)] = 1.0
    X[:, 12] = t
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sigma2 = resid @ resid / (len(t) - 13)
    inv = np.linalg.inv(X.T @ X)
    out = []
    for k in range(1, horizon + 1):
        tk = t.max() + k
        x0 = np.zeros(13)
        x0[int(tk % 12)] = 1.0
        x0[12] = tk
        f = x0 @ beta
        se = math.sqrt(sigma2 * (1 + x0 @ inv @ x0))
        out.append((f, f - Z * se, f + Z * se))
    return out


def test_matches_numpy_least_squares(spark):
    df, rows = seasonal_frame(spark)
    got = fc.forecast_predict(fc.forecast_fit(df), 5).orderBy("series", "ts").collect()
    for s in ("a", "b"):
        mine = [(r.forecast, r.lower_bound, r.upper_bound) for r in got if r.series == s]
        for a, b in zip(mine, lstsq_forecast(rows, s, 5)):
            assert a == pytest.approx(b, rel=1e-9)


def test_recovers_noiseless_trend_and_season_with_gap(spark):
    for gap in (False, True):
        df, _ = seasonal_frame(spark, noise=False, gap=gap, series=("a",))
        got = fc.forecast_predict(fc.forecast_fit(df), 12).collect()
        assert len(got) == 12
        for r in got:
            i = (r.ts.year - 2020) * 12 + r.ts.month - 1
            assert r.forecast == pytest.approx(1000 + 7.5 * i + 40 * math.sin(r.ts.month), rel=1e-9)
            # Bounds collapse to the forecast, up to double rounding relative to the level.
            assert r.upper_bound - r.lower_bound == pytest.approx(0.0, abs=1e-7 * abs(r.forecast))


def test_short_horizon_is_prefix_of_long_and_partitioning_does_not_matter(spark, small):
    rev = ops.revenue_view(jobs.tables.monthly_sales(spark, small))
    model = fc.forecast_fit(fc.observations(rev))
    short = predictions(fc.forecast_predict(model, 3))
    long = predictions(fc.forecast_predict(model, 7))
    assert short and all(long[k] == v for k, v in short.items())
    assert len(long) == len(short) * 7 // 3
    shuffled = predictions(fc.forecast_predict(fc.forecast_fit(fc.observations(rev.repartition(5))), 7))
    for k, v in long.items():
        assert shuffled[k] == pytest.approx(v, rel=1e-9, nan_ok=True) if v[1] is not None else shuffled[k] == v


def test_bounds_bracket_forecast_and_tz_independence(spark, odd):
    rows = predictions(jobs.forecast_predict(spark, odd, 4))
    for f, lo, hi in rows.values():
        assert f is not None
        assert (lo is None) == (hi is None)
        if lo is not None:
            assert lo <= f <= hi
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert predictions(jobs.forecast_predict(spark, odd, 4)) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_forecast_starts_after_each_series_last_month(spark, small):
    model = {r.series: r.last_month for r in jobs.fit_model(spark, small).collect()}
    for r in jobs.forecast_predict(spark, small, 2).collect():
        last = model[r.series]
        assert r.ts in (
            dt.datetime(last.year + (last.month) // 12, last.month % 12 + 1, 1),
            dt.datetime(last.year + (last.month + 1) // 12, (last.month + 1) % 12 + 1, 1),
        )


def test_model_store_round_trip(spark, small, tmp_path):
    model = jobs.fit_model(spark, small)
    before = predictions(fc.forecast_predict(model, 4))
    models.save_model(model, str(tmp_path), "m")
    models.save_model(model.limit(1), str(tmp_path), "m")
    models.save_model(model, str(tmp_path), "m")
    after = predictions(fc.forecast_predict(models.load_model(spark.newSession(), str(tmp_path), "m"), 4))
    assert after == before
    assert bag_equal(jobs.forecast_model_store(spark, small), before)


def bag_equal(df, expected):
    return predictions(df) == expected


def test_holdout_fixed_columns_match_brute_force(spark, small):
    got = {r.series: r for r in jobs.forecast_holdout_accuracy(spark, small, 4).collect()}
    rev = ops.revenue_view(jobs.tables.monthly_sales(spark, small)).toPandas()
    rev = rev[rev.region.notna() & rev.month.notna()]
    rev["t"] = rev.month.dt.year * 12 + rev.month.dt.month - 1
    rev["revenue"] = rev.revenue.astype(float)
    checked = 0
    for s, g in rev.groupby("region"):
        months = sorted(g.t.unique())
        if len(months) <= 4:
            assert s not in got
            continue
        means = g.groupby("t").revenue.mean()
        hold = months[-4:]
        naive = [abs(means[t - 12] - means[t]) for t in hold if t - 12 in means.index]
        row = got[s]
        assert row.months == 4
        if naive:
            assert row.naive_mae == pytest.approx(sum(naive) / len(naive), rel=1e-9)
        else:
            assert row.naive_mae is None
        assert 0 <= row.covered <= 4
        checked += 1
    assert checked == len(got)


def test_backtest_fixed_columns(spark, small):
    got = jobs.rolling_origin_backtest(spark, small, ("2026-08-01", "2026-10-01"), 3).collect()
    rev = ops.revenue_view(jobs.tables.monthly_sales(spark, small)).toPandas()
    rev = rev[rev.region.notna() & rev.month.notna()]
    rev["t"] = rev.month.dt.year * 12 + rev.month.dt.month - 1
    expected = set()
    for origin in (2026 * 12 + 7, 2026 * 12 + 9):
        train = rev[rev.t <= origin]
        for s, g in train.groupby("region"):
            last = g.t.max()
            for k in (1, 2, 3):
                t = last + k
                expected.add((s, origin, t))
    mine = {(r.series, r.origin.year * 12 + r.origin.month - 1, r.ts.year * 12 + r.ts.month - 1) for r in got}
    assert mine == expected
    means = rev.assign(revenue=rev.revenue.astype(float)).groupby(["region", "t"]).revenue.mean()
    for r in got:
        t = r.ts.year * 12 + r.ts.month - 1
        want = means.get((r.series, t))
        assert (r.actual is None and want is None) or r.actual == pytest.approx(want, rel=1e-9)


def test_model_summary_matches_duckdb(spark, small, odd):
    from .conftest import bag, duck

    for folder in (small, odd):
        got = jobs.forecast_fit(spark, folder).collect()
        assert bag(got) == bag(duck(folder).execute(fc.FORECAST_FIT_SQL).fetchall())


def test_backtest_coverage_matches_brute_force(spark, small):
    monthly = fc.monthly_observations(fc.observations(ops.revenue_view(jobs.tables.monthly_sales(spark, small))))
    rows = fc.rolling_origin_backtest(monthly, jobs.BACKTEST_ORIGINS, 3).toPandas()
    got = {r.months_ahead: r for r in jobs.backtest_coverage(spark, small).collect()}
    for k, g in rows.groupby("months_ahead"):
        with_actual = g[g.actual.notna()]
        bounded = with_actual[with_actual.lower_bound.notna()]
        inside = bounded[(bounded.lower_bound <= bounded.actual) & (bounded.actual <= bounded.upper_bound)]
        r = got[k]
        assert (r.forecasts, r.with_actual, r.with_bounds, r.covered) == (len(g), len(with_actual), len(bounded), len(inside))
        if len(with_actual):
            assert r.mean_abs_error == pytest.approx((with_actual.forecast - with_actual.actual).abs().mean(), rel=1e-9)
    assert set(got) <= {1, 2, 3, 4, 5, 6}


def test_outlook_fixed_columns_match_duckdb(spark, small, odd):
    from plancast.operators.outlook import REVENUE_OUTLOOK_TIMELINE_SQL

    from .conftest import bag, duck

    for folder in (small, odd):
        got = jobs.revenue_outlook(spark, folder, 4).select("region", "month", "target_revenue", "actual_revenue")
        want = duck(folder).execute(REVENUE_OUTLOOK_TIMELINE_SQL).fetchall()
        assert bag(got.collect()) == bag(want)


def test_outlook_is_ordered_by_region_then_month_nulls_last(spark, odd):
    rows = [(r.region, r.month) for r in jobs.revenue_outlook(spark, odd, 4).select("region", "month").collect()]
    keys = [(reg is None, reg or "", m is None, m or dt.datetime.min) for reg, m in rows]
    assert keys == sorted(keys)


def test_stack_and_forecast_vs_target_fixed_columns_match_duckdb(spark, odd):
    from plancast.operators.outlook import FORECAST_VS_TARGET_TIMELINE_SQL, STACK_TIMELINE_SQL
    from plancast.plans import targets as target_jobs

    from .conftest import bag, duck

    con = duck(odd)
    stack = jobs.stack_actual_forecast(spark, odd, 4).select("region", "month", "actual_revenue")
    assert bag(stack.collect()) == bag(con.execute(STACK_TIMELINE_SQL).fetchall())
    matched = target_jobs.forecast_vs_target(spark, odd, 4).select("region", "month", "target")
    assert bag(matched.collect()) == bag(con.execute(FORECAST_VS_TARGET_TIMELINE_SQL).fetchall())


def test_select_series_is_the_regions_part_of_the_forecast(spark, small):
    want = [r[1:] for r in jobs.forecast_predict(spark, small, 6).where("series = 'North West'").orderBy("ts").collect()]
    found = jobs.select_series(spark, small, "North West", 6).orderBy("month").collect()
    assert found[0].__fields__ == ["month", "forecast", "lower_bound", "upper_bound"] and len(found) == 6
    assert all(f.month == w[0] and list(f[1:]) == pytest.approx(list(w[1:])) for f, w in zip(found, want))


def test_report_from_a_stored_model_fits_nothing(spark, small):
    from plancast.session import work_root

    fresh = jobs.revenue_outlook(spark, small, 3)
    models.save_model(jobs.fit_model(spark, small), work_root(spark), "kept")
    report = jobs.revenue_outlook(spark, small, 3, models.load_model(spark, work_root(spark), "kept"))
    assert "season" in fresh._jdf.queryExecution().toString() and "by_season" not in report._jdf.queryExecution().toString()
    assert [r[:4] for r in report.collect()] == [r[:4] for r in fresh.collect()]

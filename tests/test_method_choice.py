"""The chosen forecasting method against plain-Python predictions of the same months."""

from collections import Counter, defaultdict

import pytest

from plancast.operators import forecast as fc
from plancast.operators import method_choice
from plancast.plans import forecasting
from plancast.sources import models
from plancast.session import work_root

H = 3
# Made-up histories: a trend with season, a repeated year, a level that jumps about, a gap, and too few months.
SERIES = {
    "trend": {t: 100.0 + 5 * t + 30 * (t % 12 == 6) for t in range(48)},
    "repeat": {t: 100.0 + (t * 7 % 12) ** 2 + (50 if t < 12 else 0) for t in range(40)},
    "level": {t: 100.0 + (t * 37 % 11) for t in range(40)},
    "gap": {t: 50.0 + t % 5 for t in range(40) if not 20 <= t < 35},
    "short": {0: 5.0, 1: 6.0},
}


def test_errors_and_choice_match_plain_python(spark):
    rows = [(k, t, 1, y, 0.0) for k, own in SERIES.items() for t, y in own.items()]
    monthly = spark.createDataFrame(rows, "series string, t int, n long, sy double, m2 double")
    model = fc.fit_monthly(monthly)
    predictions = method_choice.past_predictions(monthly, H)
    seen = defaultdict(dict)
    for r in predictions.collect():
        seen[r.series][r.t] = r
    for k, own in SERIES.items():
        scored = [t for t in own if any(o <= t - H for o in own)][-12:]
        assert sorted(seen[k]) == scored
        for t in scored:
            known = {o: y for o, y in own.items() if o <= t - H}
            recent = [y for o, y in known.items() if o > t - H - 12]
            assert seen[k][t].last_year == known.get(t - 12, known[max(known)])
            assert seen[k][t].recent_mean == pytest.approx(sum(recent) / len(recent) if recent else known[max(known)])
    at = 47
    past = fc.predict_at(fc.fit_monthly(monthly.where(f"series = 'trend' and t <= {at - H}")).selectExpr("*", f"{at} as t"), fc.F.col("t")).first()
    assert seen["trend"][at].fit == pytest.approx(past.forecast)
    choice = method_choice.method_choice(model, predictions)
    found = {r.series: r for r in choice.collect()}
    assert found["trend"].method == "fit" and found["repeat"].method == "last_year" and found["repeat"].best_mae == 0
    assert (found["short"].scored_months, found["short"].method, found["short"].best_mae) == (0, "fit", None)
    ahead = defaultdict(list)
    for r in fc.forecast_predict(method_choice.chosen_model(model, monthly, choice), H).orderBy("ts").collect():
        ahead[r.series].append(r.forecast)
    assert ahead["repeat"] == [SERIES["repeat"][t] for t in (28, 29, 30)]
    assert all(len(a) == H for a in ahead.values()) and set(ahead) == set(SERIES)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_choice_is_stored_and_predicts_every_region(spark, request, which, tmp_path):
    folder, path = request.getfixturevalue(which), str(tmp_path / "forecast")
    found = forecasting.forecast_method_choice(spark, folder, name=f"choice-{which}", path=path).collect()
    model = models.load_model(spark, work_root(spark), f"choice-{which}")
    assert {r.series for r in found} == {r.series for r in model.collect()} and len(found) == model.count()
    assert all(r.best_mae <= min(r.fit_mae, r.last_year_mae) for r in found if r.scored_months)
    assert Counter(r.series for r in spark.read.parquet(path).collect()) == {r.series: 4 for r in found}

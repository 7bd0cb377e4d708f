"""Revenue forecast per series: linear trend plus month-of-year effects.

The model is ordinary least squares on ``y = level[season] + slope * t`` with
one level per calendar month (season) and a slope shared by all seasons
(Hyndman and Athanasopoulos, *Forecasting: Principles and Practice*, ch. 7).
It has a closed form in grouped sums, so fitting is a chain of aggregations:
per series and month (which compresses raw rows, combining partially on every
map task, so no series however large is gathered into one task), then per
series and season, then per series.  Everything after the first step works
on at most one row per series and calendar month, and gaps in a history need
no special handling.

Which model a series gets depends on its history:

* every calendar month seen in at least two different years: trend and
  season (12 levels);
* otherwise, at least three distinct months: trend with one level;
* one or two distinct months: the mean, with no bounds;
* no usable rows: no model row, so no forecast.

Prediction bounds are ``forecast +- z * sigma * sqrt(1 + 1/n_s + (t - t_s)^2 / Sxx)``
at level 0.95 by default.  They use the normal quantile, so they are too
narrow for short histories.

A fitted model is a DataFrame with one row per series; prediction is a
narrow projection of it (no join, no shuffle), for any horizon.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEASONS = 12
# Months are counted from January 2000 so squared month numbers stay small.
EPOCH_MONTH = 2000 * 12
DEFAULT_LEVEL = 0.95

MODEL_SUMMARY = ["series", "observations", "months", "first_month", "last_month"]
FORECAST_COLUMNS = ["series", "ts", "forecast", "lower_bound", "upper_bound"]


def month_number(c: Column | str) -> Column:
    """Calendar month of a date or timestamp as a count of months since 2000-01."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.year(col) * 12 + F.month(col) - 1 - EPOCH_MONTH).cast("int")


def month_of_number(t: Column) -> Column:
    """Midnight on the first day of month number ``t``."""
    m = t + F.lit(EPOCH_MONTH)
    return F.make_timestamp_ntz(
        F.floor(m / 12).cast("int"), (F.pmod(m, F.lit(12)) + 1).cast("int"), F.lit(1),
        F.lit(0), F.lit(0), F.lit(0),
    )


def observations(revenue: DataFrame) -> DataFrame:
    """Forecast observations from the revenue view: one per row with a region
    and a month, the region as series.  Repeated rows count each time."""
    return revenue.where(F.col("region").isNotNull() & F.col("month").isNotNull()).select(
        F.col("region").alias("series"), F.col("month").alias("ts"), F.col("revenue")
    )


def monthly_observations(
    df: DataFrame,
    series_col: str = "series",
    time_col: str = "ts",
    value_col: str = "revenue",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compress observations to one row per series and calendar month: count
    ``n``, sum ``sy`` and the sum of squared deviations from the month's mean
    ``m2`` (a numerically stable aggregate).  Rows with a NULL series, time
    or value are dropped."""
    y = F.col(value_col).cast("double")
    return (
        df.where(F.col(series_col).isNotNull() & F.col(time_col).isNotNull() & y.isNotNull())
        .select(*keys, F.col(series_col).alias("series"), month_number(time_col).alias("t"), y.alias("y"))
        .groupBy(*keys, "series", "t")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("y").alias("sy"),
            (F.var_pop("y") * F.count(F.lit(1))).alias("m2"),
        )
    )


def fit_monthly(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit one model per (keys, series) from ``monthly_observations`` rows.

    Each series is first centred on its own mean month and mean value (a
    window over its monthly rows, at most one row per calendar month), so the
    sums of squares below are of deviations and do not cancel.  Sums are then
    taken per (series, season) and gathered into one sorted array of at most
    twelve seasons per series.
    """
    group = [*keys, "series"]
    per_series = Window.partitionBy(*group)
    weight = F.sum("n").over(per_series)
    ref_t = F.sum(F.col("n") * F.col("t")).over(per_series) / weight
    ref_y = F.sum("sy").over(per_series) / weight
    centred = monthly.select(
        *group, "t", "n", "m2",
        ref_t.alias("ref_t"),
        ref_y.alias("ref_y"),
        (F.col("t") - ref_t).alias("u"),
        (F.col("sy") / F.col("n") - ref_y).alias("v"),
    )
    n, u, v = F.col("n").cast("double"), F.col("u"), F.col("v")
    seasons = centred.groupBy(*group, F.pmod(F.col("t"), F.lit(SEASONS)).alias("season")).agg(
        F.max("ref_t").alias("ref_t"),
        F.max("ref_y").alias("ref_y"),
        F.sum(n).alias("n"),
        F.sum(n * u).alias("st"),
        F.sum(n * v).alias("sy"),
        F.sum(n * u * u).alias("stt"),
        F.sum(n * u * v).alias("sty"),
        F.sum(F.col("m2") + n * v * v).alias("syy"),
        F.count(F.lit(1)).alias("months"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    return fit_seasons(seasons, keys)


def fits_before(monthly: DataFrame, cutoffs: Sequence[int] | Column) -> DataFrame:
    """One model per series and cut-off (a month number, as ``cutoff``), fitted on
    the months before it only.  ``cutoffs`` may be an array column, with each series' own.

    History is not copied for each cut-off: running sums per series and season
    hold the sums of every prefix, and a cut-off takes those of the last month
    before it.  Sums are centred on the series' first month, which lies before
    every cut-off that it has a model for.
    """
    season = F.pmod(F.col("t"), F.lit(SEASONS))
    from_first = Window.partitionBy("series").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = cutoffs if isinstance(cutoffs, Column) else F.array(*[F.lit(int(c)) for c in cutoffs])
    centred = monthly.select(
        "series", "t", "n", "m2", season.alias("season"), wanted.cast("array<int>").alias("wanted"),
        F.first("t").over(from_first).cast("double").alias("ref_t"),
        F.first(F.col("sy") / F.col("n")).over(from_first).alias("ref_y"),
        (F.col("sy") / F.col("n")).alias("y"),
    ).withColumns({"u": F.col("t") - F.col("ref_t"), "v": F.col("y") - F.col("ref_y")})
    by_month = Window.partitionBy("series", "season").orderBy("t")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, u, v = F.col("n").cast("double"), F.col("u"), F.col("v")
    sums = {"n": n, "st": n * u, "sy": n * v, "stt": n * u * u, "sty": n * u * v, "syy": F.col("m2") + n * v * v}
    running = centred.select(
        "series", "season", "t", "ref_t", "ref_y", "wanted",
        *[F.sum(c).over(so_far).alias(name) for name, c in sums.items()],
        F.count(F.lit(1)).over(so_far).alias("months"),
        F.first("t").over(so_far).alias("first_t"),
        F.col("t").alias("last_t"),
        F.lead("t").over(by_month).alias("next_t"),
    )
    ends_here = F.filter(
        "wanted",
        lambda c: (c > F.col("t")) & (F.col("next_t").isNull() | (c <= F.col("next_t"))),
    )
    return fit_seasons(running.withColumn("cutoff", F.explode(ends_here)), ["cutoff"])


def fit_seasons(seasons: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit one model per (keys, series) from the sums of its seasons, at most twelve rows each."""
    group = [*keys, "series"]
    stats = ["n", "st", "sy", "stt", "sty", "syy"]
    series = seasons.groupBy(*group).agg(
        F.max("ref_t").alias("ref_t"),
        F.max("ref_y").alias("ref_y"),
        F.sum("months").alias("months"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        *[F.sum(c).alias(f"{c}_all") for c in stats],
        F.count_if(F.col("months") >= 2).alias("full_seasons"),
        F.array_sort(F.collect_list(F.struct("season", *stats))).alias("by_season"),
    )

    seasonal = F.col("full_seasons") == SEASONS

    def centred_sum(raw: str, a: str, b: str) -> Column:
        # Seasonal: sum of the per-season centred sums; otherwise one level.
        per_season = F.aggregate(
            F.col("by_season"), F.lit(0.0), lambda acc, x: acc + x[raw] - x[a] * x[b] / x["n"]
        )
        overall = F.col(f"{raw}_all") - F.col(f"{a}_all") * F.col(f"{b}_all") / F.col("n_all")
        return F.when(seasonal, per_season).otherwise(overall)

    one_level = F.array_repeat(
        F.struct(F.lit(0).cast("int").alias("season"), *[F.col(f"{c}_all").alias(c) for c in stats]),
        SEASONS,
    )
    sums = series.select(
        *group, "ref_t", "ref_y", "months", "first_t", "last_t", "n_all",
        F.when(seasonal, "seasonal").when(F.col("months") >= 3, "trend").otherwise("mean").alias("kind"),
        (F.col("n_all") - F.when(seasonal, float(SEASONS)).otherwise(1.0) - 1.0).alias("dof"),
        centred_sum("stt", "st", "st").alias("sxx"),
        centred_sum("sty", "st", "sy").alias("sxy"),
        centred_sum("syy", "sy", "sy").alias("syy"),
        F.when(seasonal, F.col("by_season")).otherwise(one_level).alias("levels"),
    )
    fitted = F.col("kind") != "mean"
    slope = F.when(fitted, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    sloped = sums.select("*", slope.alias("slope"))
    variance = F.when(
        fitted & (F.col("dof") > 0),
        F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") * F.col("sxy")) / F.col("dof"),
    )
    return sloped.select(
        *group,
        F.col("n_all").cast("bigint").alias("observations"),
        F.col("months").cast("bigint").alias("months"),
        month_of_number(F.col("first_t")).alias("first_month"),
        month_of_number(F.col("last_t")).alias("last_month"),
        "kind",
        "last_t",
        "slope",
        variance.alias("variance"),
        F.when(fitted, F.col("sxx")).alias("sxx"),
        F.transform("levels", lambda x: x["n"]).alias("season_n"),
        F.transform("levels", lambda x: x["st"] / x["n"] + F.col("ref_t")).alias("season_t"),
        F.transform("levels", lambda x: x["sy"] / x["n"] + F.col("ref_y")).alias("season_y"),
    )


def forecast_fit(
    df: DataFrame,
    series_col: str = "series",
    time_col: str = "ts",
    value_col: str = "revenue",
) -> DataFrame:
    """Fit one model per series of a long table (series, time, value)."""
    return fit_monthly(monthly_observations(df, series_col, time_col, value_col))


def history_marks(observations: DataFrame) -> DataFrame:
    """A mark per series that tells its collection of (calendar month, revenue)
    pairs, repeats counted, from any other: their number and the sums of two
    64-bit hashes of each.  The order of rows does not matter."""
    seen = observations.where(
        F.col("series").isNotNull() & F.col("ts").isNotNull() & F.col("revenue").isNotNull()
    ).select("series", month_number("ts").alias("t"), F.col("revenue").cast("decimal(19,2)").alias("y"))

    def hashed(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "t", "y").cast("decimal(20,0)"))

    return seen.groupBy("series").agg(
        F.struct(F.count(F.lit(1)).alias("pairs"), hashed(1).alias("first"), hashed(2).alias("second")).alias("mark")
    )


def fit_marked(observations: DataFrame) -> DataFrame:
    """A fitted model that also keeps the mark of each series' history, so that
    ``refit_changed`` can tell later which series to fit again."""
    return forecast_fit(observations).join(history_marks(observations), "series")


def refit_changed(model: DataFrame, observations: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """``model`` brought up to date with ``observations``: series whose history
    changed or is new are fitted, the others keep their row, and series without
    observations leave.  ``refitted`` says which were fitted.  ``marks`` may be
    passed when already computed (``history_marks`` of the same observations)."""
    marks = history_marks(observations) if marks is None else marks
    kept = model.drop("refitted").join(marks, ["series", "mark"], "left_semi")
    changed = marks.join(model.select("series", "mark"), ["series", "mark"], "left_anti")
    fitted = forecast_fit(observations.join(changed.select("series"), "series", "left_semi")).join(changed, "series")
    return kept.withColumn("refitted", F.lit(False)).unionByName(fitted.withColumn("refitted", F.lit(True)))


def z_value(level: float) -> float:
    return NormalDist().inv_cdf(0.5 + level / 2.0)


def predict_at(model: DataFrame, t: Column, level: float = DEFAULT_LEVEL, keys: Sequence[str] = ()) -> DataFrame:
    """Forecast and bounds of each model row at month number ``t`` (a column
    already present on ``model``)."""
    season = F.pmod(t, F.lit(SEASONS))
    n_s = F.element_at(F.col("season_n"), season + 1)
    t_s = F.element_at(F.col("season_t"), season + 1)
    y_s = F.element_at(F.col("season_y"), season + 1)
    dt = t.cast("double") - t_s
    point = y_s + F.col("slope") * dt
    spread = F.lit(z_value(level)) * F.sqrt(
        F.col("variance") * (F.lit(1.0) + F.lit(1.0) / n_s + dt * dt / F.col("sxx"))
    )
    has_bounds = F.col("variance").isNotNull()
    return model.select(
        *keys,
        "series",
        month_of_number(t).alias("ts"),
        point.alias("forecast"),
        F.when(has_bounds, point - spread).alias("lower_bound"),
        F.when(has_bounds, point + spread).alias("upper_bound"),
    )


def forecast_predict(model: DataFrame, periods: int, level: float = DEFAULT_LEVEL, keys: Sequence[str] = ()) -> DataFrame:
    """Predict ``periods`` months after each series' own last month.

    Rows for a smaller horizon are exactly the first rows for a larger one.
    """
    if int(periods) < 1:
        raise ValueError("periods must be at least 1")
    steps = model.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(int(periods)))))
    return predict_at(steps.withColumn("t", F.col("last_t") + F.col("k")), F.col("t"), level, keys)


def forecast_total(model: DataFrame, last: Column, level: float = DEFAULT_LEVEL) -> DataFrame:
    """The sum of each series' forecasts from the month after its history to month
    number ``last``, at most twelve months, with bounds of the sum.

    Errors of single months partly cancel, so the bounds lie closer together than
    the sums of the monthly bounds.  Without such months the sum is exactly 0.
    """
    first = F.col("last_t") + 1
    ahead = F.when(last >= first, F.sequence(first, last.cast("int"))).otherwise(F.array().cast("array<int>"))

    def total(value) -> Column:
        return F.aggregate("ahead", F.lit(0.0), lambda so_far, t: so_far + value(t))

    def of_season(name: str, t: Column) -> Column:
        return F.element_at(F.col(name), F.pmod(t, F.lit(SEASONS)) + 1)

    summed = model.withColumn("ahead", ahead).select(
        "series", "variance", "sxx", F.size("ahead").alias("ahead_months"),
        total(lambda t: of_season("season_y", t) + F.col("slope") * (t - of_season("season_t", t))).alias("forecast"),
        total(lambda t: t - of_season("season_t", t)).alias("dt"),
        # twelve levels err independently, a single one errs alike in every month
        F.when(F.col("kind") == "seasonal", total(lambda t: 1.0 / of_season("season_n", t)))
        .otherwise(F.size("ahead") * F.size("ahead") / F.element_at("season_n", 1)).alias("levels"),
    )
    months = F.col("ahead_months")
    spread = F.when(months == 0, F.lit(0.0)).otherwise(
        F.lit(z_value(level)) * F.sqrt(F.col("variance") * (months + F.col("levels") + F.col("dt") * F.col("dt") / F.col("sxx"))))
    return summed.select("series", months, "forecast", spread.alias("spread"))


def model_summary(model: DataFrame) -> DataFrame:
    return model.select(*MODEL_SUMMARY)


def select_series(forecast: DataFrame, region: str | None) -> DataFrame:
    """One series' forecast rows for the region chart: ``ts`` becomes
    ``month`` and the key is dropped.  With ``region=None`` all series are kept
    and the key stays, as ``region``."""
    cols = [F.col("ts").alias("month"), "forecast", "lower_bound", "upper_bound"]
    if region is None:
        return forecast.select(F.col("series").alias("region"), *cols)
    return forecast.where(F.col("series") == F.lit(region)).select(*cols)


def holdout_accuracy(monthly: DataFrame, holdout: int = 4, level: float = DEFAULT_LEVEL) -> DataFrame:
    """Hold out each series' last ``holdout`` months, fit on the earlier ones
    and score the forecast of each held-out month against its actual (the
    month's mean), beside a same-month-last-year forecast.

    ``monthly`` is ``monthly_observations`` output.  The ranking window runs
    over one row per series and month, never over raw rows.
    """
    by_recent = Window.partitionBy("series").orderBy(F.col("t").desc())
    ranked = monthly.withColumn("recent", F.row_number().over(by_recent))
    training = ranked.where(F.col("recent") > holdout).drop("recent")
    held = ranked.where(F.col("recent") <= holdout).select(
        "series", "t", (F.col("sy") / F.col("n")).alias("actual")
    )
    model = fit_monthly(training)
    scored = predict_at(model.join(held, "series"), F.col("t"), level, keys=["actual"]).withColumn(
        "t", month_number("ts")
    )
    year_before = monthly.select(
        "series", (F.col("t") + 12).alias("t"), (F.col("sy") / F.col("n")).alias("naive")
    )
    rows = scored.join(year_before, ["series", "t"], "left")
    inside = (F.col("actual") >= F.col("lower_bound")) & (F.col("actual") <= F.col("upper_bound"))
    return rows.groupBy("series").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
        F.count_if(F.coalesce(inside, F.lit(False))).alias("covered"),
    )


def rolling_origin_backtest(
    monthly: DataFrame, origins: Sequence[str], steps: int = 3, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Refit at each cut-off month and forecast ``steps`` months ahead of each
    series' last training month, beside the actual (that month's mean).

    Each monthly row is copied once to every cut-off at or after it, a narrow
    explode over the parameter list rather than a join, then all cut-offs are
    fitted in one grouped pass keyed by (origin, series).
    """
    cut = [F.lit(o).cast("date") for o in origins]
    cut_numbers = F.array(*[month_number(c) for c in cut])
    copied = monthly.withColumn(
        "origin_t", F.explode(F.filter(cut_numbers, lambda o: o >= F.col("t")))
    )
    model = fit_monthly(copied, keys=["origin_t"])
    ahead = model.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(int(steps))))).withColumn(
        "t", F.col("last_t") + F.col("k")
    )
    predicted = predict_at(ahead, F.col("t"), level, keys=["origin_t", "last_t"]).withColumn(
        "t", month_number("ts")
    )
    actuals = monthly.select("series", "t", (F.col("sy") / F.col("n")).alias("actual"))
    ahead = F.col("t") - F.col("last_t")
    return predicted.join(actuals, ["series", "t"], "left").select(
        "series",
        month_of_number(F.col("origin_t")).alias("origin"),
        "ts",
        "actual",
        "forecast",
        "lower_bound",
        "upper_bound",
        ahead.cast("int").alias("months_ahead"),
    )


def backtest_coverage(backtest: DataFrame) -> DataFrame:
    """How well the backtest's forecasts did by months ahead: forecasts made,
    those with an actual, mean absolute error and percentage error, and the
    share of actuals inside the bounds (the interval's real coverage)."""
    has_actual = F.col("actual").isNotNull()
    bounded = has_actual & F.col("lower_bound").isNotNull()
    inside = bounded & (F.col("lower_bound") <= F.col("actual")) & (F.col("actual") <= F.col("upper_bound"))
    return backtest.groupBy("months_ahead").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(has_actual).alias("with_actual"),
        F.avg(F.when(has_actual, F.abs(F.col("forecast") - F.col("actual")))).alias("mean_abs_error"),
        F.avg(
            F.when(has_actual & (F.col("actual") != 0), F.abs(F.col("forecast") - F.col("actual")) / F.abs(F.col("actual")))
        ).alias("mean_abs_pct_error"),
        F.count_if(bounded).alias("with_bounds"),
        F.count_if(inside).alias("covered"),
    ).withColumn("coverage", F.try_divide(F.col("covered"), F.col("with_bounds")))


# The fixed part of a fitted model: observations and month range per region.
FORECAST_FIT_SQL = """
SELECT region AS series, COUNT(*) AS observations,
  COUNT(DISTINCT date_trunc('month', month)) AS months,
  CAST(MIN(date_trunc('month', month)) AS TIMESTAMP) AS first_month,
  CAST(MAX(date_trunc('month', month)) AS TIMESTAMP) AS last_month
FROM monthly_sales
WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND region IS NOT NULL AND month IS NOT NULL
GROUP BY region
"""

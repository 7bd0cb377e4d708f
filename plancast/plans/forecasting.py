"""Forecast jobs: fit, store, predict and evaluate the per-region model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators import forecast as fc
from plancast.operators import method_choice, outlook, suspects
from plancast.operators import revenue as ops
from plancast.sources import models, tables
from plancast.session import job_folder, stored, work_root

DEFAULT_HORIZON = 4
DEFAULT_MODEL = "revenue_forecast"
# Monthly cut-offs of the rolling-origin backtest.
BACKTEST_ORIGINS = ("2026-05-01", "2026-06-01", "2026-07-01", "2026-08-01", "2026-09-01", "2026-10-01")


def revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ops.revenue_view(tables.monthly_sales(spark, folder))


def fit_model(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted model of every region, not stored."""
    return fc.forecast_fit(fc.observations(revenue(spark, folder)))


def forecast_fit(spark: SparkSession, folder: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Fit every region's model in one pass, store it under ``name`` and
    return its summary read back from the store."""
    models.save_model(fit_model(spark, folder), work_root(spark), name)
    return fc.model_summary(models.load_model(spark, work_root(spark), name))


def forecast_predict(spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    return fc.forecast_predict(fit_model(spark, folder), h)


def forecast_model_store(
    spark: SparkSession, folder: str, name: str = DEFAULT_MODEL, h: int = DEFAULT_HORIZON
) -> DataFrame:
    """Store the model under ``name`` (replacing any earlier one), then load
    it in a new session and predict ``h`` months without refitting."""
    models.save_model(fit_model(spark, folder), work_root(spark), name)
    other = spark.newSession()
    return fc.forecast_predict(models.load_model(other, work_root(spark), name), h)


def select_series(
    spark: SparkSession, folder: str, region: str = "Metro/Central", h: int = DEFAULT_HORIZON
) -> DataFrame:
    """One region's forecast for the chart.  The region filter is applied to
    the observations, so only that region is fitted."""
    obs = fc.observations(ops.region_filter(revenue(spark, folder), region))
    return fc.select_series(fc.forecast_predict(fc.forecast_fit(obs), h), region)


def stack_actual_forecast(spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    rev = revenue(spark, folder)
    return outlook.stack_actual_forecast(rev, fc.forecast_predict(fc.forecast_fit(fc.observations(rev)), h))


def revenue_outlook_of(sales: DataFrame, h: int = DEFAULT_HORIZON, model: DataFrame | None = None) -> DataFrame:
    """The flagship report over any sales table.  With a stored ``model`` nothing is fitted."""
    rev = ops.revenue_view(sales)
    model = fc.forecast_fit(fc.observations(rev)) if model is None else model
    return outlook.revenue_outlook(rev, fc.forecast_predict(model, h), ops.target_plan(sales))


def revenue_outlook(
    spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON, model: DataFrame | None = None
) -> DataFrame:
    return revenue_outlook_of(tables.monthly_sales(spark, folder), h, model)


def own_vs_host_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Own and imported forecasts scored on the same months with the same knowledge:
    for each import our model sees only the months before it."""
    rev = revenue(spark, folder)
    compared = outlook.compared_forecasts(series_key(spark, folder), ops.monthly_region_revenue(rev))
    # one number per calendar month that has imports
    runs = [r[0] for r in tables.host_forecasts(spark, folder).select(fc.month_number("run_at")).distinct().collect()]
    return outlook.own_vs_host_forecast(compared, fc.fits_before(fc.monthly_observations(fc.observations(rev)), runs))


def forecast_holdout_accuracy(spark: SparkSession, folder: str, holdout: int = 4) -> DataFrame:
    monthly = fc.monthly_observations(fc.observations(revenue(spark, folder)))
    return fc.holdout_accuracy(monthly, holdout)


def rolling_origin_backtest(
    spark: SparkSession, folder: str, origins: Sequence[str] = BACKTEST_ORIGINS, steps: int = 3
) -> DataFrame:
    monthly = fc.monthly_observations(fc.observations(revenue(spark, folder)))
    return fc.rolling_origin_backtest(monthly, origins, steps).drop("months_ahead")


def backtest_coverage(
    spark: SparkSession, folder: str, origins: Sequence[str] = BACKTEST_ORIGINS, steps: int = 3
) -> DataFrame:
    """Accuracy and interval coverage of the rolling-origin backtest by months
    ahead, to judge whether the 95% bounds hold."""
    monthly = fc.monthly_observations(fc.observations(revenue(spark, folder)))
    return fc.backtest_coverage(fc.rolling_origin_backtest(monthly, origins, steps))


def forecast_method_choice(
    spark: SparkSession, folder: str, h: int = DEFAULT_HORIZON, name: str = "chosen_forecast", path: str | None = None
) -> DataFrame:
    """The method that would have predicted each region's recent months best.

    Its model, fitted on the whole history, is stored under ``name``, and its
    forecast of the next ``h`` months is written to ``path`` (default: the
    application's ``chosen_forecasts``)."""
    monthly = stored(fc.monthly_observations(fc.observations(revenue(spark, folder))), "monthly-observations")
    model = stored(fc.fit_monthly(monthly), "fitted")
    choice = stored(method_choice.method_choice(model, method_choice.past_predictions(monthly, h)), "method-choice")
    models.save_model(method_choice.chosen_model(model, monthly, choice), work_root(spark), name)
    forecast = fc.forecast_predict(models.load_model(spark, work_root(spark), name), h)
    forecast.write.mode("overwrite").parquet(path or job_folder(spark, "chosen_forecasts"))
    return choice.select("series", "scored_months", "method", "best_mae", "fit_mae", "last_year_mae")


def suspect_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Every actual month beside what the rest of its region's history lets one expect,
    with those marked that are probably wrong and would mislead the forecast."""
    return suspects.suspect_months(fc.monthly_observations(fc.observations(revenue(spark, folder))))


def series_key(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.decode_series(tables.host_forecasts(spark, folder))


def host_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    decoded = series_key(spark, folder)
    return outlook.host_forecast_accuracy(decoded, ops.monthly_region_revenue(revenue(spark, folder)))


def forecast_holdout_of(sales_before_blanking: DataFrame, sales: DataFrame, months: Sequence[str], h: int = 4) -> DataFrame:
    """Score the forecast of blanked months against their true net revenue.

    ``sales`` has the months blanked, ``sales_before_blanking`` the same rows
    with their true figures.  One row per region and blanked month."""
    rev = ops.revenue_view(sales)
    forecast = fc.forecast_predict(fc.forecast_fit(fc.observations(rev)), h)
    truth = (
        ops.revenue_view(sales_before_blanking)
        .where(F.col("month").isin([F.lit(m).cast("timestamp_ntz") for m in months]))
        .groupBy("region", "month")
        .agg(F.sum("revenue").alias("actual"))
    )
    f = forecast.select(F.col("series").alias("region"), F.col("ts").alias("month"), "forecast", "lower_bound", "upper_bound")
    rows = truth.join(f, ["region", "month"], "left")
    actual = F.col("actual").cast("double")
    return rows.select(
        "region", "month", F.col("actual").cast("decimal(19,2)").alias("actual"),
        "forecast", "lower_bound", "upper_bound",
        F.abs(F.col("forecast") - actual).alias("abs_error"),
        F.coalesce((F.col("lower_bound") <= actual) & (actual <= F.col("upper_bound")), F.lit(False)).alias("covered"),
    )

"""Timelines that put actuals, targets and forecasts side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.functions.columns import month_start, month_timestamp, net_revenue, series_region
from plancast.operators.forecast import EPOCH_MONTH, forecast_total, month_number, predict_at
from plancast.operators.revenue import is_actual, region_filter

OUTLOOK_COLUMNS = [
    "region", "month", "target_revenue", "actual_revenue", "forecast", "lower_bound", "upper_bound",
]


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def stack_actual_forecast(revenue: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actual rows and forecast rows in one relation, duplicates kept; each
    side is padded with typed NULLs for the other side's columns."""
    actual = revenue.select(
        "region", "month", F.col("revenue").alias("actual_revenue"),
        _null("double").alias("forecast"), _null("double").alias("lower_bound"),
        _null("double").alias("upper_bound"),
    )
    predicted = forecast.select(
        F.col("series").alias("region"), F.col("ts").alias("month"),
        _null("decimal(19,2)").alias("actual_revenue"), "forecast", "lower_bound", "upper_bound",
    )
    return actual.unionByName(predicted)


def attach_targets(timeline: DataFrame, plan: DataFrame) -> DataFrame:
    """Left-join a timeline to the loaded plan on region and the plan date at
    midnight.  NULL keys never match; repeated plan rows multiply."""
    targets = plan.select("region", month_timestamp("month").alias("month"), "target_revenue")
    return timeline.join(targets, ["region", "month"], "left")


def order_report(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort on the given keys with NULLs last, as the final step."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def revenue_outlook(revenue: DataFrame, forecast: DataFrame, plan: DataFrame) -> DataFrame:
    """The all-region report: actual and forecast rows against the plan as
    loaded, ordered by region and month.  Edits to the targets table are never
    seen here, and target-only months are absent."""
    stacked = stack_actual_forecast(revenue, forecast)
    return order_report(attach_targets(stacked, plan).select(*OUTLOOK_COLUMNS), "region", "month")


def forecast_vs_target(forecast: DataFrame, targets: DataFrame) -> DataFrame:
    """Forecast months beside target rows, full outer on region and month
    (target month at midnight); months only one side has are kept.  A full
    outer join cannot be broadcast, so this is a sort-merge join on both keys."""
    f = forecast.select(
        F.col("series").alias("region"), F.col("ts").alias("month"),
        "forecast", "lower_bound", "upper_bound",
    )
    t = targets.select("region", month_timestamp("month").alias("month"), F.col("target_revenue").alias("target"))
    return f.join(t, ["region", "month"], "full").select(
        "region", "month", "forecast", "lower_bound", "upper_bound", "target"
    )


def region_outlook(
    history: DataFrame, forecast: DataFrame, next_targets: DataFrame, region: str | None = None
) -> DataFrame:
    """One region's chart rows: history (actual vs loaded plan) first, then the
    forecast against the edited targets, each part by month, NULL months last.

    ``history`` is ``actual_vs_target`` output, ``next_targets`` the h earliest
    editable target rows per region.  With ``region=None`` every region is
    returned, ordered by region first.
    """
    past = region_filter(history, region).select(
        "region", "month", "actual", "target",
        _null("double").alias("forecast"), _null("double").alias("lower_bound"),
        _null("double").alias("upper_bound"), F.lit(0).alias("part"),
    )
    ahead = forecast_vs_target(
        region_filter(forecast, region, "series"), region_filter(next_targets, region)
    ).select(
        "region", "month", _null("decimal(19,2)").alias("actual"), "target",
        "forecast", "lower_bound", "upper_bound", F.lit(1).alias("part"),
    )
    rows = past.unionByName(ahead)
    return order_report(rows, "region", "part", "month").drop("part")


def decode_series(host: DataFrame) -> DataFrame:
    """Imported forecast rows with the plain region name of their series key."""
    return host.select(
        "series", series_region("series").alias("region"), "ts", "forecast",
        "lower_bound", "upper_bound", "run_at",
    )


def host_forecast_accuracy(decoded: DataFrame, monthly_revenue: DataFrame) -> DataFrame:
    """Score imported forecasts against the actual monthly net revenue per
    region and run: mean absolute error, bias, and bound coverage.  Exact
    repeats of a forecast row count once."""
    rows = decoded.dropDuplicates()
    actual = monthly_revenue.select("region", F.col("month").alias("ts"), F.col("revenue").cast("double").alias("actual"))
    compared = rows.join(actual, ["region", "ts"])
    err = F.col("forecast") - F.col("actual")
    has_bounds = F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()
    lo = F.least("lower_bound", "upper_bound")
    hi = F.greatest("lower_bound", "upper_bound")
    return compared.groupBy("region", "run_at").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(err).alias("mean_error"),
        F.count_if(has_bounds).alias("with_bounds"),
        F.count_if(has_bounds & (lo <= F.col("actual")) & (F.col("actual") <= hi)).alias("covered"),
    )


def compared_forecasts(decoded: DataFrame, monthly_revenue: DataFrame) -> DataFrame:
    """Imported forecasts of months that had not ended when they were made, beside
    the revenue that later arrived.  Exact repeats of a forecast row count once."""
    actual = monthly_revenue.select("region", F.col("month").alias("ts"), F.col("revenue").cast("double").alias("actual"))
    ahead = F.col("ts") >= month_start("run_at")
    return decoded.dropDuplicates().where(ahead).join(actual, ["region", "ts"])


def own_vs_host_forecast(compared: DataFrame, models: DataFrame) -> DataFrame:
    """Mean absolute errors of imported and own forecasts per region and run, over the
    same months.  ``models`` has a model per series and ``cutoff``, the run's month
    number (``forecast.fits_before``); regions without one have no own error."""
    rows = compared.select(
        F.col("region").alias("r"), "run_at", F.col("forecast").alias("host"), "actual",
        month_number("run_at").alias("cutoff"), month_number("ts").alias("t"),
    )
    known = rows.join(models.withColumn("r", F.col("series")), ["r", "cutoff"], "left")
    scored = predict_at(known, F.col("t"), keys=["r", "run_at", "host", "actual"])
    errors = scored.groupBy(F.col("r").alias("region"), "run_at").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.abs(F.col("host") - F.col("actual"))).alias("host_mae"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("own_mae"),
    )
    return errors.withColumn("own_better", F.col("own_mae") < F.col("host_mae"))


HOST_FORECAST_ACCURACY_SQL = """
WITH d AS (
  SELECT DISTINCT series,
    CASE WHEN json_valid(trim(series, ' \t\n\r')) AND starts_with(trim(series, ' \t\n\r'), '"')
              AND json_type(trim(series, ' \t\n\r')::JSON) = 'VARCHAR'
         THEN trim(series, ' \t\n\r')::JSON ->> '$' ELSE series END AS region,
    ts, forecast, lower_bound, upper_bound, run_at
  FROM host_forecasts
), m AS (
  SELECT CAST(month AS TIMESTAMP) AS ts, region, CAST(SUM(gross_sale - sales_cost) AS DOUBLE) AS actual
  FROM monthly_sales
  WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL
  GROUP BY 1, 2
)
SELECT d.region, d.run_at, COUNT(*) AS months,
  AVG(ABS(d.forecast - m.actual)) AS mean_abs_error,
  AVG(d.forecast - m.actual) AS mean_error,
  COUNT(*) FILTER (WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL) AS with_bounds,
  COUNT(*) FILTER (WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL
                   AND least(lower_bound, upper_bound) <= m.actual
                   AND m.actual <= greatest(lower_bound, upper_bound)) AS covered
FROM d JOIN m ON d.region = m.region AND d.ts = m.ts
GROUP BY d.region, d.run_at
"""


def latest_run(decoded: DataFrame) -> DataFrame:
    """Rows of the newest forecast run (largest run_at), exact repeats once.
    The newest run is found by a scalar subquery, not a join."""
    newest = decoded.select(F.max("run_at")).scalar()
    return decoded.where(F.col("run_at") == newest).dropDuplicates()


def host_forecast_vs_target(decoded: DataFrame, targets: DataFrame) -> DataFrame:
    """The newest imported forecast beside the seeded targets, full outer on
    decoded region and month."""
    newest = latest_run(decoded).select(
        F.col("region").alias("series"), "ts", "forecast", "lower_bound", "upper_bound"
    )
    return forecast_vs_target(newest, targets)


SERIES_KEY_SQL = """
SELECT series,
  CASE WHEN json_valid(trim(series, ' \t\n\r')) AND starts_with(trim(series, ' \t\n\r'), '"')
            AND json_type(trim(series, ' \t\n\r')::JSON) = 'VARCHAR'
       THEN trim(series, ' \t\n\r')::JSON ->> '$' ELSE series END AS region,
  ts, forecast, lower_bound, upper_bound, run_at
FROM host_forecasts
"""


HOST_FORECAST_VS_TARGET_SQL = f"""
WITH d AS (
  SELECT DISTINCT * FROM ({SERIES_KEY_SQL})
  WHERE run_at = (SELECT MAX(run_at) FROM host_forecasts)
), t AS (
  SELECT region, CAST(month AS TIMESTAMP) AS month, target_revenue FROM monthly_sales
  WHERE target_revenue IS NOT NULL AND gross_sale IS NULL AND sales_cost IS NULL AND region IS NOT NULL
)
SELECT COALESCE(d.region, t.region) AS region, COALESCE(d.ts, t.month) AS month,
  d.forecast, d.lower_bound, d.upper_bound, t.target_revenue AS target
FROM d FULL OUTER JOIN t ON d.region = t.region AND d.ts = t.month
"""


def target_forecast_gap(matched: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Region-months whose target strays from the forecast by more than
    ``threshold`` of the forecast, or falls outside the prediction bounds,
    from ``forecast_vs_target`` rows that have both sides."""
    both = matched.where(F.col("forecast").isNotNull() & F.col("target").isNotNull())
    target = F.col("target").cast("double")
    gap = target - F.col("forecast")
    share = F.try_divide(gap, F.abs(F.col("forecast")))
    outside = (target < F.col("lower_bound")) | (target > F.col("upper_bound"))
    flagged = (F.abs(share) > F.lit(threshold)) | F.coalesce(outside, F.lit(False))
    return both.select(
        "region", "month", "target", "forecast", "lower_bound", "upper_bound",
        gap.alias("gap"), share.alias("gap_share"),
        F.coalesce(outside, F.lit(False)).alias("outside_bounds"),
    ).where(flagged)


# The fixed columns of the all-region report at horizon 4: region, month,
# plan target and actual, for actual rows and for each region's four forecast
# months after its last month with actuals (forecast values are left out).
REVENUE_OUTLOOK_TIMELINE_SQL = """
WITH actuals AS (
  SELECT region, CAST(month AS TIMESTAMP) AS month, CAST(gross_sale - sales_cost AS DECIMAL(19,2)) AS actual
  FROM monthly_sales WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL
), last_months AS (
  SELECT region, MAX(date_trunc('month', month)) AS last_month
  FROM monthly_sales
  WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND region IS NOT NULL AND month IS NOT NULL
  GROUP BY region
), ahead AS (
  SELECT l.region, CAST(l.last_month + to_months(CAST(k.range AS INTEGER)) AS TIMESTAMP) AS month,
         CAST(NULL AS DECIMAL(19,2)) AS actual
  FROM last_months l JOIN range(1, 5) k ON TRUE
), timeline AS (SELECT * FROM actuals UNION ALL SELECT * FROM ahead)
SELECT t.region, t.month, p.target_revenue, t.actual AS actual_revenue
FROM timeline t LEFT JOIN monthly_sales p ON p.region = t.region AND CAST(p.month AS TIMESTAMP) = t.month
"""

# Each region's four forecast months: 1 to 4 months after its last month
# with actuals.
def year_outlook(sales: DataFrame, model: DataFrame, targets: DataFrame, year: int) -> DataFrame:
    """One row per region with actual revenue in ``year``: the year's actual and
    forecast revenue, their sum with bounds, and the targets of the same months.

    Forecast months follow the region's last actual month; earlier gaps count
    nowhere.  Actual months take the targets loaded with the sales, forecast months those of ``targets``.
    """
    first, last = year * 12 - EPOCH_MONTH, year * 12 - EPOCH_MONTH + 11
    month = month_number("month")
    actual = sales.where(is_actual() & F.col("region").isNotNull() & month.between(first, last)).groupBy("region").agg(
        F.count_distinct(month).cast("int").alias("actual_months"),
        F.sum(net_revenue("gross_sale", "sales_cost")).cast("decimal(29,2)").alias("actual"),
        F.sum("target_revenue").cast("decimal(28,2)").alias("actual_target"),
    )
    ahead = forecast_total(model, F.lit(last)).withColumnRenamed("series", "region")
    planned = (
        targets.where(month.between(first, last)).groupBy("region", month.alias("t")).agg(F.sum("target_revenue").alias("target"))
        .join(model.select(F.col("series").alias("region"), "last_t"), "region").where(F.col("t") > F.col("last_t"))
        .groupBy("region").agg(F.sum("target").cast("decimal(28,2)").alias("planned_target"))
    )
    rows = actual.join(ahead, "region").join(planned, "region", "left")
    projected = F.col("actual").cast("double") + F.col("forecast")
    either = F.coalesce("actual_target", "planned_target")
    both = F.col("actual_target") + F.col("planned_target")
    return rows.select(
        "region", "actual_months", "actual", F.col("ahead_months").alias("forecast_months"), "forecast",
        projected.alias("projected"), (projected - F.col("spread")).alias("lower_bound"), (projected + F.col("spread")).alias("upper_bound"),
        F.coalesce(both, either).cast("decimal(28,2)").alias("target"),
    )


_FORECAST_MONTHS_SQL = """
forecast_months AS (
  SELECT l.region, CAST(l.last_month + to_months(CAST(k.range AS INTEGER)) AS TIMESTAMP) AS month
  FROM (
    SELECT region, MAX(date_trunc('month', month)) AS last_month FROM monthly_sales
    WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND region IS NOT NULL AND month IS NOT NULL
    GROUP BY region
  ) l JOIN range(1, 5) k ON TRUE
)"""

# Fixed columns of the stacked actual and forecast rows at horizon 4.
STACK_TIMELINE_SQL = f"""
WITH {_FORECAST_MONTHS_SQL}
SELECT region, CAST(month AS TIMESTAMP) AS month, CAST(gross_sale - sales_cost AS DECIMAL(19,2)) AS actual_revenue
FROM monthly_sales WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL
UNION ALL
SELECT region, month, CAST(NULL AS DECIMAL(19,2)) FROM forecast_months
"""

# Fixed columns of the forecast months matched in full with the four earliest
# seeded targets of each region at horizon 4.
FORECAST_VS_TARGET_TIMELINE_SQL = f"""
WITH {_FORECAST_MONTHS_SQL},
next_rows AS (
  SELECT region, CAST(month AS TIMESTAMP) AS month, target_revenue FROM (
    SELECT region, month, target_revenue,
      row_number() OVER (PARTITION BY region ORDER BY month ASC NULLS LAST, target_revenue ASC NULLS LAST) AS rn
    FROM monthly_sales
    WHERE target_revenue IS NOT NULL AND gross_sale IS NULL AND sales_cost IS NULL AND region IS NOT NULL
  ) WHERE rn <= 4
)
SELECT COALESCE(f.region, t.region) AS region, COALESCE(f.month, t.month) AS month, t.target_revenue AS target
FROM forecast_months f FULL OUTER JOIN next_rows t ON f.region = t.region AND f.month = t.month
"""

"""Choose a forecasting method for each series by how it did in recent months.

Three methods compete: the fitted trend and season, the same month of last
year, and the mean of the latest twelve months.  Each predicts a past month
from what was known ``h`` months before it.  The chosen method is kept in the
form of a fitted model, so prediction works as for any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plancast.operators.forecast import SEASONS, fits_before, month_number, predict_at

#: Latest months of each series that the methods are scored on.
SCORED = 12
#: In order of preference when errors are equal.
METHODS = ["fit", "last_year", "recent_mean"]


def past_predictions(monthly: DataFrame, h: int) -> DataFrame:
    """For each series' latest months what every method would have said ``h`` months
    before, beside the actual.  Months without anything that old are left out."""
    if not 1 <= h <= SEASONS:
        raise ValueError("h must be from 1 to 12")
    by_month = Window.partitionBy("series").orderBy("t")
    latest = F.last("y").over(by_month.rangeBetween(Window.unboundedPreceding, -h))
    year_ago = F.max("y").over(by_month.rangeBetween(-SEASONS, -SEASONS))
    recent = F.avg("y").over(by_month.rangeBetween(1 - SEASONS - h, -h))
    rows = monthly.select("series", "t", (F.col("sy") / F.col("n")).alias("y")).select(
        "series", "t", F.col("y").alias("actual"), latest.alias("known"),
        F.coalesce(year_ago, latest).alias("last_year"), F.coalesce(recent, latest).alias("recent_mean"),
    ).where(F.col("known").isNotNull())
    newest_first = Window.partitionBy("series").orderBy(F.col("t").desc())
    scored = rows.withColumn("age", F.row_number().over(newest_first)).where(F.col("age") <= SCORED).drop("age", "known")
    scored = scored.withColumn("cutoff", F.col("t") + F.lit(1 - h))
    own_cutoffs = scored.groupBy("series").agg(F.collect_list("cutoff").alias("cutoffs"))
    fits = fits_before(monthly.join(own_cutoffs, "series"), F.col("cutoffs"))
    fitted = predict_at(fits.withColumn("t", F.col("cutoff") + F.lit(h - 1)), F.col("t"))
    return scored.drop("cutoff").join(
        fitted.select("series", month_number("ts").alias("t"), F.col("forecast").alias("fit")), ["series", "t"])


def method_choice(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per series of ``model``: the method with the smallest mean absolute
    error, its error, those of the others, and its mean squared error.  Without
    scored months the fit is kept."""
    errors = predictions.groupBy("series").agg(
        F.count(F.lit(1)).cast("int").alias("scored_months"),
        *[F.avg(F.abs(F.col(m) - F.col("actual"))).alias(f"{m}_mae") for m in METHODS],
        *[F.avg((F.col(m) - F.col("actual")) ** 2).alias(f"{m}_mse") for m in METHODS],
    )
    best = F.least(*[F.col(f"{m}_mae") for m in METHODS])
    is_best = lambda m: F.col(f"{m}_mae") == F.col("best_mae")
    return model.select("series").join(errors, "series", "left").withColumn("best_mae", best).select(
        "series", F.coalesce("scored_months", F.lit(0)).alias("scored_months"),
        F.when(is_best("fit"), "fit").when(is_best("last_year"), "last_year").when(is_best("recent_mean"), "recent_mean").otherwise("fit").alias("method"),
        "best_mae", "fit_mae", "last_year_mae", "recent_mean_mae",
        F.when(is_best("last_year"), F.col("last_year_mse")).otherwise(F.col("recent_mean_mse")).alias("mse"),
    )


def chosen_model(model: DataFrame, monthly: DataFrame, choice: DataFrame) -> DataFrame:
    """``model`` with the rows of series that chose another method replaced by that
    method: twelve fixed levels, and bounds from its errors in the scored months."""
    age = F.max("t").over(Window.partitionBy("series")) - F.col("t")
    y = F.col("sy") / F.col("n")
    levels = monthly.withColumn("age", age).where(F.col("age") < SEASONS).groupBy("series").agg(
        F.map_from_entries(F.collect_list(F.struct(F.pmod("t", F.lit(SEASONS)), y))).alias("by_season"),
        F.max_by(y, "t").alias("latest"), F.avg(y).alias("mean"))
    seasons = F.sequence(F.lit(0), F.lit(SEASONS - 1))
    same_month = F.transform(seasons, lambda s: F.coalesce(F.element_at("by_season", s), F.col("latest")))
    rows = model.join(choice.select("series", "method", "mse"), "series").join(levels, "series")
    fixed, endless = F.col("method") != "fit", F.lit(float("inf"))
    return rows.withColumns({
        "kind": F.when(fixed, F.col("method")).otherwise(F.col("kind")),
        "slope": F.when(fixed, 0.0).otherwise(F.col("slope")),
        "variance": F.when(fixed, F.col("mse")).otherwise(F.col("variance")),
        "sxx": F.when(fixed, endless).otherwise(F.col("sxx")),
        "season_n": F.when(fixed, F.array_repeat(endless, SEASONS)).otherwise(F.col("season_n").cast("array<double>")),
        "season_t": F.when(fixed, F.array_repeat(F.lit(0.0), SEASONS)).otherwise(F.col("season_t")),
        "season_y": F.when(F.col("method") == "last_year", same_month)
        .when(F.col("method") == "recent_mean", F.array_repeat("mean", SEASONS)).otherwise(F.col("season_y")),
    }).select(*model.columns)

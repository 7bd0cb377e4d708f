"""Actual months that do not fit the rest of their region's history.

Each month is judged by all other months of its series: a trend and, where the
history is long enough, the level of its calendar month.  Its own revenue takes
no part, so a wrong figure cannot excuse itself.  Everything runs in windows
over one row per series and calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from plancast.operators.forecast import SEASONS, month_of_number

#: Other months that a trend needs, and those that levels of calendar months need.
TREND_MONTHS, SEASON_MONTHS = 12, 24


def _others(value: Column, ordered: WindowSpec) -> Column:
    """Sum over the partition's rows with another position than this row's."""
    before = F.sum(value).over(ordered.rangeBetween(Window.unboundedPreceding, -1))
    after = F.sum(value).over(ordered.rangeBetween(1, Window.unboundedFollowing))
    return F.coalesce(before, F.lit(0.0)) + F.coalesce(after, F.lit(0.0))


def suspect_months(monthly: DataFrame, width: float = 3.0, least: float = 0.01) -> DataFrame:
    """One row per series and month of ``monthly_observations``: its mean revenue,
    what the other months let one expect, bounds, and whether it lies outside.

    A trend carries the expectation beyond the range of the other months by that
    range's width at most, however far away they are.  The bounds lie
    ``width`` standard errors away, and at least the share ``least`` of the
    expectation.  Several wrong months in one series widen them.  A series needs
    three other months for bounds and one for an expectation.
    """
    by_month, season = Window.partitionBy("series").orderBy("t"), F.pmod("t", F.lit(SEASONS))
    in_season = Window.partitionBy("series", "season").orderBy("t")
    own_season = Window.partitionBy("series", "season")
    by_season = Window.partitionBy("series").orderBy("season")
    x, y = F.col("x"), F.col("y")
    rows = monthly.select("series", "t", season.alias("season"), (F.col("sy") / F.col("n")).alias("y")).withColumn(
        "x", F.col("t") - F.min("t").over(Window.partitionBy("series")).cast("double"))
    sums = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    before, after = by_month.rowsBetween(Window.unboundedPreceding, -1), by_month.rowsBetween(1, Window.unboundedFollowing)
    dx, dy = x - F.avg("x").over(own_season), y - F.avg("y").over(own_season)
    rows = rows.withColumns({"dxx": dx * dx, "dxy": dx * dy, "dyy": dy * dy}).select(
        "series", "t", "x", "y",
        *[_others(c, by_month).alias(f"all_{name}") for name, c in sums.items()],
        *[_others(c, in_season).alias(f"own_{name}") for name, c in sums.items()],
        # the other calendar months' deviations from their own levels
        *[_others(F.col(f"d{name}"), by_season).alias(f"rest_{name}") for name in ("xx", "xy", "yy")],
        F.size(F.collect_set("season").over(Window.partitionBy("series"))).alias("seasons"),
        F.least(F.min("y").over(before), F.min("y").over(after)).alias("low"),
        F.greatest(F.max("y").over(before), F.max("y").over(after)).alias("high"),
    )
    seasonal = (F.col("all_n") >= SEASON_MONTHS) & (F.col("own_n") >= 2)
    pick = lambda name: F.when(seasonal, F.col(f"own_{name}")).otherwise(F.col(f"all_{name}"))
    n = F.nullif(pick("n"), F.lit(0.0))

    def deviations(a: str, b: str) -> Column:
        rest = F.when(seasonal, F.col(f"rest_{a}{b}")).otherwise(F.lit(0.0))
        return rest + pick(a + b) - pick(a) * pick(b) / n

    trend = (F.col("all_n") >= TREND_MONTHS) & (F.col("xx") > 0)
    fitted = rows.select(
        "series", "t", "x", "y", "low", "high", "all_n", n.alias("n"), (pick("x") / n).alias("mean_x"), (pick("y") / n).alias("mean_y"),
        F.when(seasonal, F.col("seasons")).otherwise(1).alias("levels"),
        deviations("x", "x").alias("xx"), deviations("x", "y").alias("xy"), deviations("y", "y").alias("yy"),
    ).withColumn("slope", F.when(trend, F.col("xy") / F.col("xx")).otherwise(F.lit(0.0)))
    free = F.nullif(F.col("all_n") - F.col("levels") - F.when(trend, 1).otherwise(0), F.lit(0.0))
    error = F.sqrt(F.greatest(F.lit(0.0), F.col("yy") - F.col("slope") * F.col("xy")) / free * (1 + 1 / F.col("n")))
    room = F.col("high") - F.col("low")
    expected = F.greatest(F.col("low") - room, F.least(F.col("high") + room, F.col("mean_y") + F.col("slope") * (x - F.col("mean_x"))))
    spread = F.when(F.col("all_n") >= 3, F.greatest(width * error, least * F.abs("expected")))
    lower, upper = F.col("expected") - F.col("spread"), F.col("expected") + F.col("spread")
    return fitted.withColumn("expected", expected).withColumn("spread", spread).select(
        "series", month_of_number(F.col("t")).alias("month"), F.col("y").alias("revenue"), "expected",
        lower.alias("lower_bound"), upper.alias("upper_bound"), ((y < lower) | (y > upper)).alias("suspect"))

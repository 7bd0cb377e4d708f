"""Net revenue: actuals, planned months, and their per-region and per-month
totals.

A sales row is an *actual* when gross sale and cost are both known, and a
*planned* (future) month when it has a target and neither sale nor cost.
Which one a row is depends only on those NULLs, never on today's date; a row
with only one of sale and cost is neither.  Nothing is coalesced to zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.columns import canonical_region, month_timestamp, net_revenue

SALES_COLUMNS = ["month", "region", "target_revenue", "gross_sale", "sales_cost"]


def is_actual():
    return F.col("gross_sale").isNotNull() & F.col("sales_cost").isNotNull()


def is_future():
    return (
        F.col("target_revenue").isNotNull()
        & F.col("gross_sale").isNull()
        & F.col("sales_cost").isNull()
    )


def complete_actuals(sales: DataFrame) -> DataFrame:
    """Sales rows whose gross sale and cost are both present, all columns as they are."""
    return sales.where(is_actual()).select(*SALES_COLUMNS)


COMPLETE_ACTUALS_SQL = """
SELECT month, region, target_revenue, gross_sale, sales_cost
FROM monthly_sales
WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL
"""


def revenue_view(sales: DataFrame) -> DataFrame:
    """One row per actual sales row: month as a zone-less timestamp (day kept),
    region as stored, revenue = gross sale - cost, exact.  Nothing is
    aggregated, so repeated rows stay repeated."""
    return sales.where(is_actual()).select(
        month_timestamp("month").alias("month"),
        F.col("region"),
        net_revenue("gross_sale", "sales_cost").alias("revenue"),
    )


REVENUE_VIEW_SQL = """
SELECT CAST(month AS TIMESTAMP) AS month, region,
       CAST(gross_sale - sales_cost AS DECIMAL(19,2)) AS revenue
FROM monthly_sales
WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL
"""


def register_revenue_view(spark: SparkSession, sales: str, view_name: str = "revenue") -> DataFrame:
    """Define ``view_name`` in the catalog as net revenue over ``sales``, a table's
    name or the path of a folder or file of Parquet data.  Other sessions can
    read the view.  It keeps its SQL text, so every read re-resolves the sales
    and sees rows added or replaced since."""
    source = "parquet.`{}`".format(sales.replace("`", "``")) if "/" in sales else f"`{sales}`"
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW `{view_name}` AS
        SELECT CAST(month AS TIMESTAMP_NTZ) AS month, region,
               gross_sale - sales_cost AS revenue
        FROM {source}
        WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL
        """
    )
    return spark.table(f"`{view_name}`")


def future_targets(sales: DataFrame) -> DataFrame:
    """Planned months: rows with a target and neither sale nor cost."""
    return sales.where(is_future()).select("month", "region", "target_revenue")


FUTURE_TARGETS_SQL = """
SELECT month, region, target_revenue
FROM monthly_sales
WHERE target_revenue IS NOT NULL AND gross_sale IS NULL AND sales_cost IS NULL
"""


def target_plan(sales: DataFrame) -> DataFrame:
    """The plan as loaded, past and future, every row kept."""
    return sales.select("month", "region", "target_revenue")


TARGET_PLAN_SQL = "SELECT month, region, target_revenue FROM monthly_sales"


def distinct_regions(sales: DataFrame) -> DataFrame:
    """Every distinct region value of the sales table, sorted, NULL last."""
    return sales.select("region").distinct().orderBy(F.col("region").asc_nulls_last())


DISTINCT_REGIONS_SQL = """
SELECT DISTINCT region FROM monthly_sales ORDER BY region ASC NULLS LAST
"""


def region_filter(df: DataFrame, region: str | None, column: str = "region") -> DataFrame:
    """Keep one region's rows, compared exactly; ``None`` keeps all regions."""
    if region is None:
        return df
    return df.where(F.col(column) == F.lit(region))


def region_revenue(revenue: DataFrame, region: str | None = None) -> DataFrame:
    """Total net revenue per non-NULL region over its whole history.  The region
    filter is applied before the aggregate so it reaches the scan."""
    rows = region_filter(revenue.where(F.col("region").isNotNull()), region)
    return rows.groupBy("region").agg(F.sum("revenue").alias("revenue"))


REGION_REVENUE_SQL = """
SELECT region, CAST(SUM(gross_sale - sales_cost) AS DECIMAL(29,2)) AS revenue
FROM monthly_sales
WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND region IS NOT NULL
GROUP BY region
"""


def monthly_region_revenue(revenue: DataFrame) -> DataFrame:
    """Net revenue and row count per (month, region), both non-NULL: the long
    form of the region pivot, which scales to any number of regions."""
    return (
        revenue.where(F.col("month").isNotNull() & F.col("region").isNotNull())
        .groupBy("month", "region")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    )


MONTHLY_REGION_REVENUE_SQL = """
SELECT CAST(month AS TIMESTAMP) AS month, region,
       CAST(SUM(gross_sale - sales_cost) AS DECIMAL(29,2)) AS revenue,
       COUNT(*) AS rows
FROM monthly_sales
WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL
  AND month IS NOT NULL AND region IS NOT NULL
GROUP BY month, region
"""


def revenue_pivot(revenue: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Net revenue per month with one column per listed region, ordered by
    month.  Regions not listed get no column; an empty cell is NULL.  The list
    is required: discovering it would cost an extra job over the data, and
    past a few dozen regions the long form (``monthly_region_revenue``) is the
    shape to use."""
    values = list(regions)
    return (
        revenue.where(F.col("month").isNotNull() & F.col("region").isin(values))
        .groupBy("month")
        .pivot("region", values)
        .agg(F.sum("revenue"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def actual_vs_target(revenue: DataFrame, plan: DataFrame, region: str | None = None) -> DataFrame:
    """Each actual beside every plan row of the same region whose date at
    midnight equals its month; an actual without a match keeps a NULL target.
    Repeated month-region rows multiply (k actuals x m plan rows).  The region
    filter is applied to both sides before the join."""
    actuals = region_filter(revenue, region).select(
        "region", "month", F.col("revenue").alias("actual")
    )
    targets = region_filter(plan, region).select(
        "region",
        month_timestamp("month").alias("month"),
        F.col("target_revenue").alias("target"),
    )
    return actuals.join(targets, ["region", "month"], "left").select(
        "region", "month", "actual", "target"
    )


ACTUAL_VS_TARGET_SQL = """
WITH a AS (
  SELECT region, CAST(month AS TIMESTAMP) AS month,
         CAST(gross_sale - sales_cost AS DECIMAL(19,2)) AS actual
  FROM monthly_sales WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL
)
SELECT a.region, a.month, a.actual, p.target_revenue AS target
FROM a LEFT JOIN monthly_sales p
  ON p.region = a.region AND CAST(p.month AS TIMESTAMP) = a.month
"""


def chart_series(df: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per input row and measure, value as double; NULL points are kept
    so a chart shows the gap."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), "measure", "value")


CHART_SERIES_SQL = f"""
WITH avt AS ({ACTUAL_VS_TARGET_SQL})
SELECT region, month, 'actual' AS measure, CAST(actual AS DOUBLE) AS value FROM avt
UNION ALL
SELECT region, month, 'target' AS measure, CAST(target AS DOUBLE) AS value FROM avt
"""


def sales_row_classes(sales: DataFrame) -> DataFrame:
    """Per region (NULL region as one group): all rows and how many are
    actual, future, half-filled or blank, plus actuals without a target and
    actuals with negative net revenue.  The four classes add up to rows."""
    g, c, t = F.col("gross_sale"), F.col("sales_cost"), F.col("target_revenue")
    actual = g.isNotNull() & c.isNotNull()
    return sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(actual).alias("actual_rows"),
        F.count_if(g.isNull() & c.isNull() & t.isNotNull()).alias("future_rows"),
        F.count_if(g.isNull() != c.isNull()).alias("half_rows"),
        F.count_if(g.isNull() & c.isNull() & t.isNull()).alias("blank_rows"),
        F.count_if(actual & t.isNull()).alias("no_target_actuals"),
        F.count_if(actual & ((g - c) < 0)).alias("negative_rows"),
    )


SALES_ROW_CLASSES_SQL = """
SELECT region,
  COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL) AS actual_rows,
  COUNT(*) FILTER (WHERE gross_sale IS NULL AND sales_cost IS NULL AND target_revenue IS NOT NULL) AS future_rows,
  COUNT(*) FILTER (WHERE (gross_sale IS NULL) <> (sales_cost IS NULL)) AS half_rows,
  COUNT(*) FILTER (WHERE gross_sale IS NULL AND sales_cost IS NULL AND target_revenue IS NULL) AS blank_rows,
  COUNT(*) FILTER (WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND target_revenue IS NULL) AS no_target_actuals,
  COUNT(*) FILTER (WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND gross_sale - sales_cost < 0) AS negative_rows
FROM monthly_sales
GROUP BY region
"""


def duplicate_sales_keys(sales: DataFrame) -> DataFrame:
    """Month-region pairs delivered more than once: their rows, distinct whole
    rows (NULL equal to NULL) and actual rows.  Two grouping passes replace a
    distinct aggregate, and both group on (month, region) so no single region
    lands in one task."""
    keyed = sales.where(F.col("month").isNotNull() & F.col("region").isNotNull())
    versions = keyed.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("month", "region")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum(F.when(is_actual(), F.col("n")).otherwise(0)).alias("actual_rows"),
        )
        .where(F.col("rows") >= 2)
    )


DUPLICATE_SALES_KEYS_SQL = """
WITH v AS (
  SELECT month, region, target_revenue, gross_sale, sales_cost, COUNT(*) AS n
  FROM monthly_sales WHERE month IS NOT NULL AND region IS NOT NULL
  GROUP BY ALL
)
SELECT month, region, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions,
       CAST(SUM(CASE WHEN gross_sale IS NOT NULL AND sales_cost IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS actual_rows
FROM v GROUP BY month, region HAVING SUM(n) >= 2
"""


def region_name_collisions(*region_columns: DataFrame) -> DataFrame:
    """Region spellings that differ only in case, spacing or Unicode form.

    Each input is a one-column DataFrame of region values.  Rows are counted
    per exact value first, so the canonicaliser runs once per distinct value;
    values alone in their canonical form are dropped.
    """
    values = None
    for df in region_columns:
        part = df.select(F.col(df.columns[0]).alias("region"))
        values = part if values is None else values.unionByName(part)
    counted = values.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = counted.withColumn("canonical", canonical_region("region"))
    spellings = named.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        named.join(spellings.where(F.col("spellings") > 1), "canonical", "left_semi")
        .select("canonical", "region", "rows")
    )

"""Everything one dashboard page run shows, as one tidy table.

Sections: ``picker`` (every region), ``pivot`` (net revenue per month and
region, in long form so it scales past a handful of regions), ``store`` (the
chosen region's store map) and ``outlook`` (the chosen region's history and
forecast against its edited targets).  ``value`` carries each row's main
number and ``detail`` the rest as JSON, so one plan feeds every widget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators import revenue as ops
from plancast.plans import stores as store_jobs
from plancast.plans import targets as target_jobs
from plancast.sources import tables

COLUMNS = ["section", "region", "month", "item", "value", "detail"]


def _shape(df: DataFrame, section: str, region, month, item, value, detail) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        region.cast("string").alias("region"),
        month.cast("timestamp_ntz").alias("month"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
        detail.cast("string").alias("detail"),
    )


def dashboard_refresh(
    spark: SparkSession, folder: str, region: str = "Metro/Central", h: int = 4
) -> DataFrame:
    sales = tables.monthly_sales(spark, folder)
    none = F.lit(None)
    picker = _shape(ops.distinct_regions(sales), "picker", F.col("region"), none, none, none, none)
    monthly = ops.monthly_region_revenue(ops.revenue_view(sales))
    pivot = _shape(monthly, "pivot", F.col("region"), F.col("month"), F.lit("revenue"), F.col("revenue"),
                   F.to_json(F.struct("rows")))
    stores = store_jobs.store_map_of(tables.store_shares(spark, folder), sales, region)
    store = _shape(
        stores, "store", F.col("region"), none, F.col("store_name"), F.col("revenue"),
        F.to_json(F.struct("store_id", "position", "colour", "radius", "centre_lat", "centre_lon", "map_zoom")),
    )
    outlook_rows = target_jobs.region_outlook(spark, folder, region, h).withColumn("region", F.lit(region))
    outlook = _shape(
        outlook_rows, "outlook", F.col("region"), F.col("month"),
        F.when(F.col("actual").isNotNull(), F.lit("history")).otherwise(F.lit("forecast")),
        F.coalesce(F.col("actual").cast("double"), F.col("forecast")),
        F.to_json(F.struct("actual", "target", "forecast", "lower_bound", "upper_bound")),
    )
    return picker.unionByName(pivot).unionByName(store).unionByName(outlook)

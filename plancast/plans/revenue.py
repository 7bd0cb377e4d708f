"""Revenue jobs over the sales table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plancast.operators import region_names, statements
from plancast.operators import revenue as ops
from plancast.plans.landing import landed_rows
from plancast.session import fresh_folder, stored
from plancast.sources import landing, tables

# Regions present at every data size; the default columns of the pivot.
NAMED_REGIONS = (
    "Metro/Central",
    "Hawke's Bay",
    "St. Gallen-Nord",
    "Île-de-France Sud",
    "North West",
    "Baden-Württemberg/Ost",
    "Pacific Islands",
    "Río de la Plata",
)


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return tables.monthly_sales(spark, folder)


def revenue_view(spark: SparkSession, folder: str, view_name: str = "revenue") -> DataFrame:
    """Define ``view_name`` as a live view of net revenue over the sales
    table's files, which other sessions can read too, and return it."""
    return ops.register_revenue_view(spark, tables.table_path(folder, "monthly_sales"), view_name)


def complete_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.complete_actuals(sales(spark, folder))


def future_targets(spark: SparkSession, folder: str) -> DataFrame:
    return ops.future_targets(sales(spark, folder))


def target_plan(spark: SparkSession, folder: str) -> DataFrame:
    return ops.target_plan(sales(spark, folder))


def distinct_regions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_regions(sales(spark, folder))


def region_revenue(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    return ops.region_revenue(ops.revenue_view(sales(spark, folder)), region)


def monthly_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ops.monthly_region_revenue(ops.revenue_view(sales(spark, folder)))


def revenue_pivot(spark: SparkSession, folder: str, regions: Sequence[str] = NAMED_REGIONS) -> DataFrame:
    return ops.revenue_pivot(ops.revenue_view(sales(spark, folder)), regions)


def actual_vs_target(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    s = sales(spark, folder)
    return ops.actual_vs_target(ops.revenue_view(s), ops.target_plan(s), region)


def chart_series(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    return ops.chart_series(actual_vs_target(spark, folder, region), ["region", "month"], ["actual", "target"])


def sales_row_classes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_row_classes(sales(spark, folder))


def duplicate_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_sales_keys(sales(spark, folder))


def region_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.region_name_collisions(
        sales(spark, folder).select("region"),
        tables.store_shares(spark, folder).select("region"),
        tables.target_edits(spark, folder).select("region"),
    )


def revenue_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's first reported revenue moved in later sales files."""
    return statements.revenue_revisions(landed_rows(tables.landing_lines(spark, folder), landing.SALES).rows)


def conform_region_names(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write sales, stores and edits with one spelling per region to a new tables
    folder (``path``), which other jobs can read, and return its sales.

    ``replaced_spellings`` there lists each replaced spelling with its main one.
    """
    path = path or fresh_folder(spark, "conformed")
    read = {name: tables.read_table(spark, folder, name) for name in ("monthly_sales", "store_shares", "target_edits")}
    strays = stored(region_names.stray_spellings(*read.values()), "stray-spellings")
    strays.write.mode("overwrite").parquet(tables.table_path(path, "replaced_spellings"))
    for name, rows in read.items():
        region_names.conformed(rows, strays).write.mode("overwrite").parquet(tables.table_path(path, name))
    return tables.monthly_sales(spark, path)

"""Store jobs: allocation of regional revenue to stores, audits of the store
table, and the store map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plancast.operators import revenue as ops
from plancast.operators import share_history, statements
from plancast.operators import stores as st
from plancast.plans.landing import landed_rows
from plancast.session import exists, fresh_folder, stored
from plancast.sources import landing, tables


def allocated_stores(stores: DataFrame, sales: DataFrame, region: str | None = None) -> DataFrame:
    """Store rows with their share of the region's all-time net revenue."""
    return st.store_revenue(stores, ops.region_revenue(ops.revenue_view(sales), region), region)


def _allocated(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    return allocated_stores(tables.store_shares(spark, folder), tables.monthly_sales(spark, folder), region)


def store_revenue(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    return _allocated(spark, folder, region)


def orphan_stores(spark: SparkSession, folder: str) -> DataFrame:
    totals = ops.region_revenue(ops.revenue_view(tables.monthly_sales(spark, folder)))
    return st.orphan_stores(tables.store_shares(spark, folder), totals)


def region_share_totals(spark: SparkSession, folder: str) -> DataFrame:
    return st.region_share_totals(
        tables.store_shares(spark, folder), ops.revenue_view(tables.monthly_sales(spark, folder))
    )


def store_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return st.store_id_conflicts(tables.store_shares(spark, folder))


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.region_revenue(ops.revenue_view(tables.monthly_sales(spark, folder)))


def region_centroid(spark: SparkSession, folder: str) -> DataFrame:
    return st.region_centroid(tables.store_shares(spark, folder), _totals(spark, folder))


def region_viewport(spark: SparkSession, folder: str) -> DataFrame:
    return st.region_viewport(tables.store_shares(spark, folder), _totals(spark, folder))


def store_colour(spark: SparkSession, folder: str) -> DataFrame:
    return st.store_colours(_allocated(spark, folder))


def store_map_of(stores: DataFrame, sales: DataFrame, region: str | None = None) -> DataFrame:
    return st.store_map(stores, ops.region_revenue(ops.revenue_view(sales), region), region)


def store_map(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    return store_map_of(tables.store_shares(spark, folder), tables.monthly_sales(spark, folder), region)


def store_map_tiles(spark: SparkSession, folder: str, zooms: Sequence[int] = range(1, 13)) -> DataFrame:
    """Allocated stores summed per map tile, for maps of more stores than can be drawn."""
    # only region totals are held in memory for the join; sorting stores by region would hold those too
    totals = _totals(spark, folder).hint("shuffle_hash")
    return st.store_map_tiles(st.store_revenue(tables.store_shares(spark, folder), totals), zooms)


def store_monthly_allocation(spark: SparkSession, folder: str) -> DataFrame:
    sales = tables.monthly_sales(spark, folder)
    monthly = ops.monthly_region_revenue(ops.revenue_view(sales))
    return st.store_monthly_allocation(tables.store_shares(spark, folder), monthly)


def dated_store_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's regional revenue spread over stores by the shares in force in that month."""
    monthly = ops.monthly_region_revenue(ops.revenue_view(tables.monthly_sales(spark, folder)))
    return share_history.dated_allocation(tables.store_share_history(spark, folder), monthly)


def revenue_on_current_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's monthly revenue as if stores had always belonged to their present region."""
    monthly = ops.monthly_region_revenue(ops.revenue_view(tables.monthly_sales(spark, folder)))
    return share_history.revenue_on_current_regions(tables.store_share_history(spark, folder), monthly)


def stale_store_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose latest store file is older than their region's latest sales file."""
    lines = tables.all_landing_lines(spark, folder)
    return statements.stale_store_shares(landed_rows(lines, landing.STORES).rows, landed_rows(lines, landing.SALES).rows)


def extend_share_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Carry accepted store files into the share history at ``path`` (a new one starts
    from the tables folder), and return it.  Rejected files are listed beside it."""
    path = path or fresh_folder(spark, "share-history")
    result = landed_rows(tables.all_landing_lines(spark, folder), landing.STORES)
    result.rejected.write.mode("overwrite").parquet(f"{path}/rejected_files")
    place = f"{path}/store_share_history.parquet"
    held = tables.store_share_history(spark, path if exists(spark, place) else folder)
    stored(share_history.extended_history(held, result.rows), "share-history").write.mode("overwrite").parquet(place)
    return tables.store_share_history(spark, path)

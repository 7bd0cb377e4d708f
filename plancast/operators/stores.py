"""Store allocation and the store map.

Each region's all-time net revenue is spread over its stores by their shares.
Shares are not normalised, so a region whose shares sum to 0.9 gets 90%
allocated, and stores whose region has no actual revenue are dropped.

The region-level side of every join here (region totals, viewports) has one
row per region; with adaptive execution on, Spark broadcasts it when its
measured size is small and otherwise splits a hot region's store partition
across tasks (skew join), so a region holding a large share of all stores does
not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.functions.columns import (
    latitude_fraction,
    longitude_fraction,
    map_tile,
    marker_position,
    marker_radius,
    share_of_total,
    store_colour,
    store_label,
    view_zoom,
    zoom_step,
)
from plancast.operators.revenue import region_filter
from plancast.session import stored

STORE_REVENUE_COLUMNS = ["region", "store_id", "store_name", "lat", "lon", "pct", "revenue"]
# Stores whose map tiles one task sums at all zoom levels.
STORES_PER_TASK = 50_000
# Zoom levels of map tiles that are summed together; a block has at most 4^6 tiles of the deepest level.
BLOCK_LEVELS = 6


def store_revenue(stores: DataFrame, region_totals: DataFrame, region: str | None = None) -> DataFrame:
    """Allocate each region's total to its stores: revenue = pct x total,
    unrounded, NULL for a NULL share.  Inner join on the exact region."""
    totals = region_filter(region_totals, region).select("region", F.col("revenue").alias("total"))
    rows = region_filter(stores, region).join(totals, "region", "inner")
    return rows.select(
        "region", "store_id", store_label("store_id").alias("store_name"), "lat", "lon", "pct",
        share_of_total("pct", "total").alias("revenue"),
    )


STORE_REVENUE_SQL = """
WITH r AS (
  SELECT region, SUM(gross_sale - sales_cost) AS total FROM monthly_sales
  WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND region IS NOT NULL GROUP BY region
)
SELECT s.region, s.store_id, 'Store #' || CAST(s.store_id AS VARCHAR) AS store_name, s.lat, s.lon, s.pct,
       s.pct * CAST(r.total AS DOUBLE) AS revenue
FROM store_shares s JOIN r ON s.region = r.region
"""


def orphan_stores(stores: DataFrame, region_totals: DataFrame) -> DataFrame:
    """Store rows the allocation drops, with why: a NULL region, or no region
    with actual revenue spelled exactly the same."""
    regions = region_totals.select("region")
    unmatched = stores.join(regions, "region", "left_anti")
    return unmatched.select(
        "store_id", "region",
        F.when(F.col("region").isNull(), F.lit("null_region")).otherwise(F.lit("no_revenue")).alias("reason"),
    )


ORPHAN_STORES_SQL = """
SELECT store_id, region, CASE WHEN region IS NULL THEN 'null_region' ELSE 'no_revenue' END AS reason
FROM store_shares s
WHERE region IS NULL OR NOT EXISTS (
  SELECT 1 FROM monthly_sales m
  WHERE m.region = s.region AND m.gross_sale IS NOT NULL AND m.sales_cost IS NOT NULL)
"""


def region_share_totals(stores: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per region of the store table: rows, distinct stores, share sum, NULL
    and out-of-range shares, and whether the region has any actual revenue.
    Rows are first grouped by (region, store) so a hot region's rows are
    spread over tasks before the per-region totals."""
    pct = F.col("pct")
    per_store = (
        stores.where(F.col("region").isNotNull())
        .groupBy("region", "store_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(pct).alias("pct_sum"),
            F.count_if(pct.isNull()).alias("null_n"),
            F.count_if((pct < 0) | (pct > 1)).alias("out_n"),
        )
    )
    totals = per_store.groupBy("region").agg(
        F.sum("n").alias("store_rows"),
        F.count("store_id").alias("stores"),
        F.sum("pct_sum").alias("share_sum"),
        F.sum("null_n").alias("null_shares"),
        F.sum("out_n").alias("out_of_range"),
    )
    earning = revenue.where(F.col("region").isNotNull()).select("region").distinct().withColumn(
        "has_revenue", F.lit(True)
    )
    return totals.join(earning, "region", "left").select(
        "region",
        F.col("store_rows").cast("bigint").alias("store_rows"),
        F.col("stores").cast("bigint").alias("stores"),
        F.col("share_sum").cast("double").alias("share_sum"),
        F.col("null_shares").cast("bigint").alias("null_shares"),
        F.col("out_of_range").cast("bigint").alias("out_of_range"),
        F.coalesce(F.col("has_revenue"), F.lit(False)).alias("has_revenue"),
    )


REGION_SHARE_TOTALS_SQL = """
SELECT region, COUNT(*) AS store_rows, COUNT(DISTINCT store_id) AS stores,
  SUM(pct) AS share_sum,
  COUNT(*) FILTER (WHERE pct IS NULL) AS null_shares,
  COUNT(*) FILTER (WHERE pct < 0 OR pct > 1) AS out_of_range,
  EXISTS (SELECT 1 FROM monthly_sales m WHERE m.region = s.region
          AND m.gross_sale IS NOT NULL AND m.sales_cost IS NOT NULL) AS has_revenue
FROM store_shares s WHERE region IS NOT NULL GROUP BY region
"""


def store_id_conflicts(stores: DataFrame) -> DataFrame:
    """Store ids in two or more rows: rows, distinct whole rows (NULL equal to
    NULL) and distinct non-NULL regions."""
    versions = stores.groupBy("store_id", "region", "lat", "lon", "pct").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("store_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("region").alias("regions"),
        )
        .where(F.col("rows") >= 2)
        .select(
            "store_id", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"),
            F.col("regions").cast("bigint"),
        )
    )


STORE_ID_CONFLICTS_SQL = """
WITH v AS (SELECT store_id, region, lat, lon, pct, COUNT(*) AS n FROM store_shares GROUP BY ALL)
SELECT store_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions, COUNT(DISTINCT region) AS regions
FROM v GROUP BY store_id HAVING SUM(n) >= 2
"""


def _positioned(stores: DataFrame) -> DataFrame:
    return stores.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _earning(per_region: DataFrame, region_totals: DataFrame) -> DataFrame:
    """Keep the per-region rows of regions with revenue.

    Per-region aggregates are taken over the store table first (they combine
    partially, whatever a region's size), and only then joined to the region
    totals, one row per region on each side.  An inner join is used because
    the optimizer would push a semi join below the aggregate, onto the raw
    store rows; the totals hold each region once, so no row is repeated."""
    return per_region.join(region_totals.select("region"), "region", "inner")


def region_centroid(stores: DataFrame, region_totals: DataFrame) -> DataFrame:
    """Unweighted mean position of each region's positioned stores (regions
    with revenue only, the stores the allocation keeps); no wrap at ±180."""
    means = _positioned(stores).groupBy("region").agg(
        F.avg("lat").alias("avg_lat"), F.avg("lon").alias("avg_lon"), F.count(F.lit(1)).alias("points")
    )
    return _earning(means, region_totals)


def region_viewport(stores: DataFrame, region_totals: DataFrame) -> DataFrame:
    """Bounding box, mean centre and zoom of each region's positioned stores
    (regions with revenue only).  zoom = floor(log2(360 / larger span)) within
    1 to 21 (21 for a zero span); map_zoom steps one level out above 5.  No
    wrap at ±180."""
    box = _positioned(stores).groupBy("region").agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"),
    )
    span = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon"))
    return (
        _earning(box, region_totals)
        .withColumn("span", span)
        .withColumn("zoom", view_zoom("span"))
        .withColumn("map_zoom", zoom_step("zoom"))
    )


def store_colours(allocated: DataFrame) -> DataFrame:
    """One fill colour per distinct store name, stable within and across runs."""
    return allocated.select("store_name").distinct().select("store_name", store_colour("store_name").alias("colour"))


def store_map(stores: DataFrame, region_totals: DataFrame, region: str | None = None) -> DataFrame:
    """The store map table: allocated stores with [lon, lat], colour, marker
    radius and their region's centre and map zoom.

    Region totals and viewports are one row per region; they are combined
    first, so the store table is joined once."""
    rows = region_filter(stores, region)
    totals = region_filter(region_totals, region)
    views = region_viewport(rows, totals).select("region", "centre_lat", "centre_lon", "map_zoom")
    info = totals.select("region", F.col("revenue").alias("total")).join(views, "region", "left")
    return rows.join(info, "region").select(
        "region", "store_id", store_label("store_id").alias("store_name"), "lat", "lon",
        share_of_total("pct", "total").alias("revenue"),
        marker_position("lon", "lat").alias("position"),
        store_colour(store_label("store_id")).alias("colour"),
        "centre_lat", "centre_lon", "map_zoom",
        marker_radius(share_of_total("pct", "total"), "map_zoom").alias("radius"),
    )


def store_map_tiles(allocated: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Stores, revenue and mean position per region and map tile at each zoom level.

    Stores are summed once into the tiles of the deepest level; tiles of the
    others add those up, so a region with many stores is not read once per level.
    The join leaves all stores of a region in one task.  So its rows are written,
    counted and dealt anew by region and block, a tile ``BLOCK_LEVELS`` further out,
    in parts of about ``STORES_PER_TASK``.  Levels within a block are summed where they
    are, and only sums of blocks move on to the others.  Stores without a position on
    the map are left out.
    """
    deepest = max(zooms)
    outer = max(deepest - BLOCK_LEVELS, 0)
    on_map = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    placed = stored(allocated.where(on_map).select("region", "lat", "lon", "revenue"), "placed-stores")
    x, y, block = map_tile(longitude_fraction("lon"), deepest), map_tile(latitude_fraction("lat"), deepest), ["region", "block_x", "block_y"]
    dealt = placed.withColumns({"block_x": F.shiftright(x, deepest - outer), "block_y": F.shiftright(y, deepest - outer)}).repartition(
        1 + placed.count() // STORES_PER_TASK, *block)
    # whole amounts add up exactly, so revenue does not depend on the order of the stores
    revenue = F.col("revenue")
    rest = F.when(F.abs(revenue) < 2**53, revenue - F.rint(revenue)).otherwise(0.0)
    sums = [F.sum(c).alias(c) for c in ("n", "whole", "rest", "lat", "lon")]
    finest = dealt.select(
        *block, x.alias("x"), y.alias("y"), F.lit(1).alias("n"), F.rint(revenue).alias("whole"), rest.alias("rest"), "lat", "lon",
    ).groupBy(*block, "x", "y").agg(*sums)

    def summed(tiles: DataFrame, level: int, levels: list[int], *within: str) -> DataFrame:
        """Tiles of ``level`` added up to those of ``levels``."""
        tile = lambda c: F.call_function("shiftright", F.col(c), F.lit(level) - F.col("zoom"))
        each = tiles.withColumn("zoom", F.explode(F.array(*[F.lit(int(z)) for z in levels])))
        return each.groupBy("region", *within, "zoom", tile("x").alias("tile_x"), tile("y").alias("tile_y")).agg(*sums)

    inner, others = [sorted({z for z in zooms if (z < outer) == out}) for out in (False, True)]
    found = summed(finest, deepest, inner, "block_x", "block_y").drop("block_x", "block_y")
    if others:
        blocks = finest.groupBy(*block).agg(*sums).withColumnsRenamed({"block_x": "x", "block_y": "y"})
        found = found.unionByName(summed(blocks, outer, others))
    return found.select(
        "region", "zoom", "tile_x", "tile_y", F.col("n").alias("stores"), (F.col("whole") + F.col("rest")).alias("revenue"),
        (F.col("lat") / F.col("n")).alias("lat"), (F.col("lon") / F.col("n")).alias("lon"))


def store_monthly_allocation(stores: DataFrame, monthly_revenue: DataFrame) -> DataFrame:
    """Each store row times each month of its region: revenue = pct x that
    month's regional net revenue, unrounded.

    A region has monthly rows only when it has revenue, so joining the store
    table straight to the monthly totals keeps exactly the stores the
    allocation keeps, with one join of the store table.  The output is stores
    x months by nature; the join is on region, and adaptive execution splits
    a hot region's partition (skew join)."""
    months = monthly_revenue.select("region", "month", F.col("revenue").alias("month_revenue"))
    return stores.select("region", "store_id", "pct").join(months, "region").select(
        "region", "store_id", "month", share_of_total("pct", "month_revenue").alias("revenue")
    )


_ALLOCATED_SQL = f"""allocated AS ({STORE_REVENUE_SQL})"""

REGION_CENTROID_SQL = f"""
WITH {_ALLOCATED_SQL}
SELECT region, AVG(lat) AS avg_lat, AVG(lon) AS avg_lon, COUNT(*) AS points
FROM allocated WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY region
"""

REGION_VIEWPORT_SQL = f"""
WITH {_ALLOCATED_SQL},
box AS (
  SELECT region, MIN(lat) AS min_lat, MAX(lat) AS max_lat, MIN(lon) AS min_lon, MAX(lon) AS max_lon,
    AVG(lat) AS centre_lat, AVG(lon) AS centre_lon,
    GREATEST(MAX(lat) - MIN(lat), MAX(lon) - MIN(lon)) AS span
  FROM allocated WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY region
), zoomed AS (
  SELECT *, CASE WHEN span < 360.0 / 1048576 THEN 21
                 ELSE LEAST(21, GREATEST(1, CAST(FLOOR(LOG2(360.0 / span)) AS INTEGER))) END AS zoom
  FROM box
)
SELECT region, min_lat, max_lat, min_lon, max_lon, centre_lat, centre_lon, span, zoom,
  CASE WHEN zoom > 5 THEN zoom - 1 ELSE zoom END AS map_zoom
FROM zoomed
"""

STORE_MONTHLY_ALLOCATION_SQL = f"""
WITH {_ALLOCATED_SQL},
monthly AS (
  SELECT region, CAST(month AS TIMESTAMP) AS month, SUM(gross_sale - sales_cost) AS revenue
  FROM monthly_sales
  WHERE gross_sale IS NOT NULL AND sales_cost IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL
  GROUP BY region, month
)
SELECT a.region, a.store_id, m.month, a.pct * CAST(m.revenue AS DOUBLE) AS revenue
FROM allocated a JOIN monthly m ON a.region = m.region
"""

_COLOUR_SQL = """[('0x' || substr(md5(store_name), 1, 2))::INTEGER,
   ('0x' || substr(md5(store_name), 3, 2))::INTEGER,
   ('0x' || substr(md5(store_name), 5, 2))::INTEGER, 140]"""

STORE_COLOUR_SQL = f"""
WITH {_ALLOCATED_SQL}
SELECT DISTINCT store_name, {_COLOUR_SQL} AS colour FROM allocated
"""

STORE_MAP_SQL = f"""
WITH {_ALLOCATED_SQL},
views AS (SELECT * FROM ({REGION_VIEWPORT_SQL}))
SELECT a.region, a.store_id, a.store_name, a.lat, a.lon, a.revenue,
  CASE WHEN a.lat IS NULL OR a.lon IS NULL THEN NULL ELSE [a.lon, a.lat] END AS position,
  {_COLOUR_SQL.replace("store_name", "a.store_name")} AS colour,
  v.centre_lat, v.centre_lon, v.map_zoom,
  a.revenue * (3000.0 / (CAST(v.map_zoom AS DOUBLE) * v.map_zoom)) AS radius
FROM allocated a LEFT JOIN views v ON a.region = v.region
"""

# Map tiles at zoom levels 1 to 12.  Revenue is summed as whole amounts and the rest, so the order of stores does not matter.
STORE_MAP_TILES_SQL = f"""
WITH {_ALLOCATED_SQL},
placed AS (
  SELECT *, (lon + 180) / 360 AS x,
    CASE WHEN abs(lat) = 90 THEN (90 - lat) / 180 ELSE (1 - asinh(tan(radians(lat))) / pi()) / 2 END AS y
  FROM allocated WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT region, CAST(z.range AS INTEGER) AS zoom,
  CAST(least(greatest(floor(x * pow(2, z.range)), 0), pow(2, z.range) - 1) AS INTEGER) AS tile_x,
  CAST(least(greatest(floor(y * pow(2, z.range)), 0), pow(2, z.range) - 1) AS INTEGER) AS tile_y,
  COUNT(*) AS stores,
  SUM(trunc(revenue)) + SUM(CASE WHEN isfinite(revenue) THEN revenue - trunc(revenue) ELSE 0 END) AS revenue,
  AVG(lat) AS lat, AVG(lon) AS lon
FROM placed, range(1, 13) z GROUP BY ALL
"""

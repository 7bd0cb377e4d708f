"""The editable targets table: Parquet, partitioned by region bucket.

Rows are partitioned by a bucket of the region name, ``region_bucket`` = the
first 32 bits of the name's SHA-256 modulo the bucket count.  The file count
thus doesn't grow with the number of regions, and region names never become
paths (they may be longer than a file name allows, or hold '/', quotes and
non-ASCII letters).  The region is stored in the files exactly as written, and
every read compares on it.  The bucket count is kept beside the rows.

A save rewrites the one bucket that holds its region.  Buckets split as the
table grows, so a bucket holds about ROWS_PER_BUCKET rows however large the
table is, or one region that is larger; a large bucket is written by several
tasks.  New rows are staged first (never overwrite what the same plan reads).
The table has one writer at a time; no replace is atomic.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.session import exists, stored

COLUMNS = ["region", "month", "target_revenue"]
ROW_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("target_revenue", T.DecimalType(18, 2)),
    ]
)
DEFAULT_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000


def region_bucket(region: Column, buckets: int) -> Column:
    """Bucket of a region name as a Spark expression."""
    head = F.conv(F.substring(F.sha2(region, 256), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets)).cast("int")


def region_bucket_of(region: str, buckets: int) -> int:
    """The same bucket, computed on the driver for one name."""
    return int(hashlib.sha256(region.encode("utf-8")).hexdigest()[:8], 16) % buckets


class TargetsTable:
    """A targets table stored at ``path``.  A new one gets as many buckets as its rows need, at least ``buckets``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self.rows_per_bucket = rows_per_bucket
        self.schema = T.StructType(ROW_SCHEMA.fields + [T.StructField("region_bucket", T.IntegerType())])

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)

    def read(self, region: str | None = None) -> DataFrame:
        """All rows, or one region's; the region filter prunes to its bucket."""
        df = self._rows()
        if region is not None:
            bucket = region_bucket_of(region, self.buckets)
            df = df.where((F.col("region_bucket") == F.lit(bucket)) & (F.col("region") == F.lit(region)))
        return df.select(*COLUMNS)

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        return self._rows().where(F.col("region_bucket").isin(buckets)).select(*COLUMNS)

    def _enough(self, rows: int) -> int:
        """Buckets for so many rows: the table's own, doubled until they suffice."""
        buckets = self.buckets
        while buckets * self.rows_per_bucket < rows:
            buckets *= 2
        return buckets

    def _write(self, rows: DataFrame, mode: str) -> None:
        (
            rows.withColumn("region_bucket", region_bucket(F.col("region"), self.buckets))
            .hint("rebalance", F.col("region_bucket"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy("region_bucket")
            .parquet(self.path)
        )

    def replace_all(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table, edits included, with ``rows``."""
        staged = stored(rows.select(*COLUMNS), "targets-stage")
        self.buckets = self._enough(staged.count())
        self._write(staged, "static")
        self.spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("overwrite").parquet(self._layout)
        return self.read()

    @property
    def _layout(self) -> str:
        """Where the bucket count is kept; readers of the table skip names with an underscore."""
        return f"{self.path}/_layout"

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int | None = None) -> TargetsTable | None:
        """The table at ``path`` with the bucket count that it was written with, or
        None if there is none; fails if ``buckets`` is given and another."""
        table = cls(spark, path)
        if not exists(spark, table._layout):
            return None
        table.buckets = spark.read.schema("buckets int").parquet(table._layout).first()[0]
        if buckets is not None and buckets != table.buckets:
            raise ValueError(f"{path} has {table.buckets} region buckets, not {buckets}")
        return table

    def replace_region(self, region: str, rows: DataFrame) -> DataFrame:
        """Replace one region's rows with ``rows`` (rows of other regions are
        ignored); other regions keep their rows.  An empty ``rows`` clears
        the region."""
        bucket = region_bucket_of(region, self.buckets)
        neighbours = self.read_buckets([bucket]).where(~F.col("region").eqNullSafe(F.lit(region)))
        staged = self.replace_buckets(neighbours.unionByName(rows.where(F.col("region") == F.lit(region)).select(*COLUMNS)), [bucket])
        if staged.count() > 2 * self.rows_per_bucket and self._enough(self.read().count()) > self.buckets:
            self.replace_all(self.read())
        return self.read()

    def replace_buckets(self, rows: DataFrame, buckets: list[int]) -> DataFrame:
        """Replace everything in ``buckets`` with ``rows``, which lie in them; other buckets' files stay."""
        staged = stored(rows.select(*COLUMNS), "targets-stage")
        self._write(staged, "dynamic")
        filled = {r[0] for r in staged.select(region_bucket(F.col("region"), self.buckets)).distinct().collect()}
        for bucket in set(buckets) - filled:
            self.spark.createDataFrame([], ROW_SCHEMA).write.mode("overwrite").parquet(f"{self.path}/region_bucket={bucket}")
        return staged

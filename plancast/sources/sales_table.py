"""The sales table that landed files keep current.

A file states figures for a month and region; the latest statement counts.  The
table therefore keeps, beside each figure that a file brought, when the file
landed, its path and the line, so a merge can tell newer statements from those
it holds, in whatever order files are merged and however often.

It is Parquet, partitioned by calendar month: files mostly restate the latest
months, and a merge rewrites only the months that it changes.  It has one
writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators.revenue import SALES_COLUMNS
from plancast.session import exists, stored
from plancast.sources.tables import SCHEMAS

KEY = ["month", "region"]
#: What orders statements of one month and region, oldest first.
STATED = ["landed_at", "file_path", "line_no"]
SCHEMA = ", ".join(
    [f"{c} {t}" for c, t in SCHEMAS["monthly_sales"]] + ["landed_at timestamp_ntz", "file_path string", "line_no int", "period int"]
)


def latest_statements(statements: DataFrame) -> DataFrame:
    """Each month and region's last statement; rows without either are left out."""
    figures = [c for c in SALES_COLUMNS if c not in KEY]
    keyed = statements.where(F.col("month").isNotNull() & F.col("region").isNotNull())
    last = keyed.groupBy(*KEY).agg(F.max(F.struct(*STATED, *figures)).alias("last"))
    return last.select(*KEY, *[F.col(f"last.{c}").alias(c) for c in [*figures, *STATED]])


class SalesTable:
    """A sales table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._ready = f"{self.path}/period=0"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SalesTable | None:
        """The table at ``path``, or None if there is none."""
        table = cls(spark, path)
        return table if exists(spark, table._ready) else None

    @classmethod
    def create(cls, spark: SparkSession, path: str, sales: DataFrame | None = None) -> SalesTable:
        """A table at ``path`` that holds ``sales`` (default: nothing) and no statement of a file."""
        table = cls(spark, path)
        rows = spark.createDataFrame([], SCHEMA)
        first = rows.drop("period")
        if sales is not None:
            first = first.unionByName(sales.select(*SALES_COLUMNS), allowMissingColumns=True)
        table._write(first, "static")
        # a file without rows, by which an empty table has its columns too
        rows.drop("period").write.mode("overwrite").parquet(table._ready)
        return table

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write rows over the months that they lie in; a month with many rows is written by several tasks."""
        period = (F.year("month") * 100 + F.month("month")).cast("int")
        (
            rows.withColumn("period", period).hint("rebalance", F.col("period"))
            .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("period").parquet(self.path)
        )

    def rows(self) -> DataFrame:
        """All rows with the statement that brought them."""
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        return self.rows().select(*SALES_COLUMNS)

    def merge(self, statements: DataFrame) -> DataFrame:
        """Let each month and region have its latest statement.

        A statement newer than the one that the table holds replaces all rows of
        its month and region, or is added where there are none.  All other rows
        stay.  Returns the statements that took effect.
        """
        held = self.rows().where(F.col("landed_at").isNotNull()).select(*KEY, F.struct(*STATED).alias("held"))
        newer = F.col("held").isNull() | (F.col("held") < F.struct(*STATED))
        fresh = stored(latest_statements(statements).join(held, KEY, "left").where(newer).drop("held"), "sales-statements")
        if fresh.isEmpty():
            return fresh
        # one row per calendar month, so it can go to every task
        touched = F.broadcast(fresh.select((F.year("month") * 100 + F.month("month")).cast("int").alias("period")).distinct())
        kept = self.rows().join(touched, "period", "left_semi").join(fresh.select(*KEY), KEY, "left_anti")
        self._write(kept.drop("period").unionByName(fresh), "dynamic")
        return fresh

"""Readers for the project's tables.

Each table lives as ``<folder>/<name>.parquet``.  Columns are selected and cast
to the declared types, so a scan reads only what a job uses and every job sees
the same types whatever the writer chose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of every table the jobs read.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "monthly_sales": [
        ("month", "date"),
        ("region", "string"),
        ("target_revenue", "decimal(18,2)"),
        ("gross_sale", "decimal(18,2)"),
        ("sales_cost", "decimal(18,2)"),
    ],
    "store_shares": [
        ("store_id", "bigint"),
        ("region", "string"),
        ("lat", "double"),
        ("lon", "double"),
        ("pct", "double"),
    ],
    "target_edits": [
        ("save_id", "bigint"),
        ("edit_seq", "int"),
        ("region", "string"),
        ("month", "date"),
        ("op", "string"),
        ("target_revenue", "decimal(18,2)"),
        ("saved_at", "timestamp_ntz"),
        ("arrived_at", "timestamp_ntz"),
        ("editor", "string"),
    ],
    "host_forecasts": [
        ("series", "string"),
        ("ts", "timestamp_ntz"),
        ("forecast", "double"),
        ("lower_bound", "double"),
        ("upper_bound", "double"),
        ("run_at", "timestamp_ntz"),
    ],
    "landing_lines": [
        ("file_path", "string"),
        ("line_no", "int"),
        ("line", "string"),
        ("landed_at", "timestamp_ntz"),
    ],
    "store_share_history": [
        ("store_id", "bigint"),
        ("region", "string"),
        ("valid_from", "date"),
        ("pct", "double"),
    ],
    "store_landing_lines": [
        ("file_path", "string"),
        ("line_no", "int"),
        ("line", "string"),
        ("landed_at", "timestamp_ntz"),
    ],
    "lineitem": [
        ("l_orderkey", "bigint"),
        ("l_suppkey", "bigint"),
        ("l_quantity", "decimal(18,2)"),
        ("l_extendedprice", "decimal(18,2)"),
        ("l_discount", "decimal(4,2)"),
        ("l_shipdate", "date"),
    ],
    "supplier": [("s_suppkey", "bigint"), ("s_nationkey", "bigint")],
    "nation": [("n_nationkey", "bigint"), ("n_regionkey", "bigint")],
    "region": [("r_regionkey", "bigint"), ("r_name", "string")],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared columns and types."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monthly_sales")


def store_shares(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_shares")


def target_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "target_edits")


def host_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "host_forecasts")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def store_share_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_share_history")


def all_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of both landing tables, whose files differ."""
    return landing_lines(spark, folder).unionByName(read_table(spark, folder, "store_landing_lines"))

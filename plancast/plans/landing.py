"""Jobs over landed CSV files: scan, validate, infer the schema, create the
tables and load them, and rebuild everything from the files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.operators import forecast as fc
from plancast.operators import revenue as ops
from plancast.operators import targets as tg
from plancast.sources import landing, models, tables, warehouse
from plancast.sources.targets_table import TargetsTable
from plancast.session import fresh_folder, job_folder, stored, work_root

SALES_TABLE = "plancast_sales"
STORES_TABLE = "plancast_stores"
MODEL_NAME = "revenue_forecast"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landing_lines(spark, folder)


def csv_scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    return landing.scan_fields(lines(spark, folder))


def csv_infer_schema(
    spark: SparkSession, folder: str, kind: str = "sales", files: Sequence[str] | None = None
) -> DataFrame:
    return landing.schema_rows(lines(spark, folder), landing.KINDS[kind], None if files is None else list(files))


def kind_schema(kind: landing.FileKind) -> T.StructType:
    """The declared columns and types of one kind of file."""
    return T.StructType(
        [T.StructField(c, T._parse_datatype_string(t)) for c, t in zip(kind.columns, kind.types)]
    )


def inferred_schema(spark: SparkSession, folder: str, kind: str, files: Sequence[str] | None = None) -> T.StructType:
    """The inferred schema as a StructType (at most one field per column of
    the kind, so the collect is bounded).  When no listed file has a matching
    header there is nothing to infer from, and the kind's declared schema is
    used."""
    rows = csv_infer_schema(spark, folder, kind, files).collect()
    if not rows:
        return kind_schema(landing.KINDS[kind])
    return T.StructType([T.StructField(r["name"], T._parse_datatype_string(r["type"])) for r in rows])


def create_table_from_schema(
    spark: SparkSession, folder: str, kind: str = "sales", name: str | None = None
) -> DataFrame:
    """Create or replace an empty table with the kind's inferred schema."""
    name = name or (SALES_TABLE if kind == "sales" else STORES_TABLE)
    return warehouse.create_table(spark, name, inferred_schema(spark, folder, kind))


def landed_rows(lines: DataFrame, kind: landing.FileKind) -> landing.LoadResult:
    """Rows of the accepted files of one kind, and the rejected files.  Lines are
    split once; what follows reads the columns it needs from files."""
    mine = lines.where(landing.file_kind("file_path") == kind.name)
    return landing.load_from_status(stored(landing.line_status(mine).drop("text"), f"{kind.name}-lines"), kind)


def _load(spark: SparkSession, folder: str, kind: landing.FileKind, name: str) -> DataFrame:
    """Append the rows of every accepted file of the kind to table ``name``, and
    record rejected files with their reason.  A missing table is made, with
    file_path and line_no; one that was created from an inferred schema gets
    the columns that it has.  Files that the table holds already are not added
    again.  Returns the rows of all accepted files."""
    result = landed_rows(lines(spark, folder), kind)
    schema = T.StructType(
        [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + list(kind_schema(kind).fields)
    )
    staged = fresh_folder(spark, f"load-{name}")
    result.rows.select(*schema.names).write.parquet(staged)
    rows = spark.read.schema(schema).parquet(staged)
    if not spark.catalog.tableExists(name):
        warehouse.create_table(spark, name, schema)
    listed = "file_path" in spark.table(name).columns
    ledger = warehouse.loaded_files(spark, name)
    known = spark.table(name) if listed else spark.read.schema("file_path string").parquet(ledger)
    added = rows.join(stored(known.select("file_path").distinct(), "loaded-files"), "file_path", "left_anti")
    if not listed:
        added = stored(added, f"load-{name}")
    warehouse.append_table(spark, name, added)
    if not listed:
        added.select("file_path").distinct().write.mode("append").parquet(ledger)
    result.rejected.write.mode("overwrite").parquet(job_folder(spark, f"rejected_files/{name}"))
    return rows


def load_sales_files(spark: SparkSession, folder: str, name: str = "plancast_sales_files") -> DataFrame:
    return _load(spark, folder, landing.SALES, name)


def load_store_files(spark: SparkSession, folder: str, name: str = "plancast_store_files") -> DataFrame:
    return _load(spark, folder, landing.STORES, name)


def landing_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landed line.  Statuses are written once and read back;
    bad lines go to a quarantine folder with file, line and text."""
    status = landing.line_status(lines(spark, folder))
    path = job_folder(spark, "line_status")
    status.drop("fields").write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written.where(F.col("status").isin(*landing.BAD_STATUSES)).select(
        "file_path", "line_no", "kind", "status", F.col("text").alias("line")
    ).write.mode("overwrite").parquet(job_folder(spark, "quarantine/lines"))
    return written.select("file_path", "line_no", "kind", "status")


def landing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return landing.manifest(lines(spark, folder))


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild sales and store tables, the revenue view, the seeded targets
    (partitioned by region) and the stored forecast model from every landed
    file.  Rerunning over the same files gives the same objects; earlier
    target edits are discarded.  Returns each object's row count."""
    status = stored(landing.line_status(lines(spark, folder)).drop("text"), "lines")
    sales_rows = landing.load_from_status(status, landing.SALES).rows.select(*landing.SALES.columns)
    store_rows = landing.load_from_status(status, landing.STORES).rows.select(*landing.STORES.columns)
    sales = warehouse.replace_table(spark, SALES_TABLE, sales_rows)
    stores = warehouse.replace_table(spark, STORES_TABLE, store_rows)
    revenue = ops.register_revenue_view(spark, SALES_TABLE, "plancast_revenue")
    targets = TargetsTable(spark, job_folder(spark, "targets")).replace_all(
        tg.seed_rows(sales))
    models.save_model(fc.forecast_fit(fc.observations(revenue)), work_root(spark), MODEL_NAME)
    model = models.load_model(spark, work_root(spark), MODEL_NAME)

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object"), "rows")

    parts = [("sales", sales), ("stores", stores), ("revenue", revenue), ("targets", targets), ("model", model)]
    out = count(*parts[0])
    for p in parts[1:]:
        out = out.unionByName(count(*p))
    return out

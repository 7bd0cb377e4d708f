"""CSV files on disk: write tables under their source headers, infer a
schema from the headers, and load files into a table.

Loads are strict: the header must name the kind's columns in order (letter
case aside), every value must parse as its column's type, and a bad row fails
the whole load (``FAILFAST``), so a table never holds part of a bad file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.session import fresh_folder
from plancast.sources import warehouse
from plancast.sources.landing import FileKind

CSV_OPTIONS = {
    "header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": "",
    # quotes are doubled, as CSV has it, and white space belongs to the value
    "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, kind: FileKind) -> str:
    """Write ``df`` (the kind's columns) as CSV files under the kind's source
    header; NULL becomes an empty field."""
    out = df.select(*[F.col(c).alias(h) for c, h in zip(kind.columns, kind.header)])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return folder


def header_names(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Column names from the CSV header (only the header is read)."""
    return spark.read.options(**CSV_OPTIONS).csv(list(paths)).columns


def infer_schema(spark: SparkSession, paths: Sequence[str], kind: FileKind) -> T.StructType:
    """Names from the files' header (lower case, ``long`` read as ``lon``) and
    the kind's declared types.  The header must match the kind's."""
    names = header_names(spark, paths)
    if [n.lower() for n in names] != [h.lower() for h in kind.header]:
        raise ValueError(f"header {names} does not match {list(kind.header)}")
    return T.StructType(
        [T.StructField(c, T._parse_datatype_string(t)) for c, t in zip(kind.columns, kind.types)]
    )


def read_csv(spark: SparkSession, paths: Sequence[str], kind: FileKind) -> DataFrame:
    """Rows of the files, typed; fails on a bad value or a mismatched header."""
    schema = infer_schema(spark, paths, kind)
    by_header = T.StructType(
        [T.StructField(h, f.dataType) for h, f in zip(kind.header, schema.fields)]
    )
    raw = (
        spark.read.schema(by_header)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(list(paths))
    )
    return raw.select(*[F.col(h).alias(c) for h, c in zip(kind.header, kind.columns)])


def load_csv(spark: SparkSession, paths: Sequence[str], kind: FileKind, table: str) -> DataFrame:
    """Create or replace ``table`` with the inferred schema, then load the
    files into it, so a second run gives the same table.  The files are read
    and checked in full first: a failed load leaves the old table."""
    schema = infer_schema(spark, paths, kind)
    staged = fresh_folder(spark, "csv-load")
    read_csv(spark, paths, kind).write.parquet(staged)
    warehouse.create_table(spark, table, schema)
    return warehouse.append_table(spark, table, spark.read.parquet(staged))

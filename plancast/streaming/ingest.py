"""Continuous loading of landed CSV files.

Files are accepted or rejected whole, as in the batch loaders.  A file's lines
may arrive in several micro-batches: each batch judges the files that it
touches again, with all their lines so far, and its outcome replaces the
earlier one.  Repeated lines change nothing.  Rejected files go to a quarantine
folder with their reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.session import materialise
from plancast.sources import landing, tables


def source_stream(
    spark: SparkSession, folder: str, name: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Rows of table ``name`` as a stream, from the Parquet files added to
    ``folder`` (only those whose file name matches ``pattern``, when given)."""
    schema = T.StructType(
        [T.StructField(c, T._parse_datatype_string(t)) for c, t in tables.SCHEMAS[name]]
    )
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of a tables folder as a stream, whether it is one file or
    a folder of part files."""
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return source_stream(spark, f"{folder}/{name}.parquet", name, None, files_per_batch)
    return source_stream(spark, folder, name, f"{name}.parquet", files_per_batch)


@dataclass
class FileIngest:
    """``foreachBatch`` handler that loads one kind of landed file.

    Output layout under ``base``: ``rows/batch_id=<n>`` (typed rows of accepted
    files), ``rejected/batch_id=<n>`` (rejected files with reason) and, when
    ``monthly_revenue`` is set (sales only), ``revenue/batch_id=<n>`` holding
    the batch's net revenue per region and month.
    """

    spark: SparkSession
    kind: landing.FileKind
    base: str
    monthly_revenue: bool = False

    def rows_schema(self) -> T.StructType:
        fields = [
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("landed_at", T.TimestampNTZType()),
        ]
        fields += [
            T.StructField(c, T._parse_datatype_string(t)) for c, t in zip(self.kind.columns, self.kind.types)
        ]
        return T.StructType(fields)

    def prepare(self) -> None:
        """Make the output readable before the first batch commits."""
        for part, schema in (("rows", self.rows_schema()), ("files", "file_path string")):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.base}/{part}/batch_id=-1")

    def files(self) -> DataFrame:
        """Each file seen so far and the batches that held lines of it."""
        return self.spark.read.schema("file_path string, batch_id int").parquet(f"{self.base}/files")

    def latest(self, df: DataFrame) -> DataFrame:
        """Of outcomes kept by file and batch, each file's last."""
        last = self.files().groupBy("file_path").agg(F.max("batch_id").alias("batch_id"))
        return df.join(last, ["file_path", "batch_id"], "left_semi").drop("batch_id")

    def whole_files(self, batch_id: int) -> DataFrame:
        """All lines so far of the files in a batch; only batches that hold some are read."""
        seen = self.files().where(F.col("batch_id") <= batch_id)
        mine = seen.where(F.col("batch_id") == batch_id).select("file_path")
        batches = [r[0] for r in seen.join(mine, "file_path", "left_semi").select("batch_id").distinct().collect()]
        lines = self.spark.read.parquet(f"{self.base}/lines").where(F.col("batch_id").isin(batches)).drop("batch_id")
        return lines.join(mine, "file_path", "left_semi").dropDuplicates(["file_path", "line_no"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        mine = batch.where(landing.file_kind("file_path") == self.kind.name)
        mine.write.mode("overwrite").parquet(f"{self.base}/lines/batch_id={batch_id}")
        landed = self.spark.read.schema(mine.schema).parquet(f"{self.base}/lines/batch_id={batch_id}")
        landed.select("file_path").distinct().write.mode("overwrite").parquet(f"{self.base}/files/batch_id={batch_id}")
        result = landing.load_from_status(materialise(landing.line_status(self.whole_files(batch_id))), self.kind)
        result.rows.write.mode("overwrite").parquet(f"{self.base}/rows/batch_id={batch_id}")
        result.rejected.write.mode("overwrite").parquet(f"{self.base}/rejected/batch_id={batch_id}")
        if self.monthly_revenue:
            written = self.spark.read.parquet(f"{self.base}/rows/batch_id={batch_id}")
            partial = (
                written.where(
                    F.col("gross_sale").isNotNull() & F.col("sales_cost").isNotNull()
                    & F.col("region").isNotNull() & F.col("month").isNotNull()
                )
                .groupBy("file_path", "region", "month")
                .agg(
                    F.sum(F.col("gross_sale") - F.col("sales_cost")).alias("revenue"),
                    F.count(F.lit(1)).alias("rows"),
                )
            )
            partial.write.mode("overwrite").parquet(f"{self.base}/revenue/batch_id={batch_id}")

    def rows(self) -> DataFrame:
        return self.latest(self.spark.read.parquet(f"{self.base}/rows"))

    def region_revenue(self) -> DataFrame:
        """Net revenue per region and month over all accepted files."""
        partials = self.spark.read.schema(
            "file_path string, region string, month date, revenue decimal(29,2), rows bigint, batch_id int"
        ).parquet(f"{self.base}/revenue")
        return self.latest(partials).groupBy("region", "month").agg(
            F.sum("revenue").cast("decimal(29,2)").alias("revenue"),
            F.sum("rows").cast("bigint").alias("rows"),
        )


def run_ingest(
    spark: SparkSession, stream: DataFrame, sink: FileIngest, checkpoint: str, available_now: bool = True
):
    """Start (or resume, from ``checkpoint``) loading ``stream`` into ``sink``.
    With ``available_now`` the call returns once everything landed so far is
    loaded; otherwise it returns the running query."""
    sink.prepare()
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()

"""Replay of saved target edits as they arrive.

Edit rows arrive in any order and a save's rows may arrive late; saves still
apply in ``saved_at`` order (ties by ``save_id``).  A micro-batch decides only
the saves that it has rows of, and rewrites only the buckets of the targets
table where those saves have edits:

* ``log`` keeps arrived rows by ``save_bucket``, so that a save's earlier rows
  are found without reading the others';
* ``decided`` keeps each decided save's rows, accepted or not, by
  ``region_bucket``, so that a bucket's targets follow from the seeded ones and
  its own edits.

A later decision of a save replaces the earlier one.  Both lie in a folder per
batch that a repeated batch overwrites, so stops, restarts and repeated rows
never change the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators import targets as tg
from plancast.session import stored
from plancast.sources import tables
from plancast.sources.targets_table import TargetsTable, region_bucket

SAVE_BUCKETS = 16
EDITS = ", ".join(f"{c} {t}" for c, t in tables.SCHEMAS["target_edits"])
LOG = f"{EDITS}, batch_id int, save_bucket int"
DECIDED = f"{EDITS}, accepted boolean, batch_id int, region_bucket int"
VERDICTS = "save_id bigint, saved_at timestamp_ntz, editor string, rows bigint, region string, reason string, batch_id int"


def values(df: DataFrame, column: str) -> list[int]:
    """The buckets that occur in a column; there are as many as the layout has, whatever the data."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


@dataclass
class EditReplay:
    """``foreachBatch`` handler keeping ``current`` up to date from ``seeded``, which has the same buckets."""

    spark: SparkSession
    seeded: TargetsTable
    current: TargetsTable
    base: str

    def prepare(self) -> None:
        """Make the folders readable before the first batch."""
        for place, schema in (
            ("log/batch_id=-1/save_bucket=0", LOG), ("decided/batch_id=-1/region_bucket=0", DECIDED), ("verdicts/batch_id=-1", VERDICTS)
        ):
            self.spark.createDataFrame([], schema.split(", batch_id")[0]).write.mode("overwrite").parquet(f"{self.base}/{place}")

    def keep(self, rows: DataFrame, part: str, bucket: str, batch_id: int) -> None:
        """Write a batch's rows by bucket, over those of an earlier try."""
        rows.hint("rebalance", F.col(bucket)).write.mode("overwrite").partitionBy(bucket).parquet(f"{self.base}/{part}/batch_id={batch_id}")

    def kept(self, part: str, schema: str, batch_id: int) -> DataFrame:
        """What the batches up to this one kept."""
        return self.spark.read.schema(schema).parquet(f"{self.base}/{part}").where(F.col("batch_id") <= batch_id)

    def whole_saves(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """All rows so far of the saves in a batch."""
        bucket = F.pmod(F.xxhash64("save_id"), F.lit(SAVE_BUCKETS)).cast("int")
        self.keep(tg.distinct_edits(batch).withColumn("save_bucket", bucket), "log", "save_bucket", batch_id)
        log = self.kept("log", LOG, batch_id)
        mine = log.where(F.col("batch_id") == batch_id)
        near = log.where(F.col("save_bucket").isin(values(mine, "save_bucket")))
        return tg.distinct_edits(near.join(mine.select("save_id").distinct(), "save_id", "left_semi").drop("batch_id", "save_bucket"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        saves = stored(self.whole_saves(batch, batch_id), "saves")
        tg.save_verdicts(saves).write.mode("overwrite").parquet(f"{self.base}/verdicts/batch_id={batch_id}")
        accepted = self.kept("verdicts", VERDICTS, batch_id).where(F.col("batch_id") == batch_id).select(
            "save_id", F.col("reason").isNull().alias("accepted"))
        placed = saves.join(accepted, "save_id").withColumn("region_bucket", region_bucket(F.col("region"), self.current.buckets))
        self.keep(placed, "decided", "region_bucket", batch_id)
        decided = self.kept("decided", DECIDED, batch_id)
        touched = values(decided.where(F.col("batch_id") == batch_id), "region_bucket")
        if touched:
            edits = self.latest(decided.where(F.col("region_bucket").isin(touched))).where("accepted")
            winners = stored(tg.winning_edits(edits), "winning-edits")
            self.current.replace_buckets(tg.overlaid(self.seeded.read_buckets(touched), winners), touched)

    @staticmethod
    def latest(df: DataFrame) -> DataFrame:
        """Of decisions kept by batch, each save's last."""
        last = df.groupBy("save_id").agg(F.max("batch_id").alias("batch_id"))
        return df.join(last, ["save_id", "batch_id"], "left_semi")

    def rejected(self) -> DataFrame:
        """Saves that changed nothing, with the reason."""
        verdicts = self.spark.read.schema(VERDICTS).parquet(f"{self.base}/verdicts")
        return tg.rejected_saves(verdicts, self.latest(verdicts))


def run_replay(spark: SparkSession, stream: DataFrame, sink: EditReplay, checkpoint: str, available_now: bool = True):
    sink.prepare()
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()

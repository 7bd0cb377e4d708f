"""Write an intermediate result to the shared folder and go on from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.session import fresh_folder


#: Rows of a few numbers or short lists that every task can hold.
FEW = 500_000


def small(df: DataFrame) -> DataFrame:
    """``df``, to be sent to every task if it has at most FEW rows; else joins shuffle it.

    ``df`` is counted, so it should be written first.
    """
    return F.broadcast(df) if df.limit(FEW + 1).count() <= FEW else df


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as Parquet files in a new folder under ``spark.checkpoint.dir``.

    Later steps read the files, so they neither repeat the work nor depend on
    the executors that did it.  The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)

"""Session helpers: the shared work folder that tables, models and stream
checkpoints live in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, models and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (read from the running
    session), so every executor can read what another wrote.  The library never
    falls back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A stable folder for one named object (table, model, stream) of this application."""
    return f"{work_root(spark)}/plancast/{name}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder no earlier call has used, for one run's staging or output."""
    return f"{work_root(spark)}/plancast/runs/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store ``path`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the work folder and read
    back, so later steps read only the columns they need, and a lost executor
    costs a re-read.  The folder goes when the application ends."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(place)
    return spark.read.schema(df.schema).parquet(path)


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and return it with its
    lineage cut, so later steps read the written rows instead of recomputing
    them (and a lost executor costs a re-read, not a recompute)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)

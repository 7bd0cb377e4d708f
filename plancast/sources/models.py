"""Forecast model store: a fitted model saved under a name as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plancast.session import stored


def model_path(root: str, name: str) -> str:
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"bad model name: {name!r}")
    return f"{root.rstrip('/')}/models/{name}"


def save_model(model: DataFrame, root: str, name: str) -> str:
    """Write the model under ``name``, replacing any model stored there."""
    path = model_path(root, name)
    model.write.mode("overwrite").parquet(path)
    return path


def replace_model(model: DataFrame, root: str, name: str) -> str:
    """``save_model`` for a model that was computed from the one stored there."""
    return save_model(stored(model, "model"), root, name)


def load_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored model; predicting from it needs no refit and no sales data."""
    return spark.read.parquet(model_path(root, name))

"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans.outputs import shared_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below the session's shared checkpoint folder."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet and read back.

    What reads the result does not compute ``df`` again, even after executors
    are lost, and range partitioning samples stored rows.
    """
    path = new_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

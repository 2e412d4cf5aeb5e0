"""Cutting long plans at tables in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import checkpoint_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither
    recompute it nor depend on the executors that made it.

    The table gets a new folder under ``spark.checkpoint.dir``; that folder may
    be emptied once the job's result has been written."""
    path = f"{checkpoint_root(df.sparkSession)}/tillflow-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")

"""Table sinks and row dumps.

Output tables are folders of Parquet files (the format is configurable). An
overwrite replaces a table, creating it if absent; with ``partition_by`` and
``dynamic=True`` it replaces only the partitions present in the new rows, so a
rerun of one batch replaces that batch and nothing else.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.session import checkpoint_root


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Rows in the declared column order and types; absent columns become NULL."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    cols = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_overwrite(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    """Replace the table at ``path`` (or only the written partitions)."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        w = w.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)


def write_append(df: DataFrame, path: str, *, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Add rows to an existing table (created if absent)."""
    w = df.write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a new table under ``spark.checkpoint.dir``.

    What follows may read it several times, or lose executors, without computing it
    again. The folder may be emptied once the job's result has been written."""
    path = f"{checkpoint_root(df.sparkSession)}/tillflow/once/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_in_buckets(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """``written_once``, with the rows of a ``key`` in one of so many buckets.

    Joins and groupings on the key then need no shuffle of these rows. Only the session's
    catalog knows of buckets, so the table is entered there while it is read in."""
    spark, table = df.sparkSession, f"once_{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/tillflow/once/{name}-{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, key).write.bucketBy(buckets, key)
    dealt.format("parquet").option("path", path).option("compression", "zstd").saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def dump_rows(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, one record per line; NULL fields are kept as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def load_row_dump(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON Lines dump back with the declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)

"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot from this part of the rows on, so there are never more hot keys than this.
MOST_HOT = 1000
#: Parts that the rows of one key are dealt into.
SLICES = 64


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``left`` joined to the one row that ``right`` has for a ``key``, or to none.

    Rows of ``left`` with a hot key stay where they are and meet a broadcast of at
    most ``MOST_HOT`` rows of ``right``; the others are shuffled. A NULL key matches
    nothing. ``how`` is ``left`` or ``inner``. ``left`` is read several times."""
    total = left.count()
    hot = left.groupBy(key).count().where((F.col("count") * MOST_HOT > total) & F.col(key).isNotNull()).select(key)
    hot = F.broadcast(left.sparkSession.createDataFrame(hot.collect(), hot.schema))
    still = left.join(hot, key, "left_semi").join(F.broadcast(right.join(hot, key, "left_semi")), key, how)
    moved = left.join(hot, key, "left_anti").where(F.col(key).isNotNull()).join(right, key, how)
    joined = still.unionByName(moved)
    if how == "inner":
        return joined
    return joined.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)


def with_smallest(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the smallest ``value`` among the rows of their ``key``.

    A key's rows are dealt into ``SLICES`` parts by value, and each part gets a copy of
    the result, so that no task has to hold all rows of a key. Rows with a NULL key are
    dropped; a key without any value gives NULL."""
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(value), F.lit(SLICES)))
    of_slice = sliced.groupBy(key, "slice").agg(F.min(value).alias("least"))
    of_key = of_slice.groupBy(key).agg(F.min("least").alias(name), F.collect_list("slice").alias("slices"))
    return sliced.join(of_key.select(key, name, F.explode("slices").alias("slice")), [key, "slice"]).drop("slice")

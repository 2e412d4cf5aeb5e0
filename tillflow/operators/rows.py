"""Row-set operators: distinct, duplicate audit, multiset diff, sibling backfill.

Distinct, audit and diff are aggregations with map-side partial aggregation,
so a hot key is pre-combined before it crosses the network; the sibling
backfill joins its rows to an aggregate of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.sources.sinks import written_once


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates (NULL equals NULL)."""
    return df.distinct()


def distinct_records(df: DataFrame, exclude: Sequence[str] = ("source_file",)) -> DataFrame:
    """Distinct rows over every column except ``exclude``, which are dropped."""
    return df.select(*[f"`{c}`" for c in df.columns if c not in exclude]).distinct()


def duplicate_audit(df: DataFrame, exclude: Sequence[str] = ("source_file",)) -> DataFrame:
    """One row: input rows, distinct records and records occurring more than once.

    The texts of a record are compared by their SHA-256 digest, so that a task holds
    32 bytes of each record instead of all its fields."""
    kept = [(F.col(f"`{c}`"), t) for c, t in df.dtypes if c not in exclude]
    # Each text with its length, so that no two records read alike.
    texts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c, t in kept if t == "string"]
    record = F.unhex(F.sha2(F.concat(F.lit(""), *texts), 256))
    per_record = df.groupBy(record, *[c for c, t in kept if t != "string"]).agg(F.count(F.lit(1)).alias("__n"))
    return per_record.agg(
        F.sum("__n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("__n") > 1).alias("repeated_records"),
    ).select(
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "distinct_records",
        "repeated_records",
    )


def diff_rows(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose multiplicity differs between two tables.

    One row per distinct value whose copy counts differ: ``side`` names the
    table with more copies and ``copies`` is the difference. A single
    aggregation over the tagged union compares both sides (NULL equals NULL).
    """
    cols = list(columns or left.columns)
    tagged = left.select(*cols, F.lit(1).alias("__w")).unionByName(
        right.select(*cols, F.lit(-1).alias("__w"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("__w").alias("__net")).filter(F.col("__net") != 0)
    return net.select(
        *cols,
        F.when(F.col("__net") > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        F.abs(F.col("__net")).cast("long").alias("copies"),
    )


def backfill_siblings(df: DataFrame, keys: Sequence[str], fill: Sequence[str]) -> DataFrame:
    """Fill blank or NULL ``fill`` columns from the smallest non-blank sibling value.

    Siblings are rows sharing ``keys``; non-blank values are kept as they are. The rows
    are computed once, into a table, and so are the values of the keys that have both
    blank and other rows. Both then meet in a join of their own shuffles, which Spark
    can split where a key holds a large share of the rows."""
    rows = written_once(df, "rows-to-fill")
    return fill_from_siblings(rows, sibling_values(rows, keys, fill), keys, fill)


def sibling_values(rows: DataFrame, keys: Sequence[str], fill: Sequence[str]) -> DataFrame:
    """The smallest non-blank ``fill`` values of the keys that have both blank and other
    rows, as a table of their own. ``rows`` is read here and again when it is filled."""
    given = {c: F.nullif(F.col(c), F.lit("")) for c in fill}
    values = rows.groupBy(*[F.col(k).alias(f"__key_{k}") for k in keys]).agg(
        *[F.when(F.count(v) < F.count(F.lit(1)), F.min(v)).alias(f"__sibling_{c}") for c, v in given.items()]
    )
    return written_once(values.filter(F.coalesce(*[f"__sibling_{c}" for c in fill]).isNotNull()), "sibling-values")


def fill_from_siblings(
    rows: DataFrame, values: DataFrame, keys: Sequence[str], fill: Sequence[str], *, null_safe: bool = True
) -> DataFrame:
    """Fill blank or NULL ``fill`` columns of ``rows`` from ``sibling_values``.

    With keys that are never NULL, ``null_safe=False`` lets the join share its shuffle
    with other steps on these keys."""
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) if null_safe else F.col(k) == F.col(f"__key_{k}") for k in keys]
    filled = {c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.col(f"__sibling_{c}"), F.col(c)).alias(c) for c in fill}
    return rows.join(values, same, "left").select(*[filled.get(c, F.col(c)) for c in rows.columns])

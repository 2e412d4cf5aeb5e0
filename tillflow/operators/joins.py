"""Equi-join with overwrite semantics for same-named columns.

The fact builders chain joins whose semantics differ from a plain SQL join:

* keys are ordered lists, single or composite, and may be named differently
  on each side;
* NULL keys match NULL keys (null-safe equality);
* duplicate keys produce every pairing;
* a column present on both sides appears once: on a match the winning side's
  value replaces the other, even when it is NULL (so ``coalesce`` would be
  wrong); unmatched rows keep their own value.

The join is expressed with ``DataFrame.join`` on null-safe equality, which
Catalyst still plans as a hash or sort-merge equi-join (with AQE choosing
broadcast when a side is small at run time). A boolean marker column on each
side tells matched rows from unmatched ones for the rules that follow a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MODES = {"left": "left", "right": "right", "inner": "inner", "all": "inner", "outer": "full", "full": "full"}

LEFT_PREFIX = "__l_"
RIGHT_PREFIX = "__r_"


def _key_pairs(keys: Sequence[str | tuple[str, str]]) -> list[tuple[str, str]]:
    if isinstance(keys, (str, bytes)) or not isinstance(keys, Sequence):
        raise TypeError("join keys must be a list of column names or (left, right) pairs")
    if not keys:
        raise ValueError("join keys must not be empty")
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in keys]


def overwrite_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str | tuple[str, str]],
    how: str = "left",
    *,
    hit: str | None = None,
    left_hit: str | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Join ``left`` to ``right``; shared columns take the winner's value on a match.

    ``how`` is 'left', 'right', 'inner' ('all' is the same) or 'outer'. The right
    side wins collisions except in a right join, where the left side wins.
    ``hit`` / ``left_hit`` name optional boolean output columns that are true
    when the row found a partner on the right / left side. Output columns are
    the left columns in order, then the right-only columns in order.
    """
    if how not in _MODES:
        raise ValueError(f"unknown join mode {how!r}")
    pairs = _key_pairs(keys)
    for lk, rk in pairs:
        if lk not in left.columns:
            raise ValueError(f"left side has no key column {lk!r}")
        if rk not in right.columns:
            raise ValueError(f"right side has no key column {rk!r}")

    l_df = left.select(
        *[F.col(f"`{c}`").alias(LEFT_PREFIX + c) for c in left.columns],
        F.lit(True).alias("__l_hit"),
    )
    r_df = right.select(
        *[F.col(f"`{c}`").alias(RIGHT_PREFIX + c) for c in right.columns],
        F.lit(True).alias("__r_hit"),
    )
    conds = []
    for lk, rk in pairs:
        lc, rc = F.col(LEFT_PREFIX + lk), F.col(RIGHT_PREFIX + rk)
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = l_df.join(r_df, cond, _MODES[how])

    r_hit = F.col("__r_hit").isNotNull()
    l_hit = F.col("__l_hit").isNotNull()
    right_cols = set(right.columns)
    # A key named alike on both sides holds equal values on a match, so it
    # passes through as the kept side's column; keeping the column itself (not
    # an expression of it) keeps the join's output partitioning visible to
    # the next join or aggregation on that key.
    same_keys = {lk for lk, rk in pairs if lk == rk}
    out: list[Column] = []
    for c in left.columns:
        lc, rc = F.col(LEFT_PREFIX + c), None
        if c in same_keys:
            rk_col = F.col(RIGHT_PREFIX + c)
            kept = {"left": lc, "inner": lc, "right": rk_col}.get(_MODES[how], F.coalesce(lc, rk_col))
            out.append(kept.alias(c))
        elif c in right_cols:
            rc = F.col(RIGHT_PREFIX + c)
            if how == "right":
                out.append(F.when(l_hit, lc).otherwise(rc).alias(c))
            else:
                out.append(F.when(r_hit, rc).otherwise(lc).alias(c))
        else:
            out.append(lc.alias(c))
    left_cols = set(left.columns)
    for c in right.columns:
        if c not in left_cols:
            out.append(F.col(RIGHT_PREFIX + c).alias(c))
    if hit:
        out.append(r_hit.alias(hit))
    if left_hit:
        out.append(l_hit.alias(left_hit))
    return joined.select(*out)


def join_left(left: DataFrame, right: DataFrame, keys, **kw) -> DataFrame:
    """Keep every left row; the right side wins collisions."""
    return overwrite_join(left, right, keys, "left", **kw)


def join_right(left: DataFrame, right: DataFrame, keys, **kw) -> DataFrame:
    """Keep every right row; the left side wins collisions."""
    return overwrite_join(left, right, keys, "right", **kw)


def join_inner(left: DataFrame, right: DataFrame, keys, **kw) -> DataFrame:
    """Matches only; the right side wins collisions."""
    return overwrite_join(left, right, keys, "inner", **kw)


def join_outer(left: DataFrame, right: DataFrame, keys, **kw) -> DataFrame:
    """Keep both sides; the right side wins on a match."""
    return overwrite_join(left, right, keys, "outer", **kw)


def table_bytes(df: DataFrame) -> int:
    """Bytes that the values of ``df`` take now, measured in one pass."""
    variable = ("string", "binary", "array", "map", "struct")
    sizes = [
        F.coalesce(F.sum(F.octet_length(F.col(c) if t in ("string", "binary") else F.to_json(F.struct(F.col(c))))), F.lit(0))
        for c, t in df.dtypes
        if t.startswith(variable)
    ]
    rows, *lengths = df.agg(F.count("*"), *sizes).first()
    return rows * 16 * len(df.columns) + sum(lengths)


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Hint a broadcast only for a side that measures at most ``max_bytes`` now.

    The size is taken anew for every plan, so a table that grows in place loses
    the hint. Beyond the bound the side is returned unhinted, and the planner
    (with AQE) chooses a shuffle join."""
    return F.broadcast(df) if table_bytes(df) <= max_bytes else df

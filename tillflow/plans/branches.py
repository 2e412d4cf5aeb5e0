"""Branches and their people: members they share, spells their cashiers work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.analytics import member_visits, padded_branch
from tillflow.plans.headers import latest_headers
from tillflow.sources.sinks import written_once


def branch_member_overlap(spark: SparkSession, base_dir: str, lg_nominal: int = 14) -> DataFrame:
    """Estimated members of every two branches, and of both.

    Each branch keeps a sketch of its members (theta sketch, exact up to
    2^``lg_nominal`` members), so pairs of branches meet as pairs of sketches, however
    many members there are. The estimates are within a hundredth or two of the members
    of either branch."""
    sketches = written_once(
        member_visits(spark, base_dir).groupBy(padded_branch(F.col("st_branch_id")).alias("branch")).agg(
            F.theta_sketch_agg("st_customer_id", lg_nominal).alias("sketch")
        ), "member-sketches",
    ).withColumn("members", F.theta_sketch_estimate("sketch").cast("double"))
    # One row a branch on both sides.
    a, b = (sketches.select([F.col(c).alias(f"{c}_{side}") for c in sketches.columns]) for side in "ab")
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double")
    return a.join(b, F.col("branch_a") < F.col("branch_b")).withColumn("shared_members", shared).select(
        "branch_a", "branch_b", "members_a", "members_b", "shared_members",
        (F.col("shared_members") / (F.col("members_a") + F.col("members_b") - F.col("shared_members"))).alias("overlap"),
    )


def cashier_sessions(spark: SparkSession, base_dir: str, max_gap_seconds: int = 7200) -> DataFrame:
    """Each cashier's spells of work in a branch, broken by more than ``max_gap_seconds``
    without a transaction.

    Spells are found day by day first and then joined over midnight, so a cashier
    number that many tills share is spread over tasks."""

    def gap(seconds: Column) -> Column:
        # A session ends before its gap has passed; half a second more lets it pass.
        return F.make_interval(secs=seconds + max_gap_seconds + 0.5)

    at = F.to_timestamp_ntz(F.concat_ws(" ", F.col("st_transaction_date").cast("string"), "st_trans_time"))
    sales = latest_headers(
        spark, base_dir, ["st_cashier_id", "st_branch_id", "st_transaction_date", "st_trans_time", "st_flag_return", "st_net_price"]
    ).select("st_cashier_id", padded_branch(F.col("st_branch_id")).alias("branch_id"), at.alias("at"), "st_flag_return", "st_net_price")
    who = ["st_cashier_id", "branch_id"]
    days = sales.groupBy(*who, F.to_date("at").alias("day"), F.session_window("at", gap(F.lit(0))).alias("spell")).agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count_if(F.col("st_flag_return") == 0).alias("transactions"),
        F.count_if(F.col("st_flag_return") == 1).alias("returns"), F.sum("st_net_price").alias("net_sales"),
    ).drop("day", "spell")
    lasted = F.timestamp_diff("SECOND", F.col("started"), F.col("ended"))
    return days.groupBy(*who, F.session_window("started", gap(lasted)).alias("spell")).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("transactions").alias("transactions"),
        F.sum("returns").alias("returns"), F.sum("net_sales").alias("net_sales"),
    ).drop("spell")

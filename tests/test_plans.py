"""Physical plans: no Python in the hot path, no Cartesian products, masters
broadcast, one shuffle of the detail side for the flagship fact, and hot
transaction keys split across tasks."""

from __future__ import annotations

import datetime as dt
import os
import re
from dataclasses import replace

import duckdb
import pytest

from tests.conftest import data_dir, rows_of_spark
from tillflow.plans import analytics, batches, facts


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    plan = plan_of(facts.sales_detail_fact(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    # The typed detail lines are shuffled once, on their transaction number, for the whole join chain.
    final = plan.split("Initial Plan")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(__l_transaction_number#\d+, \d+\)", final)) == 1


def test_fact_plans_have_no_python_or_cartesian(spark):
    base = data_dir("sf0.001")
    for df in (facts.sales_detail_fact_revised(spark, base), facts.sales_order_fact(spark, base),
               facts.paid_fact(spark, base), analytics.basket_pairs(spark, base),
               analytics.transaction_reconciliation(spark, base)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_batch_window_is_pushed_to_the_scan(spark):
    df = facts.sales_detail_fact_window(spark, data_dir("sf0.001"), dt.date(2026, 3, 2), dt.date(2026, 3, 4))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source_file), GreaterThanOrEqual(source_file,data_source_20260302)" in plan


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.files.openCostInBytes": "1k",
    # A shuffle is split between the tasks that wrote it, so these small tables need several.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def _hot_key_copy(src: str, dst: str) -> None:
    """A copy of the POS tables in which a third of the detail lines carry one
    transaction number (made up for the test), written in small row groups so
    each scan has many map tasks."""
    con = duckdb.connect()
    for f in os.listdir(src):
        if not f.endswith(".parquet"):
            continue
        rel = f"read_parquet('{os.path.join(src, f)}')"
        if f == "sales_transaction_details.parquet":
            hot = con.execute(f"SELECT min(transaction_number) FROM {rel}").fetchone()[0]
            rel = (f"(SELECT * REPLACE (CASE WHEN hash(stdetail_seq, plu, source_file) % 3 = 0 "
                   f"THEN '{hot}' ELSE transaction_number END AS transaction_number) FROM {rel})")
        con.execute(f"COPY (SELECT * FROM {rel}) TO '{os.path.join(dst, f)}' (FORMAT parquet, ROW_GROUP_SIZE 1024)")


#: What a session has that was not built by ``configure``.
PLAIN_SESSION = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "true",
}


@pytest.mark.parametrize(("fact", "conf"), [
    (facts.sales_detail_fact, {}), (facts.sales_detail_fact_revised, {}), (facts.sales_detail_fact_revised, PLAIN_SESSION),
])
def test_hot_transaction_key_is_split_across_tasks(spark, fresh_dir, fact, conf):
    _hot_key_copy(data_dir("sf0.01"), fresh_dir)
    conf = SKEW_CONF | conf
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = fact(spark, fresh_dir)
        split = rows_of_spark(df)
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "isFinalPlan=true" in plan
        assert "SortMergeJoin(skew=true)" in plan, [ln for ln in plan.splitlines() if "SortMergeJoin" in ln or "AQEShuffleRead" in ln]
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
        assert split == rows_of_spark(fact(spark, fresh_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("fact", [facts.sales_detail_fact, facts.sales_order_fact, facts.sales_detail_fact_early_dedup])
def test_fact_joins_reuse_the_shuffle_on_the_transaction(spark, fact):
    """A session that ``configure`` didn't build shuffles the lines no second time for a join on more keys."""
    conf = PLAIN_SESSION | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = fact(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"Exchange hashpartitioning\(__l_transaction_number#\d+, \d+\)", plan)
        assert not re.search(r"Exchange hashpartitioning\(__l_transaction_number#\d+, __l_", plan)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize(("job", "size", "kept"), [
    (facts.sales_detail_fact_early_dedup, "64m", "8m"),
    (facts.sales_detail_fact_early_dedup, "67108864b", "8m"),
    (facts.sales_detail_fact_early_dedup, "8k", "8k"),
    (batches.return_chains, "64m", "8m"),
    (facts.sales_detail_fact_price_checked, "64m", "8m"),
    (facts.paid_item_fact, "64m", "8m"),
])
def test_large_shuffles_are_dealt_over_many_tasks(spark, job, size, kept):
    """Partitions of Spark's usual size would not fit in a task's memory once they are rows."""
    number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = {k: spark.conf.get(k) for k in (PARTITION_SIZE, number, "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set(PARTITION_SIZE, size)
        spark.conf.unset(number)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)) == {"1000"}
        assert spark.conf.get(PARTITION_SIZE) == kept
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize(("fact", "shuffles"), [
    (facts.sales_detail_fact_revised, 4),
    (facts.sales_detail_fact_price_checked, 4),
    (facts.paid_item_fact, 6),
])
def test_filled_lines_share_their_shuffles(spark, fact, shuffles):
    """Lines, siblings' values, order types and discounts are shuffled once each; payment lines
    once more after repeated ones are removed, and so are the payments."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = fact(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall("Exchange hashpartitioning", plan)) == shuffles
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_revised_fact_reads_each_extract_once(spark):
    """The backfill reads the joined lines twice, but from a table of their own."""
    df = facts.sales_detail_fact_revised(spark, data_dir("sf0.001"))
    scans = re.findall(r"FileScan parquet.*?Location: \S+ *\[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString())
    for table in ("sales_transaction_details", "sales_transactions", "daily_order", "daily_table"):
        assert not any(f"{table}.parquet" in s for s in scans), scans


@pytest.mark.parametrize("fact", [facts.sales_detail_fact_price_checked, facts.paid_item_fact])
def test_stored_lines_leave_out_what_follows_from_their_date(spark, fact):
    """Calendar columns and the time of day are worked out after the shuffles, not carried by them."""
    plan = fact(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    carried = re.findall(r"FileScan parquet \[([^\]]*)", plan)
    assert any("st_transaction_date" in c for c in carried)
    assert not any(name in c for c in carried for name in ("st_dayname", "st_week", "timetrans"))


def test_batches_are_dealt_out_without_calendar_columns(spark):
    ex = facts.PosExtracts(spark, data_dir("sf0.001"), batches=[dt.date(2026, 3, 2)])
    lines = facts.sales_detail_lines_of(ex).hint("rebalance", "batch_date")
    above, below = facts.finished_sales_detail(lines)._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert "st_dayname" in above and "st_dayname" not in below


def _shuffles(df) -> int:
    return len(re.findall("Exchange hashpartitioning", df._jdf.queryExecution().executedPlan().toString()))


@pytest.fixture
def small_buckets(spark, monkeypatch):
    """Buckets for tables as small as these, and no broadcasts of tables that would be large."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(facts, "BUCKET_ROWS", 1000)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("fact", [facts.sales_detail_fact_price_checked, facts.paid_item_fact])
def test_stored_lines_are_not_shuffled_again(spark, small_buckets, monkeypatch, fact):
    df = fact(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = next(ln for ln in plan.splitlines() if "FileScan" in ln and "stdetail_seq" in ln and "__sibling" not in ln)
    assert "Bucketed: true" in lines
    # Siblings' values, order types, their times and discounts, and the payments.
    assert _shuffles(df) == (5 if fact is facts.paid_item_fact else 4)
    rows = rows_of_spark(df)
    monkeypatch.setattr(facts, "BUCKET_ROWS", 10**9)
    assert rows == rows_of_spark(fact(spark, data_dir("sf0.001")))


def test_a_hot_transaction_key_is_not_kept_in_one_bucket(spark, small_buckets, fresh_dir):
    _hot_key_copy(data_dir("sf0.01"), fresh_dir)
    assert facts.PosExtracts(spark, data_dir("sf0.01")).dealt().buckets > 0
    assert facts.PosExtracts(spark, fresh_dir).dealt().buckets == 0

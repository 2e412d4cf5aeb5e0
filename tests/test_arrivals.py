"""Stored tables and streams follow their input as files arrive."""

from __future__ import annotations

import datetime as dt
import os

from conftest import data_dir, rows_of_spark
from pyspark.sql import functions as F

from tillflow.functions.columns import pos_timestamp
from tillflow.operators.joins import broadcast_if_small
from tillflow.plans import analytics, batches, compare, facts, headers
from tillflow.sources.extracts import  read_extract, scan_delimited
from tillflow.streaming import jobs


def hourly(raw):
    """Hourly totals in one pass: each transaction counts by its earliest file,
    of equal ones by its greatest net price."""
    rows = raw.select(
        "transaction_number", F.trim("st_branch_id").alias("branch_id"), pos_timestamp("st_transaction_date").alias("at"),
        (F.col("st_flag_return") == "0").alias("sale"), F.col("st_net_price").cast("double").alias("net"), "source_file",
    )
    order = F.struct("source_file", -F.col("net"), "branch_id", "at", "sale", "net")
    one = rows.groupBy("transaction_number").agg(F.min(order).alias("w")).select("w.*")
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    return one.groupBy("branch_id", hour.alias("window_start")).agg(
        F.count_if("sale").alias("transactions"), F.sum("net").alias("net_sales")
    )


def test_hourly_stream_counts_every_row_in_file_order(spark, fresh_dir):
    raw = read_extract(spark, data_dir("sf0.001"), "sales_transactions")
    moved = raw.orderBy("source_file", "transaction_number").limit(1)
    number = moved.first()["transaction_number"]
    # Made up for the test: an earlier file moves one sale to a day of its own.
    earlier = moved.withColumn("source_file", F.lit("0-earlier.txt")).withColumn(
        "st_transaction_date", F.lit("2026/06/01 10:00:00.000000000")
    )
    raw.repartition(6, "source_file").write.parquet(f"{fresh_dir}/in/arrival=1")
    jobs.stream_branch_hourly_sales(spark, f"{fresh_dir}/in", f"{fresh_dir}/state", max_files_per_trigger=2)
    earlier.coalesce(1).write.parquet(f"{fresh_dir}/in/arrival=2")
    got = jobs.stream_branch_hourly_sales(spark, f"{fresh_dir}/in", f"{fresh_dir}/state", max_files_per_trigger=2)
    want = hourly(raw.unionByName(earlier))
    assert number and rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_hourly_stream_reads_only_the_days_that_arriving_numbers_name(spark, fresh_dir):
    raw = read_extract(spark, data_dir("sf0.001"), "sales_transactions")
    again = raw.orderBy("source_file", "transaction_number").limit(1)
    raw.coalesce(1).write.parquet(f"{fresh_dir}/in/arrival=1")
    before = rows_of_spark(jobs.stream_branch_hourly_sales(spark, f"{fresh_dir}/in", f"{fresh_dir}/state"))
    days = sorted(d for d in os.listdir(f"{fresh_dir}/state/transactions") if "=20" in d)
    other = f"{fresh_dir}/state/transactions/{days[-1]}"
    for name in os.listdir(other):
        with open(f"{other}/{name}", "wb") as f:
            f.write(b"made up for the test: a file that fails whoever reads it")
    again.coalesce(1).write.parquet(f"{fresh_dir}/in/arrival=2")
    assert rows_of_spark(jobs.stream_branch_hourly_sales(spark, f"{fresh_dir}/in", f"{fresh_dir}/state")) == before


def test_stored_tables_take_a_new_file_of_a_known_date(spark, fresh_dir):
    source = data_dir("sf0.001")
    raw = read_extract(spark, source, "sales_transactions")
    name = raw.agg(F.min("source_file")).first()[0]
    late = raw.where(F.col("source_file") == name).limit(1).withColumn("transaction_number", F.lit("017002-01032026-999999"))
    for table in (*batches.FACT_EXTRACTS, "branches"):
        read_extract(spark, source, table).write.parquet(f"{fresh_dir}/{table}.parquet")
    day = dt.datetime.strptime(name[12:20], "%Y%m%d").date()
    before = headers.upsert_latest_headers(spark, fresh_dir, f"{fresh_dir}/keyed").count()
    batches.append_sales_detail_batches(spark, fresh_dir, day, day, f"{fresh_dir}/facts")
    late.withColumn("source_file", F.lit(name[:-5] + "9.txt")).write.mode("append").parquet(f"{fresh_dir}/sales_transactions.parquet")
    assert headers.upsert_latest_headers(spark, fresh_dir, f"{fresh_dir}/keyed").count() == before + 1
    rebuilt = batches.append_sales_detail_batches(spark, fresh_dir, day, day, f"{fresh_dir}/facts")
    assert rows_of_spark(rebuilt.drop("batch_date")) == rows_of_spark(facts.sales_detail_fact_window(spark, fresh_dir, day, day))


def test_a_line_sent_in_two_files_counts_once(spark, fresh_dir):
    spark.createDataFrame([("a|b",), ("1|2",)], "x string").coalesce(1).write.mode("append").text(f"{fresh_dir}/t")
    spark.createDataFrame([("a|b",), ("1|2",)], "x string").coalesce(1).write.mode("append").text(f"{fresh_dir}/t")
    rows = scan_delimited(spark, f"{fresh_dir}/t", ["a", "b"], distinct_lines=True)
    assert [(r.a, r.b) for r in rows.collect()] == [("1", "2")]


def test_repeated_rows_add_no_payment_lines(spark, fresh_dir):
    source = data_dir("sf0.001")
    for table in (*batches.FACT_EXTRACTS, "branches", "paid", "payment_types", "item_master"):
        read_extract(spark, source, table).write.parquet(f"{fresh_dir}/{table}.parquet")
    before = facts.paid_item_fact(spark, fresh_dir).count()
    for table in ("sales_transaction_details", "transaction_type_micros"):
        read_extract(spark, source, table).write.mode("append").parquet(f"{fresh_dir}/{table}.parquet")
    assert facts.paid_item_fact(spark, fresh_dir).count() == before


def test_broadcast_hint_follows_the_size(spark, fresh_dir):
    for _ in range(2):
        spark.range(1000).write.mode("append").parquet(fresh_dir + "/m")
        plan = spark.read.parquet(fresh_dir + "/m")
        hinted = broadcast_if_small(plan, 20_000)._jdf.queryExecution().logical().toString()
        assert ("ResolvedHint" in hinted or "UnresolvedHint" in hinted) == (plan.count() <= 1250)


def test_gap_alerts_are_the_longest_runs(spark):
    base = data_dir("sf0.01")
    days = compare.pos_vs_kpi_net_sales(spark, base, "kpi_report_files").toPandas().dropna(subset=["difference"])
    off = days[days.difference.abs() > 1000].sort_values(["store_code", "date"])
    runs = []
    for r in off.itertuples():
        if runs and runs[-1][0] == r.store_code and (r.date - runs[-1][2]).days == 1:
            runs[-1][2], runs[-1][3] = r.date, runs[-1][3] + 1
        else:
            runs.append([r.store_code, r.date, r.date, 1])
    got = {(r.store_code, r.first_date, r.last_date, r.days) for r in compare.store_sales_gap_alerts(spark, base).collect()}
    assert got == {tuple(r) for r in runs if r[3] >= 2}


def test_daily_sales_shuffle_only_the_columns_they_need(spark):
    plan = analytics.branch_daily_sales(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "st_net_price" in plan and "st_cashier_id" not in plan.split("Relation")[0]

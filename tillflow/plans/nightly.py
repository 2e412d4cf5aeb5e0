"""Nightly run for one batch date: load, build, write every table; restartable.

For batch date d the run types the masters, loads the header fact and builds
the sales, order and payment facts from the extract rows of batch d, loads the
finance reports landed in files of batch d, and writes each table's
``batch_date = d`` partition (dynamic partition overwrite, so a rerun
replaces exactly that partition). A commit log records each finished table with
the files it was built from; a restart skips finished tables until a file comes
in for their date.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans import facts, pos, reports
from tillflow.plans.batches import FACT_EXTRACTS
from tillflow.plans.headers import CommitLog, batch_versions, state_dir
from tillflow.sources.extracts import read_extract
from tillflow.sources.landed import read_landed_files
from tillflow.sources.sinks import write_overwrite

REPORT_LOADERS: dict[str, Callable] = {
    "report_tenders_daily": reports.report_tenders_daily,
    "report_discounts_daily": reports.report_discounts_daily,
    "report_store_kpis": reports.report_store_kpis,
    "report_order_type_sales": reports.report_order_type_sales,
    "report_takeaway_fee": reports.report_takeaway_fee,
    "report_sales_mix": reports.report_sales_mix,
    "report_store_budget": reports.report_store_budget,
    "report_store_forecast": reports.report_store_forecast,
}


def _report_of_batch(loader: Callable, spark: SparkSession, base_dir: str, d: _dt.date) -> DataFrame:
    return loader(spark, base_dir, batch=d)


def nightly_tables(spark: SparkSession, base_dir: str, d: _dt.date) -> dict[str, Callable[[], DataFrame]]:
    """The tables of one nightly run, each as a deferred plan."""
    w = (d, d)
    t: dict[str, Callable[[], DataFrame]] = {
        "branch_master": lambda: pos.load_branches(spark, base_dir),
        "payment_master": lambda: pos.load_payment_types(spark, base_dir),
        "item_master": lambda: pos.load_item_master(spark, base_dir),
        "sales_header_fact": lambda: pos.type_sales_transactions(
            read_extract(spark, base_dir, "sales_transactions", window=w)
        ),
        "sales_details": lambda: pos.type_sales_details(read_extract(spark, base_dir, "sales_transaction_details", window=w)),
        "tickets": lambda: pos.type_tickets(read_extract(spark, base_dir, "daily_table", window=w)),
        "order_lines": lambda: pos.type_order_lines(read_extract(spark, base_dir, "daily_order", window=w)),
        "payments": lambda: pos.type_payments(read_extract(spark, base_dir, "paid", window=w)),
        "part_discounts": lambda: pos.type_part_discounts(read_extract(spark, base_dir, "part_disc", window=w)),
        "order_types": lambda: pos.type_type_micros(read_extract(spark, base_dir, "transaction_type_micros", window=w)),
        "order_type_times": lambda: pos.type_type_time(read_extract(spark, base_dir, "transaction_type_time", window=w)),
        "store_directory": lambda: reports.report_store_directory(spark, base_dir),
        "sales_detail_fact_revised": lambda: facts.sales_detail_fact_revised(spark, base_dir, window=w),
        "sales_detail_fact": lambda: facts.sales_detail_fact(spark, base_dir, window=w),
        "sales_order_fact": lambda: facts.sales_order_fact(spark, base_dir, window=w),
        "paid_fact": lambda: facts.paid_fact(spark, base_dir, window=w),
    }
    for name, loader in REPORT_LOADERS.items():
        t[name] = lambda loader=loader: _report_of_batch(loader, spark, base_dir, d)
    return t


def nightly_batch_run(
    spark: SparkSession,
    base_dir: str,
    batch: _dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the nightly load for ``batch`` (default: the latest batch present).

    Returns one row per table written: table_name, batch_date and the row
    count read back from the written partition."""
    versions = batch_versions(spark, base_dir, (*FACT_EXTRACTS, "paid"))
    d = batch or max(versions)
    landed = read_landed_files(spark, base_dir).agg(F.sum(F.xxhash64("path").cast("decimal(38,0)"))).first()[0]
    stage = f"done:{d:%Y%m%d}:{versions.get(d)}:{landed}"
    root = out_dir or state_dir(spark, "nightly", base_dir)
    log = CommitLog(spark, f"{root}/_log")
    done = log.steps(stage)
    tables = nightly_tables(spark, base_dir, d)
    schemas = {}
    for name, build in tables.items():
        df = build().withColumn("batch_date", F.lit(d))
        schemas[name] = df.schema
        if name in done:
            continue
        write_overwrite(df, f"{root}/{name}", partition_by=["batch_date"], dynamic=True)
        log.record([d], stage, name)
    counts = [
        spark.read.schema(schemas[name]).parquet(f"{root}/{name}")
        .filter(F.col("batch_date") == F.lit(d))
        .groupBy()
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.lit(d).alias("batch_date"), "rows")
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

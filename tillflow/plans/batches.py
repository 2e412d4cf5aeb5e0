"""Batch jobs: restartable appends, stage dumps, variant diffs, return chains.

Jobs that write keep their tables and commit logs in a folder under the
shared ``spark.checkpoint.dir`` (see ``headers.state_dir``), so an executor or
driver restart resumes from what is already committed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.columns import batch_date
from tillflow.operators.rows import diff_rows
from tillflow.plans import facts
from tillflow.plans.facts import (
    SALES_DETAIL_FACT_COLUMNS,
    TICKET_LINE_COLUMNS,
    PosExtracts,
    finished_sales_detail,
    sales_detail_fact_of,
    sales_detail_lines_of,
    ticket_order_lines,
    ticket_order_lines_revised,
)
from tillflow.plans.headers import CommitLog, _chunks, batch_versions, latest_headers, read_or_none, state_dir
from tillflow.session import share_join_shuffles
from tillflow.sources.extracts import read_extract
from tillflow.sources.sinks import dump_rows, load_row_dump, write_overwrite

# Extracts a sales detail fact batch is built from.
FACT_EXTRACTS = (
    "sales_transaction_details", "sales_transactions", "daily_table", "daily_order",
    "transaction_type_micros", "transaction_type_time", "part_disc",
)


def append_sales_detail_batches(
    spark: SparkSession,
    base_dir: str,
    start_date: _dt.date | None = None,
    end_date: _dt.date | None = None,
    table_dir: str | None = None,
    *,
    batches_per_step: int | None = None,
) -> DataFrame:
    """Append each batch day's sales detail fact to the target table.

    Batch d's rows are the sales detail fact built from the extract rows of
    batch d alone (branches read whole), tagged ``batch_date = d``. Pending
    batches are built together in one job with the batch date as an extra
    join key, which pairs only rows of the same batch; each batch lands in its
    own ``batch_date`` partition by dynamic partition overwrite, so a partly
    written batch is replaced on rerun. The commit log records the files that
    finished batches were built from; a restart skips a batch until it gains one.
    ``batches_per_step`` bounds the batches per job (all pending by default).
    """
    root = table_dir or state_dir(spark, "sales_detail_batches", base_dir)
    data_dir, log = f"{root}/data", CommitLog(spark, f"{root}/_log")
    versions = batch_versions(spark, base_dir, FACT_EXTRACTS)
    present = list(versions)
    lo = start_date or (present[0] if present else None)
    hi = end_date or (present[-1] if present else None)
    wanted = [d for d in present if lo is not None and lo <= d <= hi]
    done = log.versions("done")
    for step in _chunks([d for d in wanted if (d, versions[d]) not in done], batches_per_step):
        lines = sales_detail_lines_of(PosExtracts(spark, base_dir, batches=step))
        # Rows of a date meet in few tasks, so that it gets few files.
        fact = finished_sales_detail(lines.hint("rebalance", "batch_date"))
        write_overwrite(fact, data_dir, partition_by=["batch_date"], dynamic=True)
        log.record_versions("done", {d: versions[d] for d in step})
    stored = read_or_none(spark, data_dir)
    if stored is None:
        empty = sales_detail_fact_of(PosExtracts(spark, base_dir, batches=[_dt.date(1900, 1, 1)]))
        return empty.select(*SALES_DETAIL_FACT_COLUMNS, "batch_date")
    in_range = F.col("batch_date").between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
    return stored.filter(in_range).select(*SALES_DETAIL_FACT_COLUMNS, "batch_date")


TICKET_LINE_SCHEMA = (
    "sales_date date, cash_register_id string, order_id bigint, transaction_number string, "
    "branch_id string, micros_transaction_number string, plu string, dorder_ordertxt string, "
    "pdisc bigint, price double, dorder_upref string, dorder_receiveon date"
)


def dump_and_reload_ticket_lines(spark: SparkSession, base_dir: str, dump_dir: str | None = None) -> DataFrame:
    """Dump ticket order lines as one-record-per-line JSON text and read them back.

    Every value survives: NULL stays NULL, '' stays '', quotes, commas, pipes,
    line breaks and non-ASCII text are escaped by the JSON writer, dates come
    back as dates through the declared schema."""
    path = dump_dir or f"{state_dir(spark, 'ticket_line_dumps', base_dir)}/{uuid.uuid4().hex}"
    dump_rows(ticket_order_lines(spark, base_dir), path)
    return load_row_dump(spark, path, TICKET_LINE_SCHEMA)


def diff_ticket_lines_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose multiplicity differs between the main and revised ticket joins."""
    left = ticket_order_lines(spark, base_dir)
    right = ticket_order_lines_revised(spark, base_dir).drop("receiveOn", "qty")
    return diff_rows(left, right, TICKET_LINE_COLUMNS)


def return_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow return links from each return back to the original sale.

    One join per link level over the still-open chains only; the links, and each
    level's open chains, are checkpointed to cut lineage. A chain stops at a
    non-return, at a number without a header, at a blank link, or when a
    transaction repeats (the repeated number is its root). The headers' partitions
    are of a size that fits in a task's memory."""
    share_join_shuffles(spark)
    h = latest_headers(spark, base_dir, ["st_flag_return", "st_trans_num_return"]).select(
        "transaction_number", "st_flag_return", "st_trans_num_return"
    ).checkpoint()
    links = h.select(
        F.col("transaction_number").alias("__k"),
        (F.col("st_flag_return") == 1).alias("__ret"),
        F.col("st_trans_num_return").alias("__link"),
    )
    state = h.filter(F.col("st_flag_return") == 1).select(
        "transaction_number",
        F.col("transaction_number").alias("cur"),
        F.lit(0).cast("long").alias("depth"),
        F.array(F.col("transaction_number")).alias("seen"),
    )
    finished: list[DataFrame] = []
    while True:
        j = state.join(links, state["cur"] == links["__k"], "left")
        go = F.coalesce(F.col("__ret") & (F.col("__link") != ""), F.lit(False))
        stop = j.filter(~go).select("transaction_number", "cur", "depth")
        moved = j.filter(go).select(
            "transaction_number",
            F.col("__link").alias("cur"),
            (F.col("depth") + 1).alias("depth"),
            F.array_append("seen", F.col("__link")).alias("seen"),
            F.array_contains("seen", F.col("__link")).alias("__repeat"),
        ).checkpoint()
        finished.append(stop.checkpoint())
        finished.append(moved.filter("__repeat").select("transaction_number", "cur", "depth"))
        state = moved.filter(~F.col("__repeat")).drop("__repeat")
        if state.isEmpty():
            break
    ends = finished[0]
    for f in finished[1:]:
        ends = ends.unionByName(f)
    sales = h.filter(F.col("st_flag_return") == 0).select(F.col("transaction_number").alias("__s"), F.lit(True).alias("__f"))
    out = ends.join(sales, ends["cur"] == sales["__s"], "left")
    return out.select(
        "transaction_number",
        F.col("cur").alias("root_transaction_number"),
        "depth",
        F.coalesce(F.col("__f"), F.lit(False)).alias("root_found"),
    )

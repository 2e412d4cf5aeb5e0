"""Structured Streaming jobs over arriving extract and report files.

Each job reads a folder of arriving files with a file-stream source, keeps
its progress in a checkpoint folder (so a restart resumes after the last
committed micro-batch and no file is applied twice), and applies each
micro-batch with ``foreachBatch``. Every micro-batch write is idempotent per
epoch (staged, logged, then applied), because Spark replays an epoch that
was interrupted. The merge rules are maxima under a total order, so the
result does not depend on how files are split into micro-batches or the
order in which they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillflow.functions.columns import day_of_transaction, pos_timestamp
from tillflow.plans.headers import (
    CommitLog,
    latest_headers_of,
    merge_header_step,
    on_days_of,
    read_or_none,
    stored_headers,
    typed_header_batches,
)
from tillflow.sources.extracts import EXTRACT_FIELDS
from tillflow.sources.landed import report_csv_files, split_report_lines
from tillflow.sources.sinks import write_overwrite


def extract_text_schema(table: str) -> StructType:
    """An extract as landed: every field text, plus the file it came from."""
    return StructType([StructField(f, StringType()) for f in EXTRACT_FIELDS[table]] + [StructField("source_file", StringType())])


# Landing folders may group arriving files in subfolders 'arrival=<n>'; the
# folder name is read as a column and otherwise ignored.
ARRIVAL = "arrival"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int) -> DataFrame:
    """Files arriving under ``path``, oldest first, ``max_files_per_trigger`` per micro-batch."""
    schema = StructType(schema.fields + [StructField(ARRIVAL, StringType())])
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
        .drop(ARRIVAL)
    )


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> None:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")).start()
    if available_now:
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()
    if q.exception() is not None:
        raise q.exception()


# Keyed header table


def stream_header_upsert(
    spark: SparkSession, landing_dir: str, root: str, *, max_files_per_trigger: int = 1, available_now: bool = True
) -> DataFrame:
    """Merge each arriving header extract file into the keyed header table.

    Each micro-batch is merged with the keyed-table rules (see
    ``tillflow.plans.headers``); the epoch number names the merge step, so a
    replayed epoch finishes its own staged merge instead of merging twice."""
    source = file_stream(spark, landing_dir, extract_text_schema("sales_transactions"), max_files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = typed_header_batches(batch)
        dates = sorted({r[0] for r in rows.select("batch_date").distinct().collect() if r[0] is not None})
        merge_header_step(batch.sparkSession, rows, root, f"epoch-{epoch}", dates)

    _run(source, merge, f"{root}/_checkpoint", available_now)
    stored = stored_headers(spark, root)
    if stored is None:
        return latest_headers_of(typed_header_batches(spark.createDataFrame([], extract_text_schema("sales_transactions"))))
    return stored


# Hourly branch sales by event time

LATE_HORIZON_DAYS = 7

HOURLY_COLUMNS = ["branch_id", "window_start", "transactions", "net_sales"]


def hour_start(ts):
    """The start of a zone-free timestamp's hour, without passing through a time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def zone_free(value):
    """A Python datetime as a zone-free timestamp literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _counted_rows(batch: DataFrame) -> DataFrame:
    """One candidate row per transaction of the batch: earliest file, then
    greatest net price."""
    rows = batch.select(
        "transaction_number",
        F.col("st_branch_id").alias("branch_id"),
        pos_timestamp("st_transaction_date").alias("event_time"),
        (F.col("st_flag_return") == "0").alias("is_sale"),
        F.col("st_net_price").cast("double").alias("net"),
        "source_file",
    )
    return _winners(rows)


def _winners(rows: DataFrame) -> DataFrame:
    order = F.struct("source_file", (-F.col("net")).alias("neg_net"), "branch_id", "event_time", "is_sale", "net")
    best = rows.groupBy("transaction_number").agg(F.min(order).alias("__w"))
    return best.select(
        "transaction_number",
        *[F.col(f"__w.{c}").alias(c) for c in ["branch_id", "event_time", "is_sale", "net", "source_file"]],
    )


def _hourly_totals(shares: DataFrame) -> DataFrame:
    """The total of every window that has a branch and an hour."""
    known = shares.where("branch_id is not null and window_start is not null")
    totals = known.groupBy("branch_id", "window_start").agg(
        F.sum("transactions").alias("transactions"), F.sum("net_sales").alias("net_sales")
    )
    return totals.select(*HOURLY_COLUMNS)


def _changed_windows(current: DataFrame, emitted: DataFrame) -> DataFrame:
    """Windows that differ from what was last emitted for them; one that has lost
    all its rows is emitted with zeros."""
    keys, totals = ["branch_id", "window_start"], ["transactions", "net_sales"]
    last = emitted.groupBy(*keys).agg(F.max_by(F.struct(*totals), "epoch").alias("was"))
    now = current.select(*keys, F.struct(*totals).alias("now"))
    gone = F.struct(F.lit(0).cast("long").alias("transactions"), F.lit(0.0).alias("net_sales"))
    both = now.join(last, keys, "full").withColumn("now", F.coalesce("now", gone))
    return both.where(~F.col("now").eqNullSafe(F.col("was"))).select(*keys, "now.*")


def stream_branch_hourly_sales(
    spark: SparkSession, landing_dir: str, root: str, *, max_files_per_trigger: int = 1, available_now: bool = True
) -> DataFrame:
    """Hourly net sales and transactions per branch by event time.

    State kept under ``root``: the counted row of every transaction (a keyed
    table partitioned by the day written in the transaction number), each such
    day's share of the hourly totals, the event-time high-water mark and the
    emitted windows. A micro-batch may change which row counts for a transaction
    (an earlier file arriving late), even move it to another hour; the number
    stays, so only the days it names are read, rewritten and totalled anew. Rows
    count however late they are: the horizon only decides when a window is first
    emitted to ``closed``, and it is emitted anew when later rows change it.
    The returned result is every window's current total."""
    source = file_stream(spark, landing_dir, extract_text_schema("sales_transactions"), max_files_per_trigger)
    txn_dir, share_dir, closed_dir = f"{root}/transactions", f"{root}/shares", f"{root}/closed"
    log = CommitLog(spark, f"{root}/_log")
    horizon = F.expr(f"INTERVAL {LATE_HORIZON_DAYS} DAYS")

    def apply(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        step = f"epoch-{epoch}"
        if step in log.steps("done"):
            return
        stage = f"{root}/_stage"
        if step not in log.steps("staged"):
            prev = read_or_none(s, f"{root}/_high")
            prev_high = prev.first()["high"] if prev is not None else None
            counted = _counted_rows(batch)
            stored = read_or_none(s, txn_dir)
            if stored is not None:
                old = stored.filter(on_days_of(batch, "txn_day")).select(*counted.columns)
                counted = _winners(old.unionByName(counted))
            high = batch.agg(F.max(pos_timestamp("st_transaction_date")).alias("high")).first()["high"]
            if prev_high is not None and (high is None or prev_high > high):
                high = prev_high
            counted = counted.withColumn("txn_day", day_of_transaction("transaction_number"))
            counted.write.mode("overwrite").parquet(f"{stage}/transactions")
            s.createDataFrame([(high,)], "high timestamp_ntz").write.mode("overwrite").parquet(f"{stage}/high")
            log.record([], "staged", step)
        staged = s.read.parquet(f"{stage}/transactions")
        write_overwrite(staged, txn_dir, partition_by=["txn_day"], dynamic=True)
        shares = staged.groupBy("txn_day", "branch_id", hour_start(F.col("event_time")).alias("window_start")).agg(
            F.count_if("is_sale").alias("transactions"), F.sum("net").alias("net_sales")
        )
        write_overwrite(shares, share_dir, partition_by=["txn_day"], dynamic=True)
        high_df = s.read.parquet(f"{stage}/high")
        high_df.write.mode("overwrite").parquet(f"{root}/_high")
        high = high_df.first()["high"]
        if high is not None:
            passed = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + horizon <= zone_free(high)
            closed = _hourly_totals(s.read.parquet(share_dir).filter(passed))
            prior = read_or_none(s, closed_dir)
            if prior is not None:
                closed = _changed_windows(closed, prior.filter(F.col("epoch") != epoch))
            write_overwrite(closed.withColumn("epoch", F.lit(epoch)), closed_dir, partition_by=["epoch"], dynamic=True)
        log.record([], "done", step)

    _run(source, apply, f"{root}/_checkpoint", available_now)
    shares = read_or_none(spark, share_dir)
    if shares is None:
        return spark.createDataFrame([], "branch_id string, window_start timestamp_ntz, transactions bigint, net_sales double")
    return _hourly_totals(shares)


# Report file ingestion

LANDED_FILE_SCHEMA = (
    "generation bigint, path string, modified timestamp, size bigint, content string, sheet_a1 string, sheet_b2 string"
)

REPORT_RECORD_COLUMNS = ["path", "report", "line_no", "fields"]


def stream_report_file_ingest(
    spark: SparkSession, landing_dir: str, root: str, *, max_files_per_trigger: int = 1, available_now: bool = True
) -> DataFrame:
    """Split newly landed finance report files into records, each file once.

    Records land in ``records`` partitioned by report, the routing key of the
    report loaders, and by epoch, so a replayed epoch overwrites its own
    output. A file seen again in a later epoch is skipped by path."""
    source = file_stream(spark, landing_dir, StructType.fromDDL(LANDED_FILE_SCHEMA), max_files_per_trigger)
    rec_dir = f"{root}/records"

    def ingest(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        files = report_csv_files(batch)
        prior = read_or_none(s, rec_dir)
        if prior is not None:
            seen = prior.filter(F.col("epoch") != epoch).select("path").distinct()
            files = files.join(seen, "path", "left_anti")
        recs = split_report_lines(files).withColumn("epoch", F.lit(epoch))
        write_overwrite(recs, rec_dir, partition_by=["epoch", "report"], dynamic=True)

    _run(source, ingest, f"{root}/_checkpoint", available_now)
    recs = read_or_none(spark, rec_dir)
    if recs is None:
        return spark.createDataFrame([], "path string, report string, line_no bigint, fields array<string>")
    return recs.select(*REPORT_RECORD_COLUMNS)

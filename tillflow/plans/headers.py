"""Keyed sales header table: the latest version of every transaction.

Header rows arrive in daily extract batches; a transaction may be re-sent in
a later batch or repeated within one. The keyed table holds one row per
``transaction_number``: a later batch replaces the stored row, and within a
batch the row with the latest ``st_receiveon`` wins, then the greatest
``st_net_price``, then the greatest ``st_total_paid`` (remaining columns break
any further tie, so the winner is deterministic).

That rule is a maximum under one total order, so merging batches one at a
time, all at once, or again after a restart gives the same table. The batch
computation (``latest_headers_of``) is one aggregation with map-side partial
aggregation; ``upsert_latest_headers`` is the incremental job that
maintains the stored table batch by batch.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.columns import batch_date, day_of_transaction
from tillflow.plans.pos import SALES_HEADER_COLUMNS, type_sales_transactions
from tillflow.session import checkpoint_root
from tillflow.sources.extracts import read_extract
from tillflow.sources.sinks import write_overwrite

KEYED_HEADER_COLUMNS = SALES_HEADER_COLUMNS + ["batch_date"]

# The winner's order: later batch, later receive date, higher net price,
# higher total paid.
WINNER_ORDER = ["batch_date", "st_receiveon", "st_net_price", "st_total_paid"]


def typed_header_batches(raw: DataFrame) -> DataFrame:
    """Typed header rows with the batch date of their extract file."""
    return type_sales_transactions(raw, keep=("source_file",)).select(
        *SALES_HEADER_COLUMNS, batch_date("source_file").alias("batch_date")
    )


def latest_headers_of(
    rows: DataFrame, columns: Sequence[str] = KEYED_HEADER_COLUMNS, keys: Sequence[str] = ("transaction_number",)
) -> DataFrame:
    """One row per transaction number (or other ``keys``): the maximum under ``WINNER_ORDER``.

    Only that order and ``columns`` are shuffled; rows equal in the order are told
    apart by the other ``columns``. The keys always come first."""
    columns = [c for c in columns if c not in keys]
    rest = [c for c in columns if c not in WINNER_ORDER]
    packed = F.struct(*[F.col(c) for c in WINNER_ORDER + rest]).alias("__w")
    best = rows.groupBy(*keys).agg(F.max(packed).alias("__w"))
    return best.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in columns])


def latest_headers(spark: SparkSession, base_dir: str, columns: Sequence[str] = KEYED_HEADER_COLUMNS) -> DataFrame:
    """The keyed header table, or those ``columns`` of it, in one pass over every batch."""
    return latest_headers_of(typed_header_batches(read_extract(spark, base_dir, "sales_transactions")), columns)


# Version of the stored state layout; state written under another version is
# never resumed.
STATE_VERSION = "s6"


def state_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """A folder for a job's stored table and commit log, under the shared
    checkpoint folder, distinct per input folder and state layout version."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tillflow/{STATE_VERSION}/{job}/{tag}"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class CommitLog:
    """Append-only log of (batch_date, stage, step) rows kept as a Parquet folder.

    A stage is recorded only after its data is fully written, so the log says
    which batches are complete; repeated entries are harmless. The log is read
    once per job and kept in step with what this job records."""

    SCHEMA = "batch_date date, stage string, step string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._rows: set[tuple] | None = None

    def _load(self) -> set[tuple]:
        if self._rows is None:
            df = read_or_none(self.spark, self.path)
            self._rows = set() if df is None else {tuple(r) for r in df.distinct().collect()}
        return self._rows

    def batches(self, stage: str) -> set[_dt.date]:
        return {b for b, st, _ in self._load() if st == stage and b is not None}

    def steps(self, stage: str) -> set[str]:
        return {step for _, st, step in self._load() if st == stage}

    def versions(self, stage: str) -> set[tuple[_dt.date, str]]:
        return {(b, step) for b, st, step in self._load() if st == stage}

    def record(self, batches: list[_dt.date], stage: str, step: str) -> None:
        self._append([(b, stage, step) for b in batches] or [(None, stage, step)])

    def record_versions(self, stage: str, versions: dict[_dt.date, str]) -> None:
        """Record which files each batch was built from."""
        self._append([(b, stage, v) for b, v in versions.items()])

    def _append(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self._load().update(rows)


def batch_dates(df: DataFrame) -> list[_dt.date]:
    """Distinct batch dates present (one per extract day, a small set)."""
    return sorted(r[0] for r in df.select("batch_date").distinct().collect() if r[0] is not None)


def batch_versions(spark: SparkSession, base_dir: str, tables: Iterable[str]) -> dict[_dt.date, str]:
    """Per batch date, a digest of the extract files that delivered it, so that a
    date that gains a file is known to have changed."""
    files = None
    for table in tables:
        part = read_extract(spark, base_dir, table).select("source_file").distinct()
        files = part if files is None else files.unionByName(part)
    digest = F.sha2(F.array_join(F.array_sort(F.collect_set("source_file")), "\n"), 256)
    per_date = files.groupBy(batch_date("source_file").alias("batch_date")).agg(F.substring(digest, 1, 16).alias("version"))
    return {r.batch_date: r.version for r in per_date.orderBy("batch_date").collect() if r.batch_date is not None}


def _chunks(items: list, size: int | None) -> list[list]:
    if not items:
        return []
    if not size:
        return [items]
    return [items[i:i + size] for i in range(0, len(items), size)]


def on_days_of(rows: DataFrame, day: str) -> Column:
    """Whether the column ``day`` of a stored table is a day that transaction numbers of
    ``rows`` name. Known when a merge is planned, the days tell which partitions to read."""
    days = {r[0] for r in rows.select(day_of_transaction("transaction_number")).distinct().collect()}
    named = F.col(day).isin(days - {None})
    return named | F.col(day).isNull() if None in days else named


def merge_header_step(spark: SparkSession, rows: DataFrame, root: str, step_id: str, batches: list[_dt.date]) -> None:
    """Merge typed header rows (with ``batch_date``) into the keyed table at ``root``.

    The merged partitions are first written to a staging folder and logged as
    staged; then they replace the table's partitions (dynamic partition
    overwrite); then the step is logged as done. A step that was staged but
    not finished is replayed from its staging copy, never recomputed from a
    half-replaced table, so a stop at any point neither loses nor doubles rows."""
    data_dir, log = f"{root}/data", CommitLog(spark, f"{root}/_log")
    if step_id in log.steps("done"):
        return
    stage_path = f"{root}/_stage/{step_id}"
    if step_id not in log.steps("staged"):
        new = latest_headers_of(rows).withColumn("txn_day", day_of_transaction("transaction_number"))
        stored = read_or_none(spark, data_dir)
        if stored is not None:
            old = stored.filter(on_days_of(rows, "txn_day"))
            new = latest_headers_of(old.drop("txn_day").unionByName(new.drop("txn_day")))
            new = new.withColumn("txn_day", day_of_transaction("transaction_number"))
        new.write.mode("overwrite").parquet(stage_path)
        log.record(batches, "staged", step_id)
    write_overwrite(spark.read.parquet(stage_path), data_dir, partition_by=["txn_day"], dynamic=True)
    log.record(batches, "done", step_id)


def stored_headers(spark: SparkSession, root: str) -> DataFrame | None:
    stored = read_or_none(spark, f"{root}/data")
    return None if stored is None else stored.select(*KEYED_HEADER_COLUMNS)


def upsert_latest_headers(
    spark: SparkSession,
    base_dir: str,
    table_dir: str | None = None,
    *,
    batches_per_step: int | None = None,
) -> DataFrame:
    """Merge header batches, in batch-date order, into the stored keyed table.

    The table is partitioned by the sales day written in the transaction
    number, so a merge rewrites only the days a batch touches. A restart skips
    batches whose files are all merged and replays a staged step (see
    ``merge_header_step``); a batch that has gained a file is merged again.
    ``batches_per_step`` bounds how many pending batches one step merges (all
    pending by default); the result does not depend on it.
    """
    root = table_dir or state_dir(spark, "keyed_headers", base_dir)
    log = CommitLog(spark, f"{root}/_log")
    rows = typed_header_batches(read_extract(spark, base_dir, "sales_transactions"))
    versions = batch_versions(spark, base_dir, ["sales_transactions"])
    pending = [b for b, v in versions.items() if (b, v) not in log.versions("merged")]
    for step in _chunks(pending, batches_per_step):
        merged = {b: versions[b] for b in step}
        files = hashlib.sha1("".join(merged.values()).encode()).hexdigest()[:12]
        step_id = f"{step[0]:%Y%m%d}-{step[-1]:%Y%m%d}-{files}"
        merge_header_step(spark, rows.filter(F.col("batch_date").isin(step)), root, step_id, step)
        log.record_versions("merged", merged)
    stored = stored_headers(spark, root)
    return stored if stored is not None else latest_headers_of(rows).limit(0)

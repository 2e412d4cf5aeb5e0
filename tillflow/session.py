"""Spark session settings the jobs are designed for.

Adaptive query execution re-plans joins and coalesces shuffle partitions at
run time and splits skewed join partitions, even where the split needs a
later reshuffle (a hot key must never sit in one task); ANSI mode makes a bad cast fail
the job instead of producing NULL; timestamps are zone-free; joins may reuse
a partitioning on a subset of their keys.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

JOB_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # A join on (transaction_number, plu) may reuse a hash partitioning on
    # transaction_number alone, so chained fact joins shuffle the big side once.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A fact's rows take some twenty times their shuffled size in a task that sorts,
    # joins and deduplicates them; in larger partitions they spill to disk again and again.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # AQE only merges partitions, so there have to be enough of that size for large extracts.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


# Of these, what chained joins need to shuffle their rows once and still split a hot key.
JOIN_CHAIN_SETTINGS = ("spark.sql.requireAllClusterKeysForCoPartition", "spark.sql.adaptive.forceOptimizeSkewedJoin")


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in JOB_CONFIG.items():
        builder = builder.config(k, v)
    return builder


def _bytes(size: str) -> int:
    """The bytes of a size setting such as 64m, 64mb or 67108864b."""
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgt".index(unit or " ")


def share_join_shuffles(spark: SparkSession) -> None:
    """Let the joins of ``spark`` reuse a partitioning on some of their keys, in
    partitions that fit in a task's memory.

    A session that ``configure`` didn't build would shuffle the rows of a fact anew for
    every join, and spill them. The settings stay, since a query is planned when its rows
    are asked for; they change how joins run, not what they return. Partitions that are
    smaller or more already stay so."""
    for name in JOIN_CHAIN_SETTINGS:
        spark.conf.set(name, JOB_CONFIG[name])
    size, number = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if _bytes(spark.conf.get(size)) > _bytes(JOB_CONFIG[size]):
        spark.conf.set(size, JOB_CONFIG[size])
    if int(spark.conf.get(number, None) or spark.conf.get("spark.sql.shuffle.partitions")) < int(JOB_CONFIG[number]):
        spark.conf.set(number, JOB_CONFIG[number])


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillflow") -> SparkSession:
    """A local session for development and tests; the UI stays off."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    return configure(b).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``); jobs keep their tables and logs there.

    Only a local session without one gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of an executor."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder for its state")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")

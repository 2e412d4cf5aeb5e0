"""Finance reports compared with POS sales.

Several report files may cover the same day. For each report key the value
comes from the file landed last (greatest modified time, then greatest
generation) and, within that file, its last line: one ``max`` over a struct
of those fields, partially aggregated before the shuffle.

POS branches map to finance store codes through the branch master's
``branch_sap``; the master is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import strip
from tillflow.operators.joins import broadcast_if_small
from tillflow.plans import pos, reports
from tillflow.plans.analytics import BRANCH_SALES_COLUMNS, branch_daily_sales_of, padded_branch
from tillflow.plans.headers import latest_headers
from tillflow.sources.extracts import read_extract

# English month names, in calendar order, as the forecast files write them.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def latest_report_value(records: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, ``value`` from the latest file's last line."""
    order = F.struct("modified", "generation", "line_no", F.col(value).alias("__v"))
    return records.groupBy(*keys).agg(F.max(order).alias("__o")).select(*keys, F.col("__o.__v").alias(value))


def store_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """branch_id (stripped) to store_code (stripped branch_sap)."""
    raw = read_extract(spark, base_dir, "branches")
    m = raw.select(strip("branch_id").alias("branch_id"), strip("branch_sap").alias("store_code"))
    return broadcast_if_small(m)


def pos_store_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """POS net sales per store code and sales day; unknown branches left out."""
    daily = branch_daily_sales_of(latest_headers(spark, base_dir, BRANCH_SALES_COLUMNS))
    j = daily.join(store_codes(spark, base_dir), "branch_id", "inner")
    return j.groupBy("store_code", F.col("sales_date").alias("date")).agg(F.sum("net_sales").alias("pos_net_sales"))


def _outer(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    j = left.join(right, cond, "full")
    return j.select(*[F.coalesce(left[k], right[k]).alias(k) for k in keys],
                    *[left[c] for c in left.columns if c not in keys],
                    *[right[c] for c in right.columns if c not in keys])


def pos_vs_kpi_net_sales(spark: SparkSession, base_dir: str, table: str = "landed_files") -> DataFrame:
    """POS net sales per store and day against the KPI report's net sales.

    ``table`` holds the report files."""
    kpi = reports.report_store_kpis(spark, base_dir, keep_source=True, table=table)
    kpi = latest_report_value(kpi, ["store_code", "date"], "net_sales").withColumnRenamed("net_sales", "kpi_net_sales")
    j = _outer(pos_store_daily_sales(spark, base_dir), kpi, ["store_code", "date"])
    return j.select(
        "store_code", "date", "pos_net_sales", "kpi_net_sales",
        (F.col("pos_net_sales") - F.col("kpi_net_sales")).alias("difference"),
    )


def store_sales_gap_alerts(spark: SparkSession, base_dir: str, tolerance: float = 1000, min_days: int = 2) -> DataFrame:
    """Stores whose POS and KPI report net sales differ by more than ``tolerance``
    on at least ``min_days`` consecutive days, one row per unbroken run."""
    days = pos_vs_kpi_net_sales(spark, base_dir, "kpi_report_files").where(F.abs("difference") > tolerance)
    # Consecutive dates less their rank are one and the same date.
    rank = F.row_number().over(Window.partitionBy("store_code").orderBy("date"))
    runs = days.withColumn("run", F.date_sub("date", rank)).groupBy("store_code", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        F.sum("pos_net_sales").alias("pos_net_sales"), F.sum("kpi_net_sales").alias("kpi_net_sales"),
        F.max(F.abs("difference")).cast("double").alias("largest_gap"),
    )
    return runs.where(F.col("days") >= min_days).select(
        "store_code", "first_date", "last_date", "days", "pos_net_sales", "kpi_net_sales",
        (F.col("pos_net_sales") - F.col("kpi_net_sales")).alias("difference"), "largest_gap",
    )


def _actual_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    d = pos_store_daily_sales(spark, base_dir)
    return d.groupBy(
        "store_code", F.year("date").cast("long").alias("year"), F.month("date").cast("long").alias("month")
    ).agg(F.sum("pos_net_sales").alias("actual_sales"))


def budget_vs_actual_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly budgeted store sales against actual POS net sales."""
    b = reports.report_store_budget(spark, base_dir, keep_source=True)
    b = latest_report_value(b, ["store_code", "year", "month"], "sales").withColumnRenamed("sales", "budget_sales")
    j = _outer(b, _actual_monthly(spark, base_dir), ["store_code", "year", "month"])
    ach = F.when(F.col("budget_sales") != 0, F.col("actual_sales") / F.col("budget_sales"))
    return j.select("store_code", "year", "month", "budget_sales", "actual_sales", ach.alias("achievement"))


def month_number(name: Column) -> Column:
    m = F.create_map(*[x for i, n in enumerate(MONTH_NAMES) for x in (F.lit(n), F.lit(i + 1))])
    return m[F.lower(name)].cast("long")


def forecast_vs_actual_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly store sales forecasts against actual POS net sales."""
    f = reports.report_store_forecast(spark, base_dir, keep_source=True)
    f = f.select(F.col("site").alias("store_code"), "year", month_number(F.col("month")).alias("month"),
                 "sales", "modified", "generation", "line_no")
    f = latest_report_value(f, ["store_code", "year", "month"], "sales").withColumnRenamed("sales", "forecast_sales")
    j = _outer(f, _actual_monthly(spark, base_dir), ["store_code", "year", "month"])
    return j.select(
        "store_code", "year", "month", "forecast_sales", "actual_sales",
        (F.col("actual_sales") - F.col("forecast_sales")).alias("difference"),
    )


def order_type_report_vs_pos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report net sales per store, day and order type against POS sales by order type."""
    r = reports.report_order_type_sales(spark, base_dir, keep_source=True)
    r = r.select("store_code", "date", F.upper("order_type_name").alias("order_type"),
                 F.col("sales_net_VAT_after_disc").alias("report_sales"), "modified", "generation", "line_no")
    r = latest_report_value(r, ["store_code", "date", "order_type"], "report_sales")

    micros = pos.load_type_micros(spark, base_dir)
    types = micros.groupBy("transaction_number").agg(F.min(F.nullif("dtype", F.lit(""))).alias("__t"))
    h = latest_headers(spark, base_dir, ["st_branch_id", "st_transaction_date", "st_net_price"]).select(
        "transaction_number", padded_branch(F.col("st_branch_id")).alias("branch_id"),
        "st_transaction_date", "st_net_price",
    )
    h = h.join(store_codes(spark, base_dir), "branch_id", "inner").join(types, "transaction_number", "left")
    p = h.groupBy(
        "store_code", F.col("st_transaction_date").alias("date"),
        F.coalesce(F.upper("__t"), F.lit("UNKNOWN")).alias("order_type"),
    ).agg(F.sum("st_net_price").alias("pos_sales"))
    j = _outer(r, p, ["store_code", "date", "order_type"])
    return j.select("store_code", "date", "order_type", "report_sales", "pos_sales",
                    (F.col("pos_sales") - F.col("report_sales")).alias("difference"))

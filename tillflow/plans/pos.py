"""Typed loaders for the eleven point-of-sale extracts.

Each ``type_*`` function is one ``select`` over an extract's text fields:
stripping, ANSI casts (bad text fails the job), timestamp parsing and calendar
columns. Columns the outputs do not need are never selected, so Catalyst
prunes them at the scan. The ``load_*`` functions are the runnable jobs: they
read an extract from a base folder and return the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.columns import (
    calendar_parts,
    parse_time_of_day,
    pos_date,
    pos_timestamp,
    remove_replacement_chars,
    strip,
    time_of_day,
    time_of_day_micros,
)
from tillflow.sources.extracts import read_extract


# Columns carried through every loader when present: the batch date lets one
# job build per-batch tables for many batches at once.
CARRIED = ("batch_date",)


def carried(raw: DataFrame) -> list:
    return [F.col(c) for c in CARRIED if c in raw.columns]


def _c(name: str):
    return F.col(name)


def _long(name: str, stripped: bool = False):
    c = strip(name) if stripped else _c(name)
    return c.cast("long").alias(name)


def _double(name: str):
    return _c(name).cast("double").alias(name)


def type_branches(raw: DataFrame, *, strip_fields: bool = True) -> DataFrame:
    """Branch master: branch_id, branch_sap, branch_name stripped; profile as bigint."""
    s = strip if strip_fields else _c
    return raw.select(
        s("branch_id").alias("branch_id"),
        s("branch_sap").alias("branch_sap"),
        s("branch_name").alias("branch_name"),
        strip("branch_profile").cast("long").alias("branch_profile"),
    )


def type_payment_types(raw: DataFrame) -> DataFrame:
    """Payment master: id as bigint, stripped description, class and card code."""
    return raw.select(
        strip("payment_types").cast("long").alias("payment_types"),
        strip("description").alias("paid_payment_description"),
        strip("types").alias("paid_types"),
        strip("card_code").alias("card_code"),
    )


def type_item_master(raw: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Item master reduced to four columns (plus stripped ``keep`` fields);
    undecodable characters removed."""
    return raw.select(
        strip("plu").alias("plu"),
        _c("item_burui").alias("item_burui"),
        strip("item_article_code").alias("item_article_code"),
        remove_replacement_chars("item_long_description").alias("item_long_description"),
        *[strip(c).alias(c) for c in keep],
    )


SALES_HEADER_COLUMNS = [
    "transaction_number", "st_cashier_id", "st_customer_id", "st_spending_program_id",
    "st_transaction_date", "st_transaction_year", "st_transaction_month",
    "st_transaction_day", "st_transaction_dayname", "st_transaction_week",
    "st_total_discount", "st_branch_id", "st_cash_register_id", "st_total_paid",
    "st_net_price", "st_tax", "st_flag_return", "st_register_return",
    "st_trans_date_return", "st_trans_num_return", "st_trans_time", "st_store_type",
    "st_receiveon",
]


def type_sales_transactions(raw: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 23-column header fact with transaction date and calendar parts.

    ``keep`` names raw columns to carry along unchanged (e.g. ``source_file``)."""
    d = pos_date("st_transaction_date")
    return raw.select(
        _c("transaction_number"),
        _long("st_cashier_id"),
        strip("st_customer_id").alias("st_customer_id"),
        strip("st_spending_program_id").alias("st_spending_program_id"),
        d.alias("st_transaction_date"),
        *calendar_parts(d, "st_transaction_"),
        _double("st_total_discount"),
        _long("st_branch_id"),
        _long("st_cash_register_id"),
        _double("st_total_paid"),
        _double("st_net_price"),
        _double("st_tax"),
        _long("st_flag_return"),
        _long("st_register_return"),
        pos_date("st_trans_date_return").alias("st_trans_date_return"),
        strip("st_trans_num_return").alias("st_trans_num_return"),
        strip("st_trans_time").alias("st_trans_time"),
        strip("st_store_type").alias("st_store_type"),
        pos_date("st_receiveon").alias("st_receiveon"),
        *[_c(k) for k in keep],
    )


SALES_DETAIL_COLUMNS = [
    "transaction_number", "stdetail_seq", "plu", "stdetail_item_description",
    "stdetail_price", "stdetail_qty", "stdetail_amount", "stdetail_discount_percentage",
    "stdetail_discount_amount", "stdetail_extradisc_pct", "stdetail_extradisc_amt",
    "stdetail_net_price", "stdetail_point_received", "stdetail_flag_void",
    "stdetail_flag_status", "stdetail_flag_paket_discount", "stdetail_upsizeto",
    "micros_transaction_number",
]


def type_sales_details(raw: DataFrame) -> DataFrame:
    """One typed row per sold line; quantity is a double (fractions, negatives)."""
    return raw.select(
        _c("transaction_number"),
        _long("stdetail_seq"),
        strip("plu").alias("plu"),
        _c("stdetail_item_description"),
        _double("stdetail_price"),
        _double("stdetail_qty"),
        _double("stdetail_amount"),
        _double("stdetail_discount_percentage"),
        _double("stdetail_discount_amount"),
        _double("stdetail_extradisc_pct"),
        _double("stdetail_extradisc_amt"),
        _double("stdetail_net_price"),
        _long("stdetail_point_received"),
        _long("stdetail_flag_void"),
        _long("stdetail_flag_status"),
        _long("stdetail_flag_paket_discount"),
        _c("stdetail_upsizeto"),
        _c("micros_transaction_number"),
        *carried(raw),
    )


def type_tickets(raw: DataFrame, *, keep_receive_date: bool = False) -> DataFrame:
    """Tickets reduced to the four-part order key and transaction numbers."""
    cols = [
        pos_date("sales_date").alias("sales_date"),
        _c("cash_register_id"),
        _long("order_id"),
        _c("transaction_number"),
        _c("branch_id"),
        _c("micros_transaction_number"),
    ]
    if keep_receive_date:
        cols.append(pos_date("receiveon").alias("receiveOn"))
    return raw.select(*cols, *carried(raw))


def type_order_lines(raw: DataFrame, *, keep_qty: bool = False) -> DataFrame:
    """Order lines: key, PLU, order text, discount flag, price, upref, receive date."""
    cols = [
        pos_date("sales_date").alias("sales_date"),
        _c("cash_register_id"),
        _long("order_id"),
        strip("plu").alias("plu"),
    ]
    if keep_qty:
        cols.append(_double("qty"))
    cols += [
        _c("dorder_ordertxt"),
        _long("pdisc"),
        _double("price"),
        strip("dorder_upref").alias("dorder_upref"),
        _c("branch_id"),
        pos_date("dorder_receiveon").alias("dorder_receiveon"),
    ]
    return raw.select(*cols, *carried(raw))


def type_payments(raw: DataFrame) -> DataFrame:
    """Payments: transaction, payment type and amount. Card data never leaves."""
    return raw.select(
        _c("transaction_number"),
        _long("payment_types"),
        _double("paid_paid_amount"),
    )


def type_part_discounts(raw: DataFrame) -> DataFrame:
    """Part discounts, every field stripped, flagged ``part_disc = true``."""
    copy_ts = pos_timestamp(strip("copy_date"))
    return raw.select(
        strip("transaction_number").alias("transaction_number"),
        pos_date(strip("disc_time")).alias("disc_time"),
        strip("plu").alias("plu"),
        strip("flag_void").cast("long").alias("flag_void"),
        copy_ts.alias("copy_date"),
        time_of_day(copy_ts).alias("copy_date_time"),
        strip("branch_id").alias("branch_id"),
        pos_date(strip("transaction_date")).alias("transaction_date"),
        F.lit(True).alias("part_disc"),
        *carried(raw),
    )


def type_type_micros(raw: DataFrame, *, drop_blank_transaction: bool = True, drop_null_receive: bool = False) -> DataFrame:
    """Order-type rows, stripped; blank transaction numbers dropped by default.

    ``drop_null_receive`` also drops rows whose receive time is the text 'NULL'."""
    df = raw.select(
        strip("transaction_number").alias("transaction_number"),
        strip("dtype").alias("dtype"),
        strip("receiveon").alias("__receiveon"),
        F.to_date(strip("sales_date"), "yyyy-M-d").alias("sales_date"),
        *carried(raw),
    )
    if drop_blank_transaction:
        df = df.filter(F.col("transaction_number") != "")
    if drop_null_receive:
        df = df.filter(F.col("__receiveon") != "NULL")
    return df.drop("__receiveon")


def type_type_time(raw: DataFrame) -> DataFrame:
    """Order-type time rows: time of day to microseconds, combined with the date."""
    ts = parse_time_of_day(strip("date"), strip("timetrans"))
    return raw.select(
        strip("transaction_number").alias("transaction_number"),
        time_of_day_micros(ts).alias("timetrans"),
        ts.alias("datetime_trans"),
        strip("type_trans").alias("type_trans"),
        *carried(raw),
    )


# Runnable jobs: read one extract from a base folder and type it.


def load_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_branches(read_extract(spark, base_dir, "branches"))


def load_payment_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_payment_types(read_extract(spark, base_dir, "payment_types"))


def load_item_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_item_master(read_extract(spark, base_dir, "item_master"))


def load_sales_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_sales_transactions(read_extract(spark, base_dir, "sales_transactions"))


def load_sales_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_sales_details(read_extract(spark, base_dir, "sales_transaction_details"))


def load_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_tickets(read_extract(spark, base_dir, "daily_table"))


def load_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_order_lines(read_extract(spark, base_dir, "daily_order"))


def load_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_payments(read_extract(spark, base_dir, "paid"))


def load_part_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_part_discounts(read_extract(spark, base_dir, "part_disc"))


def load_type_micros(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_type_micros(read_extract(spark, base_dir, "transaction_type_micros"))


def load_type_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_type_time(read_extract(spark, base_dir, "transaction_type_time"))

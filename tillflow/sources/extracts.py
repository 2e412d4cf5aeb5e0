"""Point-of-sale extracts: declared field layouts and readers.

Every extract is a pipe-delimited text file with one header line and no
quoting. Fields are named by position; the header line is never trusted. The
same layouts drive two readers:

* ``read_extract`` reads an extract that has already been landed as a columnar
  table (one text column per field plus ``source_file``), selecting fields by
  position so that a renamed header cannot shift data between columns.
* ``scan_delimited`` reads the raw text files themselves.

Both return every field as text, exactly as written: blanks stay ``''``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.columns import REPLACEMENT_CHAR
from tillflow.sources.sinks import write_overwrite

# Field names of each POS extract, in file order.
EXTRACT_FIELDS: dict[str, list[str]] = {
    "branches": ["branch_id", "branch_sap", "branch_name", "branch_profile"],
    "payment_types": ["payment_types", "description", "types", "seq", "card_code"],
    "item_master": [
        "branch_id", "plu", "class", "item_burui", "dp2", "supplier_code", "splu",
        "item_description", "normal_price", "current_price", "disc_percent",
        "minqty4disc", "point", "constraint_qty", "constraint_amt",
        "constraint_point", "constraint_flag", "point_item_flag",
        "point_spending_flag", "get_class_flag", "flag", "margin", "last_update",
        "unit_of_measure", "item_article_code", "item_long_description", "brand",
        "package", "perishable", "store_type",
    ],
    "sales_transactions": [
        "transaction_number", "st_cashier_id", "st_customer_id", "card_number",
        "st_spending_program_id", "st_transaction_date", "st_total_discount",
        "points_of_spending_program", "point_of_item_program",
        "point_of_card_program", "payment_program_id", "st_branch_id",
        "st_cash_register_id", "st_total_paid", "st_net_price", "st_tax",
        "net_amount", "change_amount", "flag_arrange", "workmanship",
        "st_flag_return", "st_register_return", "st_trans_date_return",
        "st_trans_num_return", "last_point", "get_point", "status",
        "upload_status", "st_trans_time", "st_store_type", "st_receiveon",
        "st_micros_transaction_number",
    ],
    "sales_transaction_details": [
        "transaction_number", "stdetail_seq", "plu", "stdetail_item_description",
        "stdetail_price", "stdetail_qty", "stdetail_amount",
        "stdetail_discount_percentage", "stdetail_discount_amount",
        "stdetail_extradisc_pct", "stdetail_extradisc_amt", "stdetail_net_price",
        "stdetail_point_received", "stdetail_flag_void", "stdetail_flag_status",
        "stdetail_flag_paket_discount", "stdetail_upsizeto",
        "micros_transaction_number",
    ],
    "daily_table": [
        "sales_date", "cash_register_id", "order_id", "numtable", "status", "dtype",
        "transaction_number", "bill_seq", "cover", "branch_id", "receiveon",
        "micros_transaction_number",
    ],
    "daily_order": [
        "sales_date", "cash_register_id", "order_id", "order_idx", "mn_id", "mn_idx",
        "sz_id", "k_id", "plu", "qty", "flag_void", "status", "printed",
        "dorder_ordertxt", "userid", "pdisc", "pdisc_no", "upsize", "upsizeto",
        "price", "fp", "dorder_upref", "branch_id", "dorder_receiveon",
    ],
    "paid": [
        "transaction_number", "payment_types", "seq", "currency_id",
        "currency_rate", "credit_card_no", "credit_card_name", "paid_paid_amount",
        "shift", "micros_transaction_number",
    ],
    "part_disc": [
        "card_no", "transaction_number", "disc_time", "plu", "flag_void",
        "copy_date", "branch_id", "transaction_date",
    ],
    "transaction_type_micros": ["transaction_number", "dtype", "receiveon", "sales_date"],
    "transaction_type_time": ["date", "timetrans", "transaction_number", "type_trans"],
}

# What the files of an extract are called, where not like its table.
EXTRACT_FILES = {
    "branches": "BranchesSap",
    "payment_types": "Payment_Types",
    "transaction_type_micros": "Transaction_Type_Micros",
    "transaction_type_time": "Transaction_Type_Time",
}

# Extracts that grow with every batch; the three masters are read whole.
GROWING_EXTRACTS = (
    "sales_transactions", "sales_transaction_details", "daily_table", "daily_order",
    "paid", "part_disc", "transaction_type_micros", "transaction_type_time",
)

# Extract file names start with a 21-character batch prefix
# 'data_source_<yyyymmdd>_'; the batch date sits in characters 13-20.
BATCH_PREFIX = "data_source_"
BATCH_PREFIX_LEN = 21


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def batch_window_filter(start: _dt.date, end: _dt.date, column: str = "source_file") -> Column:
    """Rows whose extract file belongs to a batch date in [start, end].

    The exact test reads the date from the file name; the range test on the
    name itself is equivalent for names with the batch prefix and is what the
    Parquet reader can use to skip row groups and files."""
    c = F.col(column)
    lo = f"{BATCH_PREFIX}{start:%Y%m%d}"
    hi = f"{BATCH_PREFIX}{end + _dt.timedelta(days=1):%Y%m%d}"
    exact = F.substring(c, 13, 8).between(f"{start:%Y%m%d}", f"{end:%Y%m%d}")
    return (c >= F.lit(lo)) & (c < F.lit(hi)) & exact


def read_extract(
    spark: SparkSession,
    base_dir: str,
    table: str,
    *,
    window: tuple[_dt.date, _dt.date] | None = None,
) -> DataFrame:
    """Read a landed extract, naming its fields by position.

    ``window`` keeps only rows of extract files whose batch date lies in the
    inclusive range; the predicate is pushed to the scan."""
    fields = EXTRACT_FIELDS[table]
    df = spark.read.parquet(table_path(base_dir, table))
    if window is not None:
        df = df.filter(batch_window_filter(*window))
    cols = df.columns
    if len(cols) < len(fields):
        raise ValueError(f"{table}: {len(cols)} columns, layout needs {len(fields)}")
    positional = [F.col(f"`{cols[i]}`").cast("string").alias(name) for i, name in enumerate(fields)]
    src = [F.col("source_file")] if "source_file" in cols else [F.lit(None).cast("string").alias("source_file")]
    return df.select(*positional, *src)


def scan_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Sequence[str],
    *,
    sep: str = "|",
    lossy_utf8: bool = False,
    distinct_lines: bool = False,
    path_glob: str | None = None,
) -> DataFrame:
    """Read delimited text files by field position, with no quoting.

    One header line per file is skipped. Every field is text exactly as
    written; blanks stay ''. Extra fields are ignored; a row with too few
    fields fails the job. ``lossy_utf8`` drops the replacement characters the
    decoder leaves for invalid UTF-8 bytes. ``distinct_lines`` removes
    identical lines before they are split. ``source_file`` is the file name.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", "\x01")
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .schema("line string")
    )
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    df = df.select(
        F.coalesce(F.col("line"), F.lit("")).alias("line"),
        F.col("_metadata.file_name").alias("source_file"),
    )
    if lossy_utf8:
        df = df.withColumn("line", F.replace("line", F.lit(REPLACEMENT_CHAR), F.lit("")))
    if distinct_lines:
        # A line sent again in another file is the same line.
        df = df.groupBy("line").agg(F.min("source_file").alias("source_file"))
    parts = F.split(F.col("line"), _regex_quote(sep), -1)
    n = len(fields)
    checked = F.when(
        F.size(parts) >= n, parts
    ).otherwise(F.raise_error(F.concat(F.lit(f"short record, expected {n} fields: "), F.col("line"))))
    df = df.select(checked.alias("__f"), "source_file")
    return df.select(*[F.col("__f")[i].alias(name) for i, name in enumerate(fields)], "source_file")


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def scan_extract(spark: SparkSession, text_dirs: Sequence[str], table: str) -> DataFrame:
    """The rows of an extract from the text files of one or more batch folders.

    A master comes whole with each folder, so its repeated lines are dropped."""
    files = f"{BATCH_PREFIX}*_{EXTRACT_FILES.get(table, table)}_[0-9]*"
    master = table not in GROWING_EXTRACTS
    return scan_delimited(spark, list(text_dirs), EXTRACT_FIELDS[table], path_glob=files, distinct_lines=master)


def land_extracts(
    spark: SparkSession, text_dirs: Sequence[str], base_dir: str, tables: Sequence[str] = tuple(EXTRACT_FIELDS)
) -> None:
    """Land the text files of one or more batch folders as the tables under
    ``base_dir`` that every loader and fact reads, replacing those there."""
    for table in tables:
        write_overwrite(scan_extract(spark, text_dirs, table), table_path(base_dir, table))

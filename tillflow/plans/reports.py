"""Finance report loaders: landed CSV records to typed tables.

Each report is a field layout (name and conversion, by position) applied to
the records of ``scan_report_csv``; one narrow ``select`` per report, no
shuffle. A record with too few fields or text that does not parse fails the
job; extra fields are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.columns import (
    blank_to_null,
    calendar_parts,
    date_day_first_or_iso,
    digits_only_long,
    optional_date,
    report_date,
    round_cents,
    round_int,
)
from tillflow.sources.landed import (
    STORE_DIRECTORY_MARK,
    fields_at_least,
    file_name_of,
    parse_quoted_csv,
    read_landed_files,
    report_csv_files,
    split_report_lines,
)

Conv = Callable[[Column], Column]


def text(c: Column) -> Column:
    return c


def long_(c: Column) -> Column:
    return c.cast("long")


def double_(c: Column) -> Column:
    return c.cast("double")


def abs_long(c: Column) -> Column:
    return F.abs(c.cast("long"))


def abs_round(c: Column) -> Column:
    return round_int(F.abs(c.cast("double")))


def signed_round(c: Column) -> Column:
    return round_int(c.cast("double"))


def abs_cents(c: Column) -> Column:
    return round_cents(F.abs(c.cast("double")))


def signed_cents(c: Column) -> Column:
    return round_cents(c.cast("double"))


def null_if_blank(conv: Conv) -> Conv:
    return lambda c: F.when(c == "", F.lit(None)).otherwise(conv(c))


def int_as_double(c: Column) -> Column:
    return c.cast("long").cast("double")


def _typed(
    records: DataFrame,
    report: str,
    layout: list[tuple[str, Conv]],
    output: list[str],
    date_field: str | None,
    date_conv: Conv | None,
    calendar_prefix: str = "date_",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    f = fields_at_least(F.col("fields"), len(layout), report)
    df = records.select(f.alias("__f"), *keep)
    cols = {name: conv(F.col("__f")[i]).alias(name) for i, (name, conv) in enumerate(layout)}
    if date_field:
        d = date_conv(F.col("__f")[[n for n, _ in layout].index(date_field)])
        cols[date_field] = d.alias(date_field)
        parts = ("year", "month", "day", "dayname", "weeks")
        for part, c in zip(parts, calendar_parts(d, calendar_prefix, parts)):
            cols[calendar_prefix + part] = c
    return df.select(*[cols[name] for name in output], *keep)


def _records(spark: SparkSession, base_dir: str, match: Column, batch=None, table: str = "landed_files") -> DataFrame:
    files = report_csv_files(read_landed_files(spark, base_dir, table))
    if batch is not None:
        # Only files of one batch date, chosen before their text is split.
        files = files.filter(F.substring(file_name_of("path"), 13, 8) == f"{batch:%Y%m%d}")
    return split_report_lines(files, carry=("modified", "generation")).filter(match)


# Columns that say where a record came from: its file and line, and the
# file's landing time and generation.
SOURCE = ("path", "line_no", "modified", "generation")

CAL = ["date_year", "date_month", "date_day", "date_dayname", "date_weeks"]


def report_tenders_daily(spark: SparkSession, base_dir: str, *, keep_source: bool = False, batch=None) -> DataFrame:
    """Tender totals per day; signs kept, no rounding."""
    layout = [("tender_type", text), ("total", double_), ("percent_of_total", double_),
              ("count", long_), ("average", double_), ("date", text)]
    recs = _records(spark, base_dir, F.col("report") == "TendersDailyDetail", batch)
    out = ["tender_type", "total", "percent_of_total", "count", "average", "date", *CAL]
    return _typed(recs, "TendersDailyDetail", layout, out, "date", lambda c: report_date(c, "mdy/"), keep=SOURCE if keep_source else ())


def report_discounts_daily(spark: SparkSession, base_dir: str, *, keep_source: bool = False, batch=None) -> DataFrame:
    """Discounts per day with absolute, rounded measures."""
    layout = [("discount_type", text), ("percent", null_if_blank(signed_round)), ("total", abs_long),
              ("percent_of_total", abs_round), ("count", long_), ("average", abs_cents), ("date", text)]
    recs = _records(spark, base_dir, F.col("report") == "DiscDailyDetail", batch)
    out = ["discount_type", "percent", "total", "percent_of_total", "count", "average", "date", *CAL]
    return _typed(recs, "DiscDailyDetail", layout, out, "date", lambda c: report_date(c, "mdy/"), keep=SOURCE if keep_source else ())


def report_store_kpis(
    spark: SparkSession, base_dir: str, *, keep_source: bool = False, batch=None, table: str = "landed_files"
) -> DataFrame:
    """Store-and-date KPI comparison."""
    layout = [("store_code", text), ("location", blank_to_null), ("date", text), ("net_sales", abs_round),
              ("prep_cost", long_), ("labor_cost", int_as_double), ("margin", long_), ("fc_percent", long_),
              ("lc_percent", long_), ("checks", long_), ("per_check", abs_cents), ("voids", abs_long)]
    recs = _records(spark, base_dir, F.col("report") == "CompareKPIsByDate", batch, table)
    out = ["store_code", "location", "net_sales", "prep_cost", "labor_cost", "margin", "fc_percent",
           "lc_percent", "checks", "per_check", "voids", "date", *CAL]
    return _typed(recs, "CompareKPIsByDate", layout, out, "date", lambda c: report_date(c, "mdy-"), keep=SOURCE if keep_source else ())


def report_order_type_sales(spark: SparkSession, base_dir: str, *, keep_source: bool = False, batch=None) -> DataFrame:
    """Net sales by location and order type."""
    layout = [("date", text), ("location_name", text), ("location_reference", text),
              ("order_type_name", text), ("sales_net_VAT_after_disc", abs_long), ("store_code", text)]
    recs = _records(spark, base_dir, F.col("report") == "IQRYOTComparisonV1", batch)
    out = ["location_name", "location_reference", "order_type_name", "sales_net_VAT_after_disc",
           "store_code", "date", *CAL]
    return _typed(recs, "IQRYOTComparisonV1", layout, out, "date", lambda c: report_date(c, "ymd-"), keep=SOURCE if keep_source else ())


def report_takeaway_fee(spark: SparkSession, base_dir: str, *, keep_source: bool = False, batch=None) -> DataFrame:
    """Take-away fee sales with absolute integer measures."""
    layout = [("date", text), ("discount_total", abs_long), ("family_group_name", text),
              ("gross_sales_after_disc", abs_long), ("location_name", text), ("location_reference", long_),
              ("menu_item_name", text), ("order_type_name", text), ("sales_count", abs_long),
              ("sales_total", abs_long), ("store_code", text)]
    recs = _records(spark, base_dir, F.col("report") == "IQRYSalesTakeAwayFee", batch)
    out = ["discount_total", "family_group_name", "gross_sales_after_disc", "location_name",
           "location_reference", "menu_item_name", "order_type_name", "sales_count", "sales_total",
           "store_code", "date", *CAL]
    return _typed(recs, "IQRYSalesTakeAwayFee", layout, out, "date", lambda c: report_date(c, "ymd-"), keep=SOURCE if keep_source else ())


def report_sales_mix(spark: SparkSession, base_dir: str, *, keep_source: bool = False, batch=None) -> DataFrame:
    """Sales mix item summary with guarded, rounded measures."""
    layout = [("item", text), ("family_group", text), ("major_group", text), ("gross_sales", digits_only_long),
              ("item_discounts", abs_long), ("sales_less_item_disc", long_), ("percent_sales", signed_cents),
              ("qty_sold", signed_round), ("percent_qty_sold", signed_cents), ("average_price", signed_cents),
              ("date", text)]
    recs = _records(spark, base_dir, F.col("report") == "SalesMixItemsSummary", batch)
    out = [n for n, _ in layout] + CAL
    return _typed(recs, "SalesMixItemsSummary", layout, out, "date", lambda c: report_date(c, "mdy/"), keep=SOURCE if keep_source else ())


def report_store_budget(spark: SparkSession, base_dir: str, *, keep_source: bool = False, batch=None) -> DataFrame:
    """Yearly store budget with opening-date calendar columns."""
    layout = [("store_code", text), ("store", text), ("date_opened", text), ("sqm", null_if_blank(double_)),
              ("type_store", text), ("location", text), ("store_status", text), ("year", long_),
              ("month", long_), ("sales", lambda c: F.abs(c.cast("double"))), ("days", null_if_blank(long_)),
              ("adt", null_if_blank(abs_round)), ("at", abs_round), ("transaction", abs_round)]
    recs = _records(spark, base_dir, F.col("report").startswith("sci_budget_"), batch)
    out = ["store_code", "store", "date_opened", *CAL, "sqm", "type_store", "location", "store_status",
           "year", "month", "sales", "days", "adt", "at", "transaction"]
    return _typed(recs, "sci_budget", layout, out, "date_opened", date_day_first_or_iso, keep=SOURCE if keep_source else ())


def report_store_forecast(spark: SparkSession, base_dir: str, *, keep_source: bool = False, batch=None) -> DataFrame:
    """Monthly store forecast with rounded, signed measures; month stays text."""
    layout = [("site", text), ("store", text), ("city", text), ("type_of_store", text), ("om", text),
              ("dm", text), ("total_days", long_), ("sales", null_if_blank(signed_round)),
              ("trx", signed_round), ("adt", signed_round), ("at", signed_round), ("month", text),
              ("year", long_)]
    recs = _records(spark, base_dir, F.col("report").startswith("sci_forecast_"), batch)
    return _typed(recs, "sci_forecast", layout, [n for n, _ in layout], None, None, keep=SOURCE if keep_source else ())


# Headers of the store directory, in file order, and the output name of each.
STORE_DIRECTORY_HEADERS = [
    "Site Code", "Store Name", "City", "Type", "Region No.", "Region Name", "District No.",
    "District Name", "Opening Date", "Address", "Telephone", "Email", "ID SM", "STORE MANAGER",
    "SM HP Number", "Opertaional Hours Store for Dine in", "Opertaional Hours Store for take away",
    "Community Store", "DriveThru", "Reserve", "Nitro", "Coffee Forward", "Delivery Store",
    "Ice Cream", "Fizzio", "MPOS", "Masterclass", "Digital Menu Board", "2 Mastrena EOC",
    "Cashless", "ESB", "Shopee Food",
]

# Headers whose output name is not their plain snake-case form.
STORE_DIRECTORY_RENAMES = {
    "Opertaional Hours Store for Dine in": "operational_hours_store_for_dine_in",
    "Opertaional Hours Store for take away": "operational_hours_store_for_take_away",
    "DriveThru": "drive_thru",
    "2 Mastrena EOC": "two_mastrena_eoc",
}


def snake_case(header: str) -> str:
    return STORE_DIRECTORY_RENAMES.get(header) or re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


def report_store_directory(spark: SparkSession, base_dir: str, *, keep_source: bool = False) -> DataFrame:
    """Monthly store directory: a quoted CSV read by header name, 37 columns.

    Each file is parsed quote-aware (fields may hold commas, quotes and line
    breaks) by an Arrow-batched helper, one file per call; everything after
    the parse is Spark column work."""
    landed = read_landed_files(spark, base_dir)
    files = landed.filter(
        F.col("content").isNotNull()
        & file_name_of("path").contains(f"{STORE_DIRECTORY_MARK} & list store")
        & F.col("path").endswith(".csv")
    )
    parsed = files.select("path", "modified", "generation", parse_quoted_csv(F.col("content")).alias("__recs"))
    recs = parsed.select(
        "path", "modified", "generation",
        F.col("__recs")[0].alias("__header"),
        F.posexplode(F.col("__recs")).alias("line_no", "__rec"),
    ).filter(F.col("line_no") > 0)

    def field(header: str) -> Column:
        pos = F.array_position(F.col("__header"), F.lit(header))
        return F.when(pos > 0, F.try_element_at(F.col("__rec"), pos.cast("int"))).otherwise(F.lit(None))

    names = {h: snake_case(h) for h in STORE_DIRECTORY_HEADERS}
    opening = optional_date(field("Opening Date"))
    cols = [field(h).alias(names[h]) for h in STORE_DIRECTORY_HEADERS if h != "Opening Date"]
    cal = calendar_parts(opening, "opening_date_", ("year", "month", "day", "dayname", "weeks"))
    return recs.select(*cols, opening.alias("opening_date"), *cal, *(SOURCE if keep_source else ()))

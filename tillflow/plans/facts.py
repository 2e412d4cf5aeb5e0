"""Fact builders: chained left joins of the typed extracts.

Join semantics (see ``tillflow.operators.joins``): every pairing is kept, NULL
keys match NULL keys, and on a match the right side's value replaces a
same-named left column, even with NULL.

Plans are declared once and left to Catalyst. Two choices matter at scale:

* Master tables (branches, payment types, items) have a fixed size and are
  broadcast after a row-count check; every other join is a shuffle join on
  the transaction key.
* Every right-hand table's join keys are never NULL (the extracts' key
  fields are never NULL and loading keeps them so; the one exception, order
  lines without a ticket, is filtered where its NULL key cannot match), so
  plain equality pairs exactly the rows null-safe equality would. Plain keys
  let the hash partitioning on ``transaction_number`` that the first join
  asks for serve the consecutive joins and the final distinct of a fact,
  instead of a reshuffle per join (``PosExtracts`` sets what this needs, see
  ``tillflow.session.share_join_shuffles``).
* A transaction number shared by a large share of the lines (a placeholder
  or a replayed number) must not land in one task. The shuffles are the ones
  the joins require, not explicit repartitions, so AQE measures them and
  splits a skewed partition across tasks; with
  ``spark.sql.adaptive.forceOptimizeSkewedJoin`` it does so even where the
  split costs a later reshuffle. Unskewed runs keep the single shuffle.
* A left join maps duplicate input rows to duplicate output rows, so a
  whole-row ``distinct`` at the end of a fact removes every duplicate an
  intermediate ``distinct`` would have. The facts therefore skip the
  distinct of their component stages (one shuffle each) and keep only the
  final one; the component queries on their own still deduplicate.
* Facts that need their lines twice, or that are built together, keep rows in tables
  bucketed by transaction (``PosExtracts.dealt``), which later joins, groupings and
  facts read without a shuffle. Rows of a bucket can't be split, so where one number
  holds too many of them the tables aren't bucketed and the shuffles above remain.
* Calendar columns and the time of day follow from a date and a timestamp.
  They are worked out after the last shuffle (``with_calendar_and_time``), so
  that no shuffle carries them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.columns import batch_date, calendar_parts, pos_date, time_of_day_micros
from tillflow.operators.joins import broadcast_if_small, overwrite_join


def join_left(left: DataFrame, right: DataFrame, keys, **kw) -> DataFrame:
    """Left join with right-side overwrite on keys that are never NULL on the right."""
    return overwrite_join(left, right, keys, "left", null_safe=False, **kw)


def join_inner(left: DataFrame, right: DataFrame, keys, **kw) -> DataFrame:
    """Inner join with right-side overwrite on keys that are never NULL on the right."""
    return overwrite_join(left, right, keys, "inner", null_safe=False, **kw)
from tillflow.operators.rows import distinct_records, fill_from_siblings, sibling_values
from tillflow.operators.rules import (
    PLACEHOLDER_PLU,
    billable_line,
    keep_unmatched_or,
    nonzero_payment_or_unknown_type,
    placeholder_price,
    price_consistent,
    zero_upsized_net_price,
)
from tillflow.plans import pos
from tillflow.session import share_join_shuffles
from tillflow.sources.extracts import EXTRACT_FIELDS, read_extract
from tillflow.sources.sinks import written_in_buckets, written_once

ORDER_KEY = ["branch_id", "sales_date", "cash_register_id", "order_id"]

TICKET_LINE_COLUMNS = [
    "sales_date", "cash_register_id", "order_id", "transaction_number", "branch_id",
    "micros_transaction_number", "plu", "dorder_ordertxt", "pdisc", "price",
    "dorder_upref", "dorder_receiveon",
]

ORDER_TYPE_COLUMNS = ["transaction_number", "dtype", "sales_date", "timetrans", "datetime_trans", "type_trans"]

DETAIL = pos.SALES_DETAIL_COLUMNS

CALENDAR = ["st_transaction_date", "st_year", "st_month", "st_day", "st_dayname", "st_week"]
SHORT_CALENDAR = ["year", "month", "day", "dayname", "week"]

SALES_DETAIL_FACT_COLUMNS = DETAIL + [
    "part_disc", *CALENDAR, "branch_id", "sales_date", "cash_register_id", "order_id",
    "dorder_ordertxt", "pdisc", "price", "dorder_upref", "dorder_receiveon", "dtype",
    "timetrans", "datetime_trans", "type_trans", "disc_time", "flag_void", "copy_date",
    "copy_date_time", "transaction_date",
]

REVISED_FACT_COLUMNS = DETAIL + [
    "part_disc", *CALENDAR, "branch_id", "sales_date", "cash_register_id", "order_id",
    "receiveOn", "dorder_ordertxt", "pdisc", "dorder_upref", "dorder_receiveon", "dtype",
    "timetrans", "datetime_trans", "type_trans", "disc_time", "flag_void", "copy_date",
    "copy_date_time", "transaction_date",
]

SALES_ORDER_FACT_COLUMNS = DETAIL + [
    "sbu", *SHORT_CALENDAR, "branch_id", "dtype", "timetrans", "datetime_trans", "type_trans",
    "sales_date", "cash_register_id", "order_id", "qty", "dorder_ordertxt", "pdisc", "price",
    "dorder_upref", "dorder_receiveon", "part_disc", "disc_time", "flag_void", "copy_date",
    "copy_date_time", "transaction_date",
]


# Extracts that carry a transaction number.
NUMBERED_EXTRACTS = (
    "sales_transaction_details", "sales_transactions", "daily_table", "paid", "part_disc",
    "transaction_type_micros", "transaction_type_time",
)

# Rows of all these extracts that a bucket should hold, and the groups of transaction
# numbers that are counted to find one with too many.
BUCKET_ROWS = 250_000
HASH_CELLS = 10_000


@dataclass
class PosExtracts:
    """The raw extracts of one base folder, optionally limited to a batch window.

    ``tables`` holds extracts that were read otherwise, by name. With ``buckets``, rows are dealt out by transaction number over so many partitions;
    with ``shared`` too, they are stored so for all facts built from these extracts."""

    spark: SparkSession
    base_dir: str
    window: tuple[_dt.date, _dt.date] | None = None
    batches: list[_dt.date] | None = None
    buckets: int = 0
    shared: bool = False
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        share_join_shuffles(self.spark)

    def raw(self, table: str) -> DataFrame:
        """A raw extract; with ``batches`` set, growing extracts keep only those
        batch dates and carry a ``batch_date`` column."""
        if table not in self.tables:
            growing = table not in ("branches", "payment_types", "item_master")
            window = self.window
            if growing and self.batches:
                window = (min(self.batches), max(self.batches))
            df = read_extract(self.spark, self.base_dir, table, window=window if growing else None)
            if growing and self.batches:
                df = df.withColumn("batch_date", batch_date("source_file")).filter(
                    F.col("batch_date").isin(self.batches)
                )
            self.tables[table] = df
        return self.tables[table]

    def by_transaction(self, table: str) -> DataFrame:
        """A raw extract that will be joined on its transaction number.

        Partitioning is left to the first join's own shuffle (not an explicit
        ``repartition``), which AQE can split when one number is hot; loading
        keeps the column as it is, so that partitioning serves the joins that
        follow."""
        return self.raw(table)

    def dealt(self) -> PosExtracts:
        """These extracts with ``buckets``, or without if all rows fit in one, or if one
        number holds more rows than a bucket should."""
        number = [self.raw(t).select(F.trim("transaction_number").alias("n")) for t in NUMBERED_EXTRACTS]
        cells = reduce(DataFrame.unionAll, number).groupBy(F.pmod(F.hash("n"), F.lit(HASH_CELLS))).count()
        rows, largest = cells.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
        buckets = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), rows // BUCKET_ROWS)
        return replace(self, buckets=0 if rows < BUCKET_ROWS or largest * buckets > rows else buckets)

    def partitioned(self, rows: DataFrame) -> DataFrame:
        """``rows`` in the partitions of the buckets, so that a join leaves them there."""
        return rows.repartition(self.buckets, "transaction_number") if self.buckets else rows

    def by_bucket(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` as the facts join them: from the table ``name``, written when first
        asked for, if these extracts are shared."""
        if not (self.buckets and self.shared):
            return rows
        if name not in self.tables:
            self.tables[name] = self.written(name, rows)
        return self.tables[name]

    def written(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` from a new table, bucketed by transaction number if the extracts are."""
        return written_in_buckets(rows, name, "transaction_number", self.buckets) if self.buckets else written_once(rows, name)


def _bk(df: DataFrame, keys: list) -> list:
    """Join keys, plus the batch date when the inputs carry one."""
    return list(keys) + (["batch_date"] if "batch_date" in df.columns else [])


def _carry(df: DataFrame) -> list[str]:
    return [c for c in pos.CARRIED if c in df.columns]


# Component stages


def header_dates_of(headers_raw: DataFrame) -> DataFrame:
    """Headers reduced to transaction, date and branch id text."""
    return headers_raw.select(
        "transaction_number",
        pos_date("st_transaction_date").alias("st_transaction_date"),
        F.col("st_branch_id").alias("__branch_key"),
        *pos.carried(headers_raw),
    )


def transaction_dates_of(hdr: DataFrame, branches: DataFrame) -> DataFrame:
    """``header_dates_of`` joined to the branch master on the header's branch id text.
    Unknown branches keep the row with NULL branch_id."""
    br = broadcast_if_small(branches.select("branch_id"))
    return join_left(hdr, br, [("__branch_key", "branch_id")]).drop("__branch_key")


def transaction_calendar_of(headers_raw: DataFrame, branches: DataFrame) -> DataFrame:
    """``transaction_dates_of`` with the calendar parts of each date."""
    dates = transaction_dates_of(header_dates_of(headers_raw), branches)
    parts = calendar_parts(F.col("st_transaction_date"), "st_")
    return dates.select("transaction_number", "st_transaction_date", *parts, *_carry(dates), "branch_id")


def with_calendar_and_time(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of a fact's rows, of which the calendar parts and the time of day
    are worked out here."""
    date = F.col("st_transaction_date")
    derived = {"timetrans": time_of_day_micros(F.col("datetime_trans")).alias("timetrans")}
    derived |= dict(zip(CALENDAR[1:], calendar_parts(date, "st_"))) | dict(zip(SHORT_CALENDAR, calendar_parts(date, "")))
    return df.select(*[derived.get(c, F.col(c)) for c in columns], *_carry(df))


def _distinct_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of a fact with these ``columns``, each once, before
    ``with_calendar_and_time``. The date stands for its calendar parts."""
    derived = {"timetrans", *CALENDAR, *SHORT_CALENDAR}
    return df.select("st_transaction_date", *[c for c in columns if c not in derived], *_carry(df)).distinct()


def transaction_calendar(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Transaction, date, calendar parts and branch id of every sales header."""
    ex = PosExtracts(spark, base_dir, window)
    return transaction_calendar_of(ex.raw("sales_transactions"), pos.type_branches(ex.raw("branches")))


def order_type_timeline_of(micros: DataFrame, times: DataFrame, *, dedup_before: bool = False, dedup_after: bool = True) -> DataFrame:
    """Order type rows with their time rows; matched pairs with a blank time
    or type are dropped, unmatched rows keep NULL time columns."""
    if dedup_before:
        micros = micros.distinct()
    j = join_left(micros, times.drop("timetrans"), _bk(micros, ["transaction_number"]), hit="__hit")
    j = j.withColumn("timetrans", time_of_day_micros(F.col("datetime_trans")))
    j = j.filter(keep_unmatched_or("__hit", (F.col("type_trans") != "") & (F.col("timetrans") != "")))
    j = j.select(*ORDER_TYPE_COLUMNS, *_carry(j))
    return j.distinct() if dedup_after else j


def order_type_timeline(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Each transaction's order type with its order-type time, deduplicated."""
    ex = PosExtracts(spark, base_dir, window)
    return order_type_timeline_of(
        pos.type_type_micros(ex.raw("transaction_type_micros")),
        pos.type_type_time(ex.raw("transaction_type_time")),
    )


def ticket_order_lines_of(tickets: DataFrame, lines: DataFrame, *, dedup: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tickets joined to their billable order lines; a ticket with no line at
    all gets one placeholder line, a ticket whose lines were all dropped none.
    ``keep`` names further columns of the lines, or ``has_line``.

    The price rule runs after the join: moving it before would turn tickets
    whose lines all fail into placeholder tickets."""
    j = join_left(tickets, lines, _bk(tickets, ORDER_KEY), hit="has_line")
    j = j.filter(keep_unmatched_or("has_line", billable_line()))
    miss = ~F.col("has_line")
    j = j.select(
        *[F.col(c) for c in TICKET_LINE_COLUMNS[:6]],
        F.when(miss, F.lit(PLACEHOLDER_PLU)).otherwise(F.col("plu")).alias("plu"),
        *[F.col(c) for c in (*TICKET_LINE_COLUMNS[7:], *keep)],
        *_carry(j),
    )
    return j.distinct() if dedup else j


def ticket_order_lines(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Which billable items were on each ticket."""
    ex = PosExtracts(spark, base_dir, window)
    return ticket_order_lines_of(
        pos.type_tickets(ex.raw("daily_table")), pos.type_order_lines(ex.raw("daily_order"))
    )


def _distinct_raw_tickets(raw: DataFrame) -> DataFrame:
    """Tickets identical in every extract field are kept once, before typing."""
    return raw.select(*EXTRACT_FIELDS["daily_table"]).distinct()


def ticket_order_lines_revised_of(
    tickets_raw: DataFrame, lines_raw: DataFrame, *, drop_blank_plu: bool = True, filled_placeholder: bool = True
) -> DataFrame:
    """Revised ticket join: raw ticket duplicates removed first, blank-PLU lines
    dropped, placeholder lines filled, ticket receive date and line qty kept.
    No deduplication after the join."""
    tickets = pos.type_tickets(_distinct_raw_tickets(tickets_raw), keep_receive_date=True)
    lines = pos.type_order_lines(lines_raw, keep_qty=True)
    if drop_blank_plu:
        lines = lines.filter(F.col("plu") != "")
    j = join_left(tickets, lines, ORDER_KEY, hit="__hit")
    j = j.filter(keep_unmatched_or("__hit", billable_line()))
    miss = ~F.col("__hit")

    def fill(c: str, v):
        return F.when(miss, v).otherwise(F.col(c)).alias(c)

    if filled_placeholder:
        qty, pdisc, price = F.lit(1.0), F.lit(0).cast("long"), F.lit(0.0)
    else:
        qty, pdisc, price = F.lit(None).cast("double"), F.lit(None).cast("long"), F.lit(None).cast("double")
    return j.select(
        *TICKET_LINE_COLUMNS[:6],
        fill("plu", F.lit(PLACEHOLDER_PLU)),
        fill("dorder_ordertxt", F.lit("")),
        fill("pdisc", pdisc),
        fill("price", price),
        fill("dorder_upref", F.lit("")),
        fill("dorder_receiveon", F.col("receiveOn")),
        "receiveOn",
        fill("qty", qty),
    )


def ticket_order_lines_revised(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Revised ticket-to-order-line join with filled placeholders."""
    ex = PosExtracts(spark, base_dir, window)
    return ticket_order_lines_revised_of(ex.raw("daily_table"), ex.raw("daily_order"))


def order_lines_with_ticket_of(lines_with_qty: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every billable order line with its ticket's transaction numbers (NULL
    for an orphan line); a line on a ticket listed twice appears twice."""
    t = tickets.select(*ORDER_KEY, "transaction_number", "micros_transaction_number")
    return join_left(lines_with_qty, t, ORDER_KEY).filter(billable_line())


def order_lines_with_ticket(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Order lines with their ticket, orphans kept, zero-price lines removed."""
    ex = PosExtracts(spark, base_dir, window)
    return order_lines_with_ticket_of(
        pos.type_order_lines(ex.raw("daily_order"), keep_qty=True), pos.type_tickets(ex.raw("daily_table"))
    )


def detail_with_item(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Every sales detail line with item category, article code and long description."""
    ex = PosExtracts(spark, base_dir, window)
    items = broadcast_if_small(pos.type_item_master(ex.raw("item_master")))
    return join_left(pos.type_sales_details(ex.raw("sales_transaction_details")), items, ["plu"])


def payments_with_type_of(payments: DataFrame, types: DataFrame, *, unknown_as_blank: bool = False) -> DataFrame:
    """Payments with their type; a known type with a blank class drops the payment.

    A type missing from the master keeps its payment with NULL description,
    class and card code, or with blanks when ``unknown_as_blank``."""
    t = broadcast_if_small(types)
    j = join_left(payments, t, ["payment_types"], hit="__hit")
    j = j.filter(keep_unmatched_or("__hit", F.col("paid_types") != ""))
    if unknown_as_blank:
        for c in ("paid_payment_description", "paid_types", "card_code"):
            j = j.withColumn(c, F.when(F.col("__hit"), F.col(c)).otherwise(F.lit("")))
    return j.drop("__hit")


def payments_with_type(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Payment description and class attached to each payment."""
    ex = PosExtracts(spark, base_dir, window)
    return payments_with_type_of(pos.type_payments(ex.raw("paid")), pos.type_payment_types(ex.raw("payment_types")))


# Rows that several facts join on their transaction number


def _details(ex: PosExtracts) -> DataFrame:
    details = pos.type_sales_details(ex.by_transaction("sales_transaction_details"))
    return ex.by_bucket("sales-details", ex.partitioned(details))


def _transaction_dates(ex: PosExtracts, *, strip_branches: bool = True) -> DataFrame:
    dates = ex.by_bucket("header-dates", header_dates_of(ex.by_transaction("sales_transactions")))
    return transaction_dates_of(dates, pos.type_branches(ex.raw("branches"), strip_fields=strip_branches))


def _ticket_lines(ex: PosExtracts) -> DataFrame:
    """Every ticket with its order lines, repeated rows kept, and whether it has any."""
    tickets, lines = pos.type_tickets(ex.raw("daily_table")), pos.type_order_lines(ex.raw("daily_order"), keep_qty=True)
    return ex.by_bucket("ticket-lines", ticket_order_lines_of(tickets, lines, dedup=False, keep=("qty", "has_line")))


def _order_types(ex: PosExtracts, *, drop_blank_transaction: bool = True, dedup_before: bool = False) -> DataFrame:
    """Order types with their time rows, repeated rows kept. The time of day follows from
    the timestamp."""
    types = order_type_timeline_of(
        ex.partitioned(pos.type_type_micros(ex.raw("transaction_type_micros"), drop_blank_transaction=False)),
        pos.type_type_time(ex.raw("transaction_type_time")),
        dedup_before=dedup_before,
        dedup_after=False,
    )
    types = ex.by_bucket("order-types", types.drop("timetrans"))
    return types.filter(F.col("transaction_number") != "") if drop_blank_transaction else types


def _part_discounts(ex: PosExtracts) -> DataFrame:
    return ex.by_bucket("part-discounts", pos.type_part_discounts(ex.raw("part_disc")))


# Sales detail facts


def _with_part_discounts(df: DataFrame, discounts: DataFrame) -> DataFrame:
    j = join_left(df, discounts, _bk(df, ["transaction_number", "plu", "branch_id"]))
    return j.withColumn("part_disc", F.coalesce(F.col("part_disc"), F.lit(False)))


def sales_detail_lines_of(ex: PosExtracts) -> DataFrame:
    """The distinct rows of the sales detail fact, before ``finished_sales_detail``."""
    j = _details(ex)
    j = join_left(j, _transaction_dates(ex), _bk(j, ["transaction_number"]))
    j = join_left(j, _ticket_lines(ex), _bk(j, ["transaction_number", "plu"]))
    j = join_left(j, _order_types(ex), _bk(j, ["transaction_number"]))
    j = _with_part_discounts(j, _part_discounts(ex))
    return _distinct_lines(j, SALES_DETAIL_FACT_COLUMNS).withColumn("dorder_receiveon", F.lit(None).cast("date"))


def finished_sales_detail(lines: DataFrame) -> DataFrame:
    """The 43 columns of the sales detail fact from ``sales_detail_lines_of``, which a
    caller may deal out anew before."""
    return with_calendar_and_time(lines, SALES_DETAIL_FACT_COLUMNS)


def sales_detail_fact_of(ex: PosExtracts) -> DataFrame:
    """The 43-column sales detail fact (before it is written)."""
    return finished_sales_detail(sales_detail_lines_of(ex))


def sales_detail_fact(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Flagship: detail lines with calendar, ticket order lines, order type and part discounts."""
    return sales_detail_fact_of(PosExtracts(spark, base_dir, window))


def sales_detail_fact_window(
    spark: SparkSession,
    base_dir: str,
    start_date: _dt.date = _dt.date(2026, 3, 2),
    end_date: _dt.date = _dt.date(2026, 3, 10),
) -> DataFrame:
    """The sales detail fact built only from extract batches dated start..end.

    The batch-date predicate is pushed into every growing extract's scan; the
    branch master is read whole."""
    return sales_detail_fact_of(PosExtracts(spark, base_dir, window=(start_date, end_date)))


def _revised_core(
    ex: PosExtracts,
    *,
    drop_blank_plu: bool,
    filled_placeholder: bool,
    backfill: bool,
    price_checked: bool = False,
    keep_price: bool = False,
    distinct_lines: bool = False,
) -> DataFrame:
    """Detail lines with date, ticket order line, order type and discount; the calendar
    and the time of day are left to ``with_calendar_and_time``.

    ``distinct_lines`` removes repeated order types before they meet their times
    and repeated lines after the backfill, for callers that join further rows."""
    lines = ticket_order_lines_revised_of(
        ex.raw("daily_table"), ex.raw("daily_order"),
        drop_blank_plu=drop_blank_plu, filled_placeholder=filled_placeholder,
    )
    timeline = _order_types(ex, drop_blank_transaction=False, dedup_before=distinct_lines)
    j = join_left(_details(ex), _transaction_dates(ex, strip_branches=False), ["transaction_number"])
    j = join_left(j, lines, ["transaction_number", "plu"])
    if price_checked:
        j = j.withColumn("price", placeholder_price())
        j = j.filter(price_consistent())
        j = j.withColumn("stdetail_net_price", zero_upsized_net_price())
    if not keep_price:
        j = j.drop("price", "qty")
    # Detail lines have no NULL in these keys.
    siblings = {"keys": ["transaction_number", "stdetail_seq"], "fill": ["dorder_upref", "dorder_ordertxt"]}
    if backfill:
        j = ex.written("rows-to-fill", j)
        values = sibling_values(j, **siblings)
        if not ex.buckets:
            # Spark splits a hot key of a join only if both sides come straight from a shuffle.
            timeline = written_once(timeline, "order-types")
    if distinct_lines:
        j = fill_from_siblings(j, values, **siblings, null_safe=False).distinct()
    j = join_left(j, timeline, ["transaction_number"], hit="__hit")
    j = j.filter(keep_unmatched_or("__hit", F.col("dtype") != "")).drop("__hit")
    j = _with_part_discounts(j, _part_discounts(ex).withColumn("copy_date", F.to_date("copy_date")))
    if backfill and not distinct_lines:
        # Order types and discounts join whole transactions or items, and leave siblings
        # as they are; filled last, the lines keep the shuffle of those joins. Merged, they
        # are dealt out by transaction in any case, which serves the distinct that follows.
        j = fill_from_siblings(j, values.hint("merge"), **siblings, null_safe=False)
    return j


def sales_detail_fact_revised(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Revised fact: early ticket dedup, blank-PLU filter, filled placeholders,
    blank order type dropped, sibling backfill of order text and upref."""
    return sales_detail_fact_revised_of(PosExtracts(spark, base_dir, window).dealt())


def sales_detail_fact_revised_of(ex: PosExtracts) -> DataFrame:
    """The revised fact from extracts that other facts may share."""
    core = _revised_core(ex, drop_blank_plu=True, filled_placeholder=True, backfill=True)
    return with_calendar_and_time(_distinct_lines(core, REVISED_FACT_COLUMNS), REVISED_FACT_COLUMNS)


def sales_detail_fact_early_dedup(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Earlier revision: early ticket dedup, but blank-PLU lines, price and qty
    kept and no sibling backfill."""
    core = _revised_core(
        PosExtracts(spark, base_dir, window), drop_blank_plu=False, filled_placeholder=False, backfill=False, keep_price=True
    )
    columns = [*REVISED_FACT_COLUMNS, "price", "qty"]
    return with_calendar_and_time(_distinct_lines(core, columns), columns)


def sales_detail_fact_price_checked(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Revised fact keeping only lines whose net price agrees with the order price."""
    core = _revised_core(
        PosExtracts(spark, base_dir, window).dealt(),
        drop_blank_plu=True, filled_placeholder=True, backfill=True, price_checked=True,
    )
    return with_calendar_and_time(_distinct_lines(core, REVISED_FACT_COLUMNS), REVISED_FACT_COLUMNS)


# Order-line-driven facts


def _short_calendar(cal: DataFrame) -> DataFrame:
    return cal.select(
        "transaction_number",
        *[F.col(f"st_{n}").alias(n) for n in SHORT_CALENDAR],
        "branch_id",
    )


def _details_sbu(ex: PosExtracts) -> DataFrame:
    return _details(ex).withColumn("sbu", F.lit(1).cast("long"))


def _lines_with_ticket(ex: PosExtracts) -> DataFrame:
    return order_lines_with_ticket_of(
        pos.type_order_lines(ex.raw("daily_order"), keep_qty=True), pos.type_tickets(ex.raw("daily_table"))
    )


def _calendar(ex: PosExtracts) -> DataFrame:
    return transaction_calendar_of(ex.by_transaction("sales_transactions"), pos.type_branches(ex.raw("branches")))


def sales_order_fact(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Detail lines with calendar, order type, ticketed order lines with qty and part discounts."""
    return sales_order_fact_of(PosExtracts(spark, base_dir, window))


def sales_order_fact_of(ex: PosExtracts) -> DataFrame:
    """The sales order fact from extracts that other facts may share."""
    # Order lines without a ticket have no transaction number that could match.
    lines = _ticket_lines(ex).filter("has_line")
    j = join_left(_details_sbu(ex), _transaction_dates(ex), ["transaction_number"])
    j = join_left(j, _order_types(ex).drop("sales_date"), ["transaction_number"])
    j = join_left(j, lines, ["transaction_number", "plu"])
    j = _with_part_discounts(j, _part_discounts(ex))
    return with_calendar_and_time(_distinct_lines(j, SALES_ORDER_FACT_COLUMNS), SALES_ORDER_FACT_COLUMNS)


MATCHED_ORDER_COLUMNS = [
    "sales_date", "cash_register_id", "order_id", "plu", "qty", "dorder_ordertxt", "pdisc",
    "price", "dorder_upref", "branch_id", "dorder_receiveon", "transaction_number",
    "micros_transaction_number", "stdetail_qty", "stdetail_net_price", "sbu", *SHORT_CALENDAR,
]


def matched_order_fact(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Order lines matched exactly to detail lines on transaction, PLU and quantity."""
    ex = PosExtracts(spark, base_dir, window)
    right = join_left(_details_sbu(ex), _short_calendar(_calendar(ex)), ["transaction_number"])
    # Detail transaction numbers are never NULL, so orphan lines cannot match.
    left = _lines_with_ticket(ex).filter(F.col("transaction_number").isNotNull())
    j = join_inner(left, right, ["transaction_number", "plu", ("qty", "stdetail_qty")])
    j = j.withColumn("stdetail_net_price", zero_upsized_net_price())
    return j.select(*MATCHED_ORDER_COLUMNS)


DETAIL_TICKET_COLUMNS = DETAIL + [
    "sbu", *SHORT_CALENDAR, "branch_id", "dtype", "timetrans", "datetime_trans", "type_trans",
    "sales_date", "cash_register_id", "order_id", "dorder_ordertxt", "pdisc", "price",
    "dorder_upref", "dorder_receiveon",
]


def detail_ticket_lines(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Every detail line paired with every order line of its ticket."""
    ex = PosExtracts(spark, base_dir, window)
    j = join_left(_details_sbu(ex), _short_calendar(_calendar(ex)), ["transaction_number"])
    j = join_left(j, _timeline(ex).distinct().drop("sales_date"), ["transaction_number"])
    tickets = pos.type_tickets(ex.raw("daily_table"))
    j = join_left(j, tickets, ["transaction_number"])
    j = join_left(j, pos.type_order_lines(ex.raw("daily_order")), ORDER_KEY)
    return j.select(*DETAIL_TICKET_COLUMNS)


# Payment facts

PAID_FACT_COLUMNS = [
    "transaction_number", "payment_types", "paid_paid_amount", "paid_payment_description",
    "paid_types", "card_code", "sales_date", "cash_register_id", "order_id", "branch_id",
    "micros_transaction_number", "plu", "dorder_ordertxt", "pdisc", "price", "dorder_upref",
    "dorder_receiveon", "dtype", "timetrans", "datetime_trans", "type_trans",
]


def _payments_with_type(ex: PosExtracts) -> DataFrame:
    return payments_with_type_of(
        pos.type_payments(ex.by_transaction("paid")), pos.type_payment_types(ex.raw("payment_types"))
    )


def _timeline(ex: PosExtracts) -> DataFrame:
    return _order_types(ex).withColumn("timetrans", time_of_day_micros(F.col("datetime_trans")))


def paid_fact(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Each typed payment repeated over its ticket order lines, with its order type.

    A payment repeats on every matched line, so its amount must not be summed
    over rows of this table."""
    return paid_fact_of(PosExtracts(spark, base_dir, window))


def paid_fact_of(ex: PosExtracts) -> DataFrame:
    """The payment fact from extracts that other facts may share."""
    j = join_left(_payments_with_type(ex), _ticket_lines(ex), ["transaction_number"])
    j = join_left(j, _timeline(ex), ["transaction_number"])
    return j.select(*PAID_FACT_COLUMNS)


PAID_DETAIL_COLUMNS = [
    "transaction_number", "payment_types", "paid_paid_amount", "paid_payment_description",
    "paid_types", "card_code", *DETAIL[1:], "sales_date", "cash_register_id", "order_id",
    "branch_id", "dorder_ordertxt", "pdisc", "price", "dorder_upref", "dorder_receiveon",
    "dtype", "timetrans", "datetime_trans", "type_trans",
]


def paid_detail_fact(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Payments joined to detail lines, ticket order lines and order type;
    zero payments of known types are dropped."""
    ex = PosExtracts(spark, base_dir, window)
    j = join_left(_payments_with_type(ex), _details(ex), ["transaction_number"])
    j = j.filter(nonzero_payment_or_unknown_type())
    j = join_left(j, _ticket_lines(ex), ["transaction_number"])
    j = join_left(j, _timeline(ex), ["transaction_number"])
    return j.select(*PAID_DETAIL_COLUMNS)


PAID_ITEM_COLUMNS = [
    "transaction_number", "payment_types", "paid_paid_amount", "paid_payment_description",
    "paid_types", "card_code", "st_transaction_year", "st_transaction_month",
    "st_transaction_day", "st_transaction_dayname", "st_transaction_week", "branch_id",
    "sales_date", "cash_register_id", "order_id", "micros_transaction_number", "plu",
    "dorder_ordertxt", "pdisc", "price", "dorder_upref", "dorder_receiveon", "dtype",
    "timetrans", "datetime_trans", "type_trans", "item_plu", "item_burui",
    "item_article_code", "item_long_description",
]


def paid_item_fact(spark: SparkSession, base_dir: str, *, window: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Payments joined to revised sales detail lines (price kept) and item attributes.

    30 columns; the item master's PLU is ``item_plu``. Amounts repeat across rows."""
    ex = PosExtracts(spark, base_dir, window).dealt()
    lines = _revised_core(
        ex, drop_blank_plu=True, filled_placeholder=True, backfill=True, keep_price=True, distinct_lines=True
    )
    lines = lines.select(
        "transaction_number",
        *calendar_parts(F.col("st_transaction_date"), "st_transaction_"),
        "branch_id", "sales_date", "cash_register_id", "order_id", "micros_transaction_number", "plu",
        "dorder_ordertxt", "pdisc", "price", "dorder_upref", "dorder_receiveon", "dtype",
        time_of_day_micros(F.col("datetime_trans")).alias("timetrans"), "datetime_trans", "type_trans",
    )
    j = join_left(_payments_with_type(ex), lines, ["transaction_number"])
    items = pos.type_item_master(ex.raw("item_master")).withColumnRenamed("plu", "item_plu")
    items = broadcast_if_small(items)
    j = join_left(j, items, [("plu", "item_plu")])
    return j.select(*PAID_ITEM_COLUMNS)

"""Reference SQL (DuckDB) for the fact builders and their component stages.

Joins use IS NOT DISTINCT FROM (NULL matches NULL); a ``hit`` marker on the
right side tells matched rows from unmatched ones, and a shared column takes
the right side's value on a match, even NULL.
"""

from __future__ import annotations

from tillflow.plans.pos_sql import (
    LOAD_BRANCHES_SQL,
    LOAD_ITEM_MASTER_SQL,
    LOAD_ORDER_LINES_SQL,
    LOAD_PART_DISCOUNTS_SQL,
    LOAD_PAYMENT_TYPES_SQL,
    LOAD_PAYMENTS_SQL,
    LOAD_SALES_DETAILS_SQL,
    LOAD_TICKETS_SQL,
    LOAD_TYPE_MICROS_SQL,
    LOAD_TYPE_TIME_SQL,
    TYPE_MICROS_ALL_SQL,
    calendar,
    pos_date,
)

ORDER_KEY_MATCH = (
    "t.branch_id IS NOT DISTINCT FROM l.branch_id AND t.sales_date IS NOT DISTINCT FROM l.sales_date "
    "AND t.cash_register_id IS NOT DISTINCT FROM l.cash_register_id AND t.order_id IS NOT DISTINCT FROM l.order_id"
)

BILLABLE = "(l.pdisc = 1 OR (l.pdisc = 0 AND (l.price <> 0 OR l.dorder_upref <> '')))"

CALENDAR_CTE = f"""
br AS ({LOAD_BRANCHES_SQL}),
cal AS (
  SELECT h.transaction_number, {pos_date('h.st_transaction_date')} AS st_transaction_date,
         {calendar(pos_date('h.st_transaction_date'), 'st_')}, b.branch_id
  FROM sales_transactions h LEFT JOIN br b ON h.st_branch_id IS NOT DISTINCT FROM b.branch_id
)"""

TRANSACTION_CALENDAR_SQL = f"WITH {CALENDAR_CTE} SELECT * FROM cal"

TIMELINE_CTE = f"""
m AS ({LOAD_TYPE_MICROS_SQL}),
tt AS (SELECT *, TRUE AS hit FROM ({LOAD_TYPE_TIME_SQL})),
otl AS (
  SELECT DISTINCT m.transaction_number, m.dtype, m.sales_date, tt.timetrans, tt.datetime_trans, tt.type_trans
  FROM m LEFT JOIN tt ON m.transaction_number IS NOT DISTINCT FROM tt.transaction_number
  WHERE tt.hit IS NULL OR (tt.type_trans <> '' AND tt.timetrans <> '')
)"""

ORDER_TYPE_TIMELINE_SQL = f"WITH {TIMELINE_CTE} SELECT * FROM otl"

TICKET_LINES_CTE = f"""
t AS ({LOAD_TICKETS_SQL}),
l AS (SELECT *, TRUE AS hit FROM ({LOAD_ORDER_LINES_SQL})),
tl AS (
  SELECT DISTINCT t.sales_date, t.cash_register_id, t.order_id, t.transaction_number, t.branch_id,
         t.micros_transaction_number, CASE WHEN l.hit IS NULL THEN 'SCCRM01' ELSE l.plu END AS plu,
         l.dorder_ordertxt, l.pdisc, l.price, l.dorder_upref, l.dorder_receiveon
  FROM t LEFT JOIN l ON {ORDER_KEY_MATCH}
  WHERE l.hit IS NULL OR {BILLABLE}
)"""

TICKET_ORDER_LINES_SQL = f"WITH {TICKET_LINES_CTE} SELECT * FROM tl"

def _revised_ticket_lines(drop_blank_plu: bool, filled: bool) -> str:
    lines = LOAD_ORDER_LINES_SQL.replace("FROM daily_order", ", CAST(qty AS DOUBLE) AS qty FROM daily_order")
    where_plu = "WHERE plu <> ''" if drop_blank_plu else ""
    qty, pdisc, price = ("1.0", "0", "0.0") if filled else ("NULL", "NULL", "NULL")
    return f"""
traw AS (
  SELECT DISTINCT sales_date, cash_register_id, order_id, numtable, status, dtype, transaction_number,
         bill_seq, cover, branch_id, receiveon, micros_transaction_number
  FROM daily_table
),
t AS (
  SELECT {pos_date('sales_date')} AS sales_date, cash_register_id, CAST(order_id AS BIGINT) AS order_id,
         transaction_number, branch_id, micros_transaction_number, {pos_date('receiveon')} AS receiveOn
  FROM traw
),
l AS (SELECT *, TRUE AS hit FROM ({lines}) {where_plu}),
tlr AS (
  SELECT t.sales_date, t.cash_register_id, t.order_id, t.transaction_number, t.branch_id,
         t.micros_transaction_number,
         CASE WHEN l.hit IS NULL THEN 'SCCRM01' ELSE l.plu END AS plu,
         CASE WHEN l.hit IS NULL THEN '' ELSE l.dorder_ordertxt END AS dorder_ordertxt,
         CASE WHEN l.hit IS NULL THEN CAST({pdisc} AS BIGINT) ELSE l.pdisc END AS pdisc,
         CASE WHEN l.hit IS NULL THEN CAST({price} AS DOUBLE) ELSE l.price END AS price,
         CASE WHEN l.hit IS NULL THEN '' ELSE l.dorder_upref END AS dorder_upref,
         CASE WHEN l.hit IS NULL THEN t.receiveOn ELSE l.dorder_receiveon END AS dorder_receiveon,
         t.receiveOn,
         CASE WHEN l.hit IS NULL THEN CAST({qty} AS DOUBLE) ELSE l.qty END AS qty
  FROM t LEFT JOIN l ON {ORDER_KEY_MATCH}
  WHERE l.hit IS NULL OR {BILLABLE}
)"""


TICKET_ORDER_LINES_REVISED_SQL = f"WITH {_revised_ticket_lines(True, True)} SELECT * FROM tlr"

ORDER_LINES_WITH_TICKET_SQL = f"""
WITH l AS ({LOAD_ORDER_LINES_SQL.replace('FROM daily_order', ', CAST(qty AS DOUBLE) AS qty FROM daily_order')}),
t AS ({LOAD_TICKETS_SQL})
SELECT l.sales_date, l.cash_register_id, l.order_id, l.plu, l.qty, l.dorder_ordertxt, l.pdisc, l.price,
       l.dorder_upref, l.branch_id, l.dorder_receiveon, t.transaction_number, t.micros_transaction_number
FROM l LEFT JOIN t ON {ORDER_KEY_MATCH}
WHERE {BILLABLE}
"""

DETAIL_WITH_ITEM_SQL = f"""
WITH d AS ({LOAD_SALES_DETAILS_SQL}), i AS ({LOAD_ITEM_MASTER_SQL})
SELECT d.*, i.item_burui, i.item_article_code, i.item_long_description
FROM d LEFT JOIN i ON d.plu IS NOT DISTINCT FROM i.plu
"""

PAYMENTS_WITH_TYPE_SQL = f"""
WITH p AS ({LOAD_PAYMENTS_SQL}), pt AS (SELECT *, TRUE AS hit FROM ({LOAD_PAYMENT_TYPES_SQL}))
SELECT p.transaction_number, p.payment_types, p.paid_paid_amount, pt.paid_payment_description,
       pt.paid_types, pt.card_code
FROM p LEFT JOIN pt ON p.payment_types IS NOT DISTINCT FROM pt.payment_types
WHERE pt.hit IS NULL OR pt.paid_types <> ''
"""

DETAIL_COLUMNS = (
    "transaction_number, stdetail_seq, plu, stdetail_item_description, stdetail_price, stdetail_qty, "
    "stdetail_amount, stdetail_discount_percentage, stdetail_discount_amount, stdetail_extradisc_pct, "
    "stdetail_extradisc_amt, stdetail_net_price, stdetail_point_received, stdetail_flag_void, "
    "stdetail_flag_status, stdetail_flag_paket_discount, stdetail_upsizeto"
)


def _d_cols(alias: str) -> str:
    return ", ".join(f"{alias}.{c.strip()}" for c in DETAIL_COLUMNS.split(","))


SALES_DETAIL_FACT_SQL = f"""
WITH d AS ({LOAD_SALES_DETAILS_SQL}),
{CALENDAR_CTE},
{TICKET_LINES_CTE},
{TIMELINE_CTE},
pd AS (SELECT *, TRUE AS hit FROM ({LOAD_PART_DISCOUNTS_SQL})),
j1 AS (
  SELECT {_d_cols('d')}, d.micros_transaction_number, c.st_transaction_date, c.st_year, c.st_month, c.st_day,
         c.st_dayname, c.st_week, c.branch_id
  FROM d LEFT JOIN cal c ON d.transaction_number IS NOT DISTINCT FROM c.transaction_number
),
j2 AS (
  SELECT {_d_cols('j1')},
         CASE WHEN x.hit THEN x.micros_transaction_number ELSE j1.micros_transaction_number END AS micros_transaction_number,
         j1.st_transaction_date, j1.st_year, j1.st_month, j1.st_day, j1.st_dayname, j1.st_week,
         CASE WHEN x.hit THEN x.branch_id ELSE j1.branch_id END AS branch_id,
         x.sales_date, x.cash_register_id, x.order_id, x.dorder_ordertxt, x.pdisc, x.price, x.dorder_upref,
         x.dorder_receiveon
  FROM j1 LEFT JOIN (SELECT *, TRUE AS hit FROM tl) x
    ON j1.transaction_number IS NOT DISTINCT FROM x.transaction_number AND j1.plu IS NOT DISTINCT FROM x.plu
),
j3 AS (
  SELECT j2.* REPLACE (CASE WHEN o.hit THEN o.sales_date ELSE j2.sales_date END AS sales_date),
         o.dtype, o.timetrans, o.datetime_trans, o.type_trans
  FROM j2 LEFT JOIN (SELECT *, TRUE AS hit FROM otl) o ON j2.transaction_number IS NOT DISTINCT FROM o.transaction_number
),
j4 AS (
  SELECT {_d_cols('j3')}, j3.micros_transaction_number, coalesce(p.part_disc, FALSE) AS part_disc,
         j3.st_transaction_date, j3.st_year, j3.st_month, j3.st_day, j3.st_dayname, j3.st_week, j3.branch_id,
         j3.sales_date, j3.cash_register_id, j3.order_id, j3.dorder_ordertxt, j3.pdisc, j3.price, j3.dorder_upref,
         j3.dorder_receiveon, j3.dtype, j3.timetrans, j3.datetime_trans, j3.type_trans, p.disc_time, p.flag_void,
         p.copy_date, p.copy_date_time, p.transaction_date
  FROM j3 LEFT JOIN pd p
    ON j3.transaction_number IS NOT DISTINCT FROM p.transaction_number AND j3.plu IS NOT DISTINCT FROM p.plu
   AND j3.branch_id IS NOT DISTINCT FROM p.branch_id
)
SELECT * REPLACE (CAST(NULL AS DATE) AS dorder_receiveon) FROM (SELECT DISTINCT * FROM j4)
"""


CALENDAR_RAW_BRANCH_CTE = f"""
bru AS (SELECT branch_id FROM branches),
calu AS (
  SELECT h.transaction_number, {pos_date('h.st_transaction_date')} AS st_transaction_date,
         {calendar(pos_date('h.st_transaction_date'), 'st_')}, b.branch_id
  FROM sales_transactions h LEFT JOIN bru b ON h.st_branch_id IS NOT DISTINCT FROM b.branch_id
)"""

TIMELINE_REVISED_CTE = f"""
m2 AS (SELECT DISTINCT * FROM ({TYPE_MICROS_ALL_SQL})),
tt2 AS (SELECT *, TRUE AS hit FROM ({LOAD_TYPE_TIME_SQL})),
otl2 AS (
  SELECT m2.transaction_number, m2.dtype, m2.sales_date, tt2.timetrans, tt2.datetime_trans, tt2.type_trans
  FROM m2 LEFT JOIN tt2 ON m2.transaction_number IS NOT DISTINCT FROM tt2.transaction_number
  WHERE tt2.hit IS NULL OR (tt2.type_trans <> '' AND tt2.timetrans <> '')
)"""

REVISED_OUT = (
    "transaction_number, stdetail_seq, plu, stdetail_item_description, stdetail_price, stdetail_qty, "
    "stdetail_amount, stdetail_discount_percentage, stdetail_discount_amount, stdetail_extradisc_pct, "
    "stdetail_extradisc_amt, stdetail_net_price, stdetail_point_received, stdetail_flag_void, "
    "stdetail_flag_status, stdetail_flag_paket_discount, stdetail_upsizeto, micros_transaction_number, "
    "part_disc, st_transaction_date, st_year, st_month, st_day, st_dayname, st_week, branch_id, sales_date, "
    "cash_register_id, order_id, receiveOn, dorder_ordertxt, pdisc, dorder_upref, dorder_receiveon, dtype, "
    "timetrans, datetime_trans, type_trans, disc_time, flag_void, copy_date, copy_date_time, transaction_date"
)


def _revised_fact(drop_blank_plu: bool, filled: bool, backfill: bool, price_checked: bool, keep_price: bool) -> str:
    checked = ""
    if price_checked:
        checked = """,
r1 AS (SELECT * REPLACE (CASE WHEN plu = 'SCCRM01' THEN stdetail_net_price ELSE price END AS price) FROM j2),
r2 AS (SELECT * FROM r1 WHERE stdetail_net_price = price
        OR (stdetail_net_price <> 0 AND price <> 0 AND stdetail_net_price < price AND stdetail_extradisc_amt <> 0)),
r3 AS (SELECT * REPLACE (CASE WHEN dorder_upref <> '' AND price = 0 THEN 0.0 ELSE stdetail_net_price END
                         AS stdetail_net_price) FROM r2)"""
    after_checks = "r3" if price_checked else "j2"
    if backfill:
        fill = f""",
bf AS (
  SELECT * REPLACE (
    coalesce(nullif(dorder_upref, ''), min(nullif(dorder_upref, '')) OVER w, dorder_upref) AS dorder_upref,
    coalesce(nullif(dorder_ordertxt, ''), min(nullif(dorder_ordertxt, '')) OVER w, dorder_ordertxt) AS dorder_ordertxt)
  FROM {after_checks}
  WINDOW w AS (PARTITION BY transaction_number, stdetail_seq)
)"""
        src = "bf"
    else:
        fill, src = "", after_checks
    tail = ", price, qty" if keep_price else ""
    return f"""
WITH d AS ({LOAD_SALES_DETAILS_SQL}),
{CALENDAR_RAW_BRANCH_CTE},
{_revised_ticket_lines(drop_blank_plu, filled)},
{TIMELINE_REVISED_CTE},
pd AS (SELECT *, TRUE AS hit FROM ({LOAD_PART_DISCOUNTS_SQL})),
j1 AS (
  SELECT d.*, c.st_transaction_date, c.st_year, c.st_month, c.st_day, c.st_dayname, c.st_week, c.branch_id
  FROM d LEFT JOIN calu c ON d.transaction_number IS NOT DISTINCT FROM c.transaction_number
),
j2 AS (
  SELECT j1.* REPLACE (
           CASE WHEN x.hit THEN x.micros_transaction_number ELSE j1.micros_transaction_number END AS micros_transaction_number,
           CASE WHEN x.hit THEN x.branch_id ELSE j1.branch_id END AS branch_id),
         x.sales_date, x.cash_register_id, x.order_id, x.receiveOn, x.dorder_ordertxt, x.pdisc, x.price,
         x.dorder_upref, x.dorder_receiveon, x.qty
  FROM j1 LEFT JOIN (SELECT *, TRUE AS hit FROM tlr) x
    ON j1.transaction_number IS NOT DISTINCT FROM x.transaction_number AND j1.plu IS NOT DISTINCT FROM x.plu
){checked}{fill},
j3 AS (
  SELECT s.* REPLACE (CASE WHEN o.hit THEN o.sales_date ELSE s.sales_date END AS sales_date),
         o.dtype, o.timetrans, o.datetime_trans, o.type_trans
  FROM {src} s LEFT JOIN (SELECT *, TRUE AS hit FROM otl2) o ON s.transaction_number IS NOT DISTINCT FROM o.transaction_number
  WHERE o.hit IS NULL OR o.dtype <> ''
),
j4 AS (
  SELECT j3.*, coalesce(p.part_disc, FALSE) AS part_disc, p.disc_time, p.flag_void,
         CAST(p.copy_date AS DATE) AS copy_date, p.copy_date_time, p.transaction_date
  FROM j3 LEFT JOIN pd p
    ON j3.transaction_number IS NOT DISTINCT FROM p.transaction_number AND j3.plu IS NOT DISTINCT FROM p.plu
   AND j3.branch_id IS NOT DISTINCT FROM p.branch_id
)
SELECT DISTINCT {REVISED_OUT}{tail} FROM j4
"""


SALES_DETAIL_FACT_REVISED_SQL = _revised_fact(True, True, True, False, False)
SALES_DETAIL_FACT_EARLY_DEDUP_SQL = _revised_fact(False, False, False, False, True)
SALES_DETAIL_FACT_PRICE_CHECKED_SQL = _revised_fact(True, True, True, True, False)

LINES_WITH_TICKET_CTE = f"""
lwt AS ({ORDER_LINES_WITH_TICKET_SQL})"""

SHORT_CAL_CTE = """
scal AS (SELECT transaction_number, st_year AS year, st_month AS month, st_day AS day, st_dayname AS dayname,
                st_week AS week, branch_id FROM cal)"""

SALES_ORDER_FACT_SQL = f"""
WITH d AS (SELECT *, CAST(1 AS BIGINT) AS sbu FROM ({LOAD_SALES_DETAILS_SQL})),
{CALENDAR_CTE},
{SHORT_CAL_CTE},
{TIMELINE_CTE},
{LINES_WITH_TICKET_CTE},
pd AS (SELECT *, TRUE AS hit FROM ({LOAD_PART_DISCOUNTS_SQL})),
j1 AS (SELECT d.*, c.year, c.month, c.day, c.dayname, c.week, c.branch_id
       FROM d LEFT JOIN scal c ON d.transaction_number IS NOT DISTINCT FROM c.transaction_number),
j2 AS (SELECT j1.*, o.dtype, o.timetrans, o.datetime_trans, o.type_trans
       FROM j1 LEFT JOIN otl o ON j1.transaction_number IS NOT DISTINCT FROM o.transaction_number),
j3 AS (
  SELECT j2.* REPLACE (
           CASE WHEN x.hit THEN x.micros_transaction_number ELSE j2.micros_transaction_number END AS micros_transaction_number,
           CASE WHEN x.hit THEN x.branch_id ELSE j2.branch_id END AS branch_id),
         x.sales_date, x.cash_register_id, x.order_id, x.qty, x.dorder_ordertxt, x.pdisc, x.price, x.dorder_upref,
         x.dorder_receiveon
  FROM j2 LEFT JOIN (SELECT *, TRUE AS hit FROM lwt) x
    ON j2.transaction_number IS NOT DISTINCT FROM x.transaction_number AND j2.plu IS NOT DISTINCT FROM x.plu
),
j4 AS (
  SELECT j3.*, coalesce(p.part_disc, FALSE) AS part_disc, p.disc_time, p.flag_void, p.copy_date,
         p.copy_date_time, p.transaction_date
  FROM j3 LEFT JOIN pd p
    ON j3.transaction_number IS NOT DISTINCT FROM p.transaction_number AND j3.plu IS NOT DISTINCT FROM p.plu
   AND j3.branch_id IS NOT DISTINCT FROM p.branch_id
)
SELECT DISTINCT {DETAIL_COLUMNS}, micros_transaction_number, sbu, year, month, day, dayname, week, branch_id,
       dtype, timetrans, datetime_trans, type_trans, sales_date, cash_register_id, order_id, qty, dorder_ordertxt,
       pdisc, price, dorder_upref, dorder_receiveon, part_disc, disc_time, flag_void, copy_date, copy_date_time,
       transaction_date
FROM j4
"""

MATCHED_ORDER_FACT_SQL = f"""
WITH d AS (SELECT *, CAST(1 AS BIGINT) AS sbu FROM ({LOAD_SALES_DETAILS_SQL})),
{CALENDAR_CTE},
{SHORT_CAL_CTE},
{LINES_WITH_TICKET_CTE},
r AS (SELECT d.*, c.year, c.month, c.day, c.dayname, c.week, c.branch_id
      FROM d LEFT JOIN scal c ON d.transaction_number IS NOT DISTINCT FROM c.transaction_number)
SELECT l.sales_date, l.cash_register_id, l.order_id, l.plu, l.qty, l.dorder_ordertxt, l.pdisc, l.price,
       l.dorder_upref, r.branch_id, l.dorder_receiveon, r.transaction_number, r.micros_transaction_number,
       r.stdetail_qty,
       CASE WHEN l.dorder_upref <> '' AND l.price = 0 THEN 0.0 ELSE r.stdetail_net_price END AS stdetail_net_price,
       r.sbu, r.year, r.month, r.day, r.dayname, r.week
FROM lwt l JOIN r ON l.transaction_number IS NOT DISTINCT FROM r.transaction_number
  AND l.plu IS NOT DISTINCT FROM r.plu AND l.qty IS NOT DISTINCT FROM r.stdetail_qty
"""

DETAIL_TICKET_LINES_SQL = f"""
WITH d AS (SELECT *, CAST(1 AS BIGINT) AS sbu FROM ({LOAD_SALES_DETAILS_SQL})),
{CALENDAR_CTE},
{SHORT_CAL_CTE},
{TIMELINE_CTE},
tk AS (SELECT *, TRUE AS hit FROM ({LOAD_TICKETS_SQL})),
ol AS ({LOAD_ORDER_LINES_SQL}),
j1 AS (SELECT d.*, c.year, c.month, c.day, c.dayname, c.week, c.branch_id
       FROM d LEFT JOIN scal c ON d.transaction_number IS NOT DISTINCT FROM c.transaction_number),
j2 AS (SELECT j1.*, o.dtype, o.timetrans, o.datetime_trans, o.type_trans
       FROM j1 LEFT JOIN otl o ON j1.transaction_number IS NOT DISTINCT FROM o.transaction_number),
j3 AS (
  SELECT j2.* REPLACE (
           CASE WHEN t.hit THEN t.micros_transaction_number ELSE j2.micros_transaction_number END AS micros_transaction_number,
           CASE WHEN t.hit THEN t.branch_id ELSE j2.branch_id END AS branch_id),
         t.sales_date, t.cash_register_id, t.order_id
  FROM j2 LEFT JOIN tk t ON j2.transaction_number IS NOT DISTINCT FROM t.transaction_number
),
j4 AS (
  SELECT j3.* REPLACE (CASE WHEN l.sales_date IS NOT NULL OR l.plu IS NOT NULL THEN l.plu ELSE j3.plu END AS plu),
         l.dorder_ordertxt, l.pdisc, l.price, l.dorder_upref, l.dorder_receiveon
  FROM j3 LEFT JOIN (SELECT *, TRUE AS hit FROM ol) l
    ON j3.branch_id IS NOT DISTINCT FROM l.branch_id AND j3.sales_date IS NOT DISTINCT FROM l.sales_date
   AND j3.cash_register_id IS NOT DISTINCT FROM l.cash_register_id AND j3.order_id IS NOT DISTINCT FROM l.order_id
)
SELECT {DETAIL_COLUMNS}, micros_transaction_number, sbu, year, month, day, dayname, week, branch_id, dtype,
       timetrans, datetime_trans, type_trans, sales_date, cash_register_id, order_id, dorder_ordertxt, pdisc, price,
       dorder_upref, dorder_receiveon
FROM j4
"""

TICKET_LINES_NODEDUP_CTE = TICKET_LINES_CTE.replace("SELECT DISTINCT t.sales_date", "SELECT t.sales_date")
TIMELINE_NODEDUP_CTE = TIMELINE_CTE.replace("SELECT DISTINCT m.transaction_number", "SELECT m.transaction_number")

PAID_FACT_SQL = f"""
WITH pwt AS ({PAYMENTS_WITH_TYPE_SQL}),
{TICKET_LINES_NODEDUP_CTE},
{TIMELINE_NODEDUP_CTE},
j1 AS (SELECT p.*, x.sales_date, x.cash_register_id, x.order_id, x.branch_id, x.micros_transaction_number, x.plu,
              x.dorder_ordertxt, x.pdisc, x.price, x.dorder_upref, x.dorder_receiveon
       FROM pwt p LEFT JOIN tl x ON p.transaction_number IS NOT DISTINCT FROM x.transaction_number)
SELECT j1.* REPLACE (CASE WHEN o.hit THEN o.sales_date ELSE j1.sales_date END AS sales_date),
       o.dtype, o.timetrans, o.datetime_trans, o.type_trans
FROM j1 LEFT JOIN (SELECT *, TRUE AS hit FROM otl) o ON j1.transaction_number IS NOT DISTINCT FROM o.transaction_number
"""

PAID_DETAIL_FACT_SQL = f"""
WITH pwt AS ({PAYMENTS_WITH_TYPE_SQL}),
d AS ({LOAD_SALES_DETAILS_SQL}),
{TICKET_LINES_NODEDUP_CTE},
{TIMELINE_NODEDUP_CTE},
j1 AS (SELECT p.*, d.* EXCLUDE (transaction_number)
       FROM pwt p LEFT JOIN d ON p.transaction_number IS NOT DISTINCT FROM d.transaction_number
       WHERE p.paid_paid_amount <> 0 OR p.paid_types IS NULL),
j2 AS (
  SELECT j1.* REPLACE (
           CASE WHEN x.hit THEN x.plu ELSE j1.plu END AS plu,
           CASE WHEN x.hit THEN x.micros_transaction_number ELSE j1.micros_transaction_number END AS micros_transaction_number),
         x.sales_date, x.cash_register_id, x.order_id, x.branch_id, x.dorder_ordertxt, x.pdisc, x.price,
         x.dorder_upref, x.dorder_receiveon
  FROM j1 LEFT JOIN (SELECT *, TRUE AS hit FROM tl) x ON j1.transaction_number IS NOT DISTINCT FROM x.transaction_number
)
SELECT j2.* REPLACE (CASE WHEN o.hit THEN o.sales_date ELSE j2.sales_date END AS sales_date),
       o.dtype, o.timetrans, o.datetime_trans, o.type_trans
FROM j2 LEFT JOIN (SELECT *, TRUE AS hit FROM otl) o ON j2.transaction_number IS NOT DISTINCT FROM o.transaction_number
"""

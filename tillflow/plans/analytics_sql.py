"""Reference SQL (DuckDB) for the keyed header table and the analytics queries."""

from __future__ import annotations

from tillflow.plans.pos_sql import (
    DETAIL_SELECT,
    HEADER_SELECT,
    LOAD_ITEM_MASTER_SQL,
    LOAD_ORDER_LINES_SQL,
    LOAD_PART_DISCOUNTS_SQL,
    LOAD_PAYMENT_TYPES_SQL,
    LOAD_PAYMENTS_SQL,
    LOAD_SALES_DETAILS_SQL,
    LOAD_TICKETS_SQL,
    LOAD_TYPE_MICROS_SQL,
    pos_date,
    strip,
)

HEADER_REST = (
    "st_cashier_id, st_customer_id, st_spending_program_id, st_transaction_date, st_transaction_year, "
    "st_transaction_month, st_transaction_day, st_transaction_dayname, st_transaction_week, "
    "st_total_discount, st_branch_id, st_cash_register_id, st_tax, st_flag_return, st_register_return, "
    "st_trans_date_return, st_trans_num_return, st_trans_time, st_store_type"
)

HEADER_BATCHES_CTE = f"""
hb AS ({HEADER_SELECT}, CAST(strptime(substr(source_file, 13, 8), '%Y%m%d') AS DATE) AS batch_date
        FROM sales_transactions)"""

WINNER_FIRST = ", ".join(
    c.strip() + " DESC" for c in f"batch_date, st_receiveon, st_net_price, st_total_paid, {HEADER_REST}".split(",")
)

LATEST_CTE = f"""{HEADER_BATCHES_CTE},
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_number
      ORDER BY {WINNER_FIRST}) AS rn
    FROM hb) WHERE rn = 1
)"""

UPSERT_LATEST_HEADERS_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def padded(c: str) -> str:
    s = f"CAST({c} AS VARCHAR)"
    return f"CASE WHEN length({s}) >= 3 THEN {s} ELSE lpad({s}, 3, '0') END"


def txn_day(c: str) -> str:
    part = f"split_part({c}, '-', 2)"
    return f"CASE WHEN regexp_full_match({part}, '[0-9]{{8}}') THEN CAST(try_strptime({part}, '%d%m%Y') AS DATE) END"


DISTINCT_DETAILS_CTE = f"""
dd AS ({DETAIL_SELECT} FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM sales_transaction_details))"""

BRANCH_DAILY_SALES_SQL = f"""
WITH {LATEST_CTE}
SELECT {padded('st_branch_id')} AS branch_id, st_transaction_date AS sales_date,
       count(*) FILTER (WHERE st_flag_return = 0) AS transactions,
       count(*) FILTER (WHERE st_flag_return = 1) AS return_transactions,
       sum(st_net_price) AS net_sales, sum(st_total_discount) AS total_discount
FROM latest GROUP BY 1, 2
"""

HOURLY_TRANSACTIONS_SQL = f"""
WITH {LATEST_CTE}
SELECT {padded('st_branch_id')} AS branch_id, CAST(substr(st_trans_time, 1, 2) AS BIGINT) AS hour,
       count(*) FILTER (WHERE st_flag_return = 0) AS transactions, sum(st_net_price) AS net_sales
FROM latest GROUP BY 1, 2
"""

WEEKLY_CHAIN_SALES_SQL = f"""
WITH {LATEST_CTE}
SELECT st_transaction_year, st_transaction_week, count(*) FILTER (WHERE st_flag_return = 0) AS transactions,
       sum(st_net_price) AS net_sales, min(st_transaction_date) AS first_date, max(st_transaction_date) AS last_date
FROM latest GROUP BY 1, 2
"""

CUSTOMER_VISIT_SUMMARY_SQL = f"""
WITH {LATEST_CTE}
SELECT st_customer_id, count(*) AS visits, count(DISTINCT st_branch_id) AS branches,
       min(st_transaction_date) AS first_visit, max(st_transaction_date) AS last_visit, sum(st_net_price) AS net_spend
FROM latest WHERE st_customer_id <> '' AND st_flag_return = 0 GROUP BY 1
"""

MEMBER_RETENTION_COHORTS_SQL = f"""
WITH {LATEST_CTE},
v AS (SELECT st_customer_id AS c, CAST(date_trunc('week', st_transaction_date) AS DATE) AS week, st_net_price AS p
      FROM latest WHERE st_customer_id <> '' AND st_flag_return = 0),
m AS (SELECT c, min(week) AS cohort_week FROM v GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS members FROM m GROUP BY 1),
grid AS (SELECT cohort_week, members, unnest(range(0, (SELECT max(week) FROM v) - cohort_week + 1, 7)) // 7 AS weeks_after
         FROM n)
SELECT g.cohort_week, g.weeks_after, g.members, count(DISTINCT v.c) AS active_members, count(v.c) AS visits,
       coalesce(sum(v.p), 0) AS net_spend, count(DISTINCT v.c) / g.members AS retention
FROM grid g LEFT JOIN (v JOIN m USING (c)) ON m.cohort_week = g.cohort_week AND v.week = g.cohort_week + CAST(7 * g.weeks_after AS INT)
GROUP BY 1, 2, 3
"""

# The keyed table as it stood after every batch, rebuilt from scratch for each.
SALES_RESTATEMENTS_SQL = f"""
WITH {HEADER_BATCHES_CTE},
d AS (SELECT DISTINCT batch_date AS after FROM hb),
held AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY after, transaction_number ORDER BY {WINNER_FIRST}) AS rn
  FROM d JOIN hb ON batch_date <= after) WHERE rn = 1),
f AS (SELECT {padded('st_branch_id')} AS branch_id, st_transaction_date AS sales_date, after,
             count(*) FILTER (WHERE st_flag_return = 0) AS t, round(sum(st_net_price), 2) AS s
      FROM held GROUP BY 1, 2, 3),
g AS (SELECT p.*, d.after, coalesce(t, 0) AS t, coalesce(s, 0) AS s
      FROM (SELECT branch_id, sales_date, min(after) AS born FROM f GROUP BY 1, 2) p
      JOIN d ON d.after >= born LEFT JOIN f USING (branch_id, sales_date, after)),
c AS (SELECT *, lag(t) OVER w AS t0, lag(s) OVER w AS s0 FROM g
      WINDOW w AS (PARTITION BY branch_id, sales_date ORDER BY after))
SELECT branch_id, sales_date, after AS batch_date, row_number() OVER w - 1 AS revision, t AS transactions,
       s AS net_sales, s - lag(s) OVER w AS net_change
FROM c WHERE t0 IS NULL OR t <> t0 OR s <> s0
WINDOW w AS (PARTITION BY branch_id, sales_date ORDER BY after)
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {LATEST_CTE}
SELECT st_transaction_date AS transaction_date, CAST(st_receiveon - st_transaction_date AS BIGINT) AS lag_days,
       count(transaction_number) AS transactions
FROM latest GROUP BY 1, 2
"""

ITEM_DAILY_SALES_SQL = f"""
WITH {DISTINCT_DETAILS_CTE}
SELECT plu, {txn_day('transaction_number')} AS sales_day, count(*) AS lines, sum(stdetail_qty) AS quantity,
       sum(stdetail_net_price) AS net_sales
FROM dd WHERE {txn_day('transaction_number')} IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_MIX_DAILY_SQL = f"""
WITH p AS ({LOAD_PAYMENTS_SQL.replace('FROM paid', 'FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM paid)')}),
pt AS ({LOAD_PAYMENT_TYPES_SQL})
SELECT {txn_day('p.transaction_number')} AS sales_day, pt.paid_types, count(*) AS payments,
       sum(p.paid_paid_amount) AS amount
FROM p LEFT JOIN pt ON p.payment_types = pt.payment_types
WHERE {txn_day('p.transaction_number')} IS NOT NULL GROUP BY 1, 2
"""

ORDER_TYPE_MIX_DAILY_SQL = f"""
SELECT sales_date, dtype, count(DISTINCT transaction_number) AS transactions
FROM ({LOAD_TYPE_MICROS_SQL}) GROUP BY 1, 2
"""

TOP_ITEMS_PER_BRANCH_SQL = f"""
WITH {DISTINCT_DETAILS_CTE},
q AS (SELECT substr(transaction_number, 1, 3) AS branch_id, plu, sum(stdetail_qty) AS quantity
      FROM dd WHERE plu <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY quantity DESC, plu ASC) AS rank FROM q)
SELECT branch_id, CAST(rank AS BIGINT) AS rank, plu, quantity FROM r WHERE rank <= 10
"""

DISCOUNT_USAGE_DAILY_SQL = f"""
WITH pd AS (SELECT DISTINCT * FROM ({LOAD_PART_DISCOUNTS_SQL}))
SELECT branch_id, disc_time, count(*) FILTER (WHERE flag_void = 0) AS discounted_lines,
       count(*) FILTER (WHERE flag_void <> 0) AS voided_lines,
       count(DISTINCT transaction_number) FILTER (WHERE flag_void = 0) AS transactions
FROM pd GROUP BY 1, 2
"""

BASKET_PAIRS_SQL = f"""
WITH {DISTINCT_DETAILS_CTE},
b AS (SELECT DISTINCT transaction_number, plu FROM dd WHERE stdetail_qty > 0 AND plu <> ''),
p AS (SELECT a.plu AS plu_a, c.plu AS plu_b, count(*) AS transactions
      FROM b a JOIN b c ON a.transaction_number = c.transaction_number AND a.plu < c.plu GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, plu_a, plu_b) AS BIGINT) AS rank, plu_a, plu_b, transactions
FROM p ORDER BY transactions DESC, plu_a, plu_b LIMIT 100
"""

UNKNOWN_BRANCH_HEADERS_SQL = f"""
SELECT st_branch_id, count(DISTINCT transaction_number) AS transactions,
       min({pos_date('st_transaction_date')}) AS first_date, max({pos_date('st_transaction_date')}) AS last_date
FROM sales_transactions
WHERE st_branch_id NOT IN (SELECT {strip('branch_id')} FROM branches)
GROUP BY 1
"""

UNMATCHED_DETAIL_PLU_SQL = f"""
WITH d AS ({LOAD_SALES_DETAILS_SQL}), i AS ({LOAD_ITEM_MASTER_SQL})
SELECT plu, count(*) AS detail_lines, sum(stdetail_net_price) AS net_sales
FROM d WHERE plu NOT IN (SELECT plu FROM i) GROUP BY 1
"""

UNKNOWN_PAYMENT_TYPES_SQL = f"""
WITH p AS ({LOAD_PAYMENTS_SQL}), pt AS ({LOAD_PAYMENT_TYPES_SQL})
SELECT p.payment_types, CASE WHEN pt.payment_types IS NULL THEN 'unknown' ELSE 'blank_type' END AS status,
       count(*) AS payments, sum(p.paid_paid_amount) AS amount
FROM p LEFT JOIN pt ON p.payment_types = pt.payment_types
WHERE pt.payment_types IS NULL OR pt.paid_types = ''
GROUP BY 1, 2
"""

TICKET_LINE_RECONCILIATION_SQL = f"""
WITH t AS (SELECT branch_id, sales_date, cash_register_id, order_id, count(*) AS n FROM ({LOAD_TICKETS_SQL}) GROUP BY ALL),
l AS (SELECT branch_id, sales_date, cash_register_id, order_id, count(*) AS n FROM ({LOAD_ORDER_LINES_SQL}) GROUP BY ALL)
SELECT coalesce(t.branch_id, l.branch_id) AS branch_id, coalesce(t.sales_date, l.sales_date) AS sales_date,
       coalesce(t.cash_register_id, l.cash_register_id) AS cash_register_id, coalesce(t.order_id, l.order_id) AS order_id,
       coalesce(t.n, 0) AS ticket_rows, coalesce(l.n, 0) AS line_rows
FROM t FULL JOIN l ON t.branch_id = l.branch_id AND t.sales_date = l.sales_date
  AND t.cash_register_id = l.cash_register_id AND t.order_id = l.order_id
"""

ORPHAN_ORDER_LINES_SQL = f"""
WITH l AS ({LOAD_ORDER_LINES_SQL}), t AS ({LOAD_TICKETS_SQL})
SELECT * FROM l WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.branch_id = l.branch_id AND t.sales_date = l.sales_date
    AND t.cash_register_id = l.cash_register_id AND t.order_id = l.order_id)
"""

TRANSACTION_RECONCILIATION_SQL = f"""
WITH {LATEST_CTE}, {DISTINCT_DETAILS_CTE},
p AS ({LOAD_PAYMENTS_SQL.replace('FROM paid', 'FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM paid)')}),
keys AS (SELECT transaction_number FROM latest UNION SELECT transaction_number FROM dd
         UNION SELECT transaction_number FROM p),
d AS (SELECT transaction_number, count(*) AS n, sum(stdetail_net_price) AS s FROM dd GROUP BY 1),
ps AS (SELECT transaction_number, sum(paid_paid_amount) AS s FROM p GROUP BY 1)
SELECT k.transaction_number, h.st_net_price AS header_net_price, coalesce(d.n, 0) AS detail_lines,
       d.s AS detail_net_sum, ps.s AS payment_sum, h.st_net_price - d.s AS net_difference
FROM keys k LEFT JOIN latest h USING (transaction_number) LEFT JOIN d USING (transaction_number)
LEFT JOIN ps USING (transaction_number)
"""

RESENT_HEADERS_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM (SELECT * EXCLUDE (source_file) FROM sales_transactions) GROUP BY ALL),
pv AS (SELECT transaction_number, sum(c) AS rows, count(*) AS variants FROM v GROUP BY 1),
f AS (SELECT transaction_number, count(DISTINCT source_file) AS files FROM sales_transactions GROUP BY 1)
SELECT pv.transaction_number, CAST(pv.rows AS BIGINT) AS rows, f.files, pv.variants
FROM pv JOIN f USING (transaction_number) WHERE pv.rows > 1
"""

POS_EXTRACTS = [
    "branches", "payment_types", "item_master", "sales_transactions", "sales_transaction_details",
    "daily_table", "daily_order", "paid", "part_disc", "transaction_type_micros", "transaction_type_time",
]

DUPLICATE_AUDIT_EXTRACTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_records,
       count(*) FILTER (WHERE n > 1) AS repeated_records
FROM (SELECT *, count(*) AS n FROM (SELECT * EXCLUDE (source_file) FROM {t}) GROUP BY ALL)"""
    for t in POS_EXTRACTS
)

APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = f"""
SELECT st_branch_id AS branch_id, {pos_date('st_transaction_date')} AS sales_date,
       CAST(count(DISTINCT {strip('st_customer_id')}) AS DOUBLE) AS customers_estimate
FROM sales_transactions WHERE {strip('st_customer_id')} <> '' GROUP BY 1, 2
"""

ITEM_MASTER_CONFLICTS_SQL = f"""
WITH i AS (SELECT {strip('plu')} AS plu, {strip('branch_id')} AS branch_id, item_burui,
                  {strip('item_article_code')} AS item_article_code,
                  replace(item_long_description, chr(65533), '') AS item_long_description
           FROM item_master)
SELECT plu, count(*) AS rows, count(DISTINCT branch_id) AS branches, count(DISTINCT item_burui) AS categories,
       count(DISTINCT item_article_code) AS article_codes, count(DISTINCT item_long_description) AS descriptions
FROM i WHERE plu <> '' GROUP BY plu
HAVING count(DISTINCT item_burui) > 1 OR count(DISTINCT item_article_code) > 1
    OR count(DISTINCT item_long_description) > 1
"""

"""Reference SQL (DuckDB) for the audits between extracts and the branch queries."""

from __future__ import annotations

from tillflow.plans.analytics_sql import DISTINCT_DETAILS_CTE, LATEST_CTE, padded
from tillflow.plans.pos_sql import LOAD_PART_DISCOUNTS_SQL, LOAD_TYPE_MICROS_SQL, LOAD_TYPE_TIME_SQL

ORDER_TYPES_RESOLVED_SQL = f"""
WITH given AS (
  SELECT transaction_number, nullif(dtype, '') AS t, 'micros' AS source FROM ({LOAD_TYPE_MICROS_SQL})
  UNION ALL SELECT transaction_number, nullif(type_trans, ''), 'time' FROM ({LOAD_TYPE_TIME_SQL}))
SELECT transaction_number,
       coalesce(min(t) FILTER (WHERE source = 'micros'), min(t) FILTER (WHERE source = 'time')) AS order_type,
       min(t) FILTER (WHERE source = 'micros') AS micros_type, min(t) FILTER (WHERE source = 'time') AS time_type,
       count(DISTINCT t) > 1 AS conflict
FROM given WHERE transaction_number <> '' GROUP BY 1
"""

DISCOUNT_AUDIT_SQL = f"""
WITH {DISTINCT_DETAILS_CTE}, pd AS (SELECT DISTINCT * FROM ({LOAD_PART_DISCOUNTS_SQL}))
SELECT pd.transaction_number, pd.plu, pd.branch_id, pd.disc_time, pd.flag_void, stdetail_seq, stdetail_net_price,
       stdetail_discount_amount + stdetail_extradisc_amt AS line_discount,
       CASE WHEN dd.transaction_number IS NULL THEN 'no_line' WHEN line_discount = 0 THEN 'no_effect' ELSE 'discounted' END AS status
FROM pd LEFT JOIN dd ON dd.transaction_number = pd.transaction_number AND dd.plu = pd.plu
                    AND substr(dd.transaction_number, 1, 3) = pd.branch_id
"""

CASHIER_SESSIONS_SQL = f"""
WITH {LATEST_CTE},
sale AS (SELECT st_cashier_id, {padded('st_branch_id')} AS branch_id, st_flag_return, st_net_price,
                CAST(st_transaction_date || ' ' || st_trans_time AS TIMESTAMP) AS sold_at FROM latest),
spell AS (
  SELECT *, sum(CAST(is_first AS INT)) OVER (PARTITION BY st_cashier_id, branch_id ORDER BY sold_at) AS n FROM (
    SELECT *, coalesce(sold_at - lag(sold_at) OVER (PARTITION BY st_cashier_id, branch_id ORDER BY sold_at) > INTERVAL 2 HOUR, true) AS is_first
    FROM sale))
SELECT st_cashier_id, branch_id, min(sold_at) AS started, max(sold_at) AS ended,
       count(*) FILTER (WHERE st_flag_return = 0) AS transactions, count(*) FILTER (WHERE st_flag_return = 1) AS returns,
       sum(st_net_price) AS net_sales
FROM spell GROUP BY st_cashier_id, branch_id, n
"""

BRANCH_MEMBER_OVERLAP_SQL = f"""
WITH {LATEST_CTE},
member AS (SELECT DISTINCT {padded('st_branch_id')} AS branch, st_customer_id AS id FROM latest WHERE st_customer_id <> '' AND st_flag_return = 0),
size AS (SELECT branch, count(*) AS members FROM member GROUP BY 1),
both_ AS (SELECT a.branch AS a, b.branch AS b, count(*) AS shared FROM member a JOIN member b ON a.id = b.id AND a.branch < b.branch GROUP BY 1, 2)
SELECT x.branch AS branch_a, y.branch AS branch_b, CAST(x.members AS DOUBLE) AS members_a, CAST(y.members AS DOUBLE) AS members_b,
       CAST(coalesce(shared, 0) AS DOUBLE) AS shared_members,
       coalesce(shared, 0) / (x.members + y.members - coalesce(shared, 0)) AS overlap
FROM size x JOIN size y ON x.branch < y.branch LEFT JOIN both_ ON a = x.branch AND b = y.branch
"""

"""Reference SQL (DuckDB) for the POS loaders, over the raw extract tables.

Each constant states what one loader returns, independently of the Spark
code; the tests compare the two on the same tables.
"""

from __future__ import annotations

# Python's white space characters (see ``tillflow.functions.columns``), as a
# DuckDB string expression.
WS = "||".join(
    f"chr({n})"
    for n in [32, 9, 10, 11, 12, 13, 28, 29, 30, 31, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196,
              8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]
)


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def pos_date(c: str) -> str:
    return f"CAST(strptime(substr({c}, 1, 19), '%Y/%m/%d %H:%M:%S') AS DATE)"


def pos_ts(c: str) -> str:
    return f"CAST(strptime(substr({c}, 1, 26), '%Y/%m/%d %H:%M:%S.%f') AS TIMESTAMP)"


def calendar(d: str, prefix: str, week: str = "week") -> str:
    return (
        f"CAST(year({d}) AS VARCHAR) AS {prefix}year, CAST(month({d}) AS VARCHAR) AS {prefix}month, "
        f"CAST(day({d}) AS VARCHAR) AS {prefix}day, strftime({d}, '%A') AS {prefix}dayname, "
        f"strftime({d}, '%W') AS {prefix}{week}"
    )


LOAD_BRANCHES_SQL = f"""
SELECT {strip('branch_id')} AS branch_id, {strip('branch_sap')} AS branch_sap,
       {strip('branch_name')} AS branch_name, CAST({strip('branch_profile')} AS BIGINT) AS branch_profile
FROM branches
"""

LOAD_PAYMENT_TYPES_SQL = f"""
SELECT CAST({strip('payment_types')} AS BIGINT) AS payment_types,
       {strip('description')} AS paid_payment_description, {strip('types')} AS paid_types,
       {strip('card_code')} AS card_code
FROM payment_types
"""

LOAD_ITEM_MASTER_SQL = f"""
SELECT {strip('plu')} AS plu, item_burui, {strip('item_article_code')} AS item_article_code,
       replace(item_long_description, chr(65533), '') AS item_long_description
FROM item_master
"""

HEADER_SELECT = f"""
SELECT transaction_number, CAST(st_cashier_id AS BIGINT) AS st_cashier_id,
       {strip('st_customer_id')} AS st_customer_id, {strip('st_spending_program_id')} AS st_spending_program_id,
       {pos_date('st_transaction_date')} AS st_transaction_date,
       {calendar(pos_date('st_transaction_date'), 'st_transaction_')},
       CAST(st_total_discount AS DOUBLE) AS st_total_discount, CAST(st_branch_id AS BIGINT) AS st_branch_id,
       CAST(st_cash_register_id AS BIGINT) AS st_cash_register_id, CAST(st_total_paid AS DOUBLE) AS st_total_paid,
       CAST(st_net_price AS DOUBLE) AS st_net_price, CAST(st_tax AS DOUBLE) AS st_tax,
       CAST(st_flag_return AS BIGINT) AS st_flag_return, CAST(st_register_return AS BIGINT) AS st_register_return,
       {pos_date('st_trans_date_return')} AS st_trans_date_return, {strip('st_trans_num_return')} AS st_trans_num_return,
       {strip('st_trans_time')} AS st_trans_time, {strip('st_store_type')} AS st_store_type,
       {pos_date('st_receiveon')} AS st_receiveon
"""

LOAD_SALES_TRANSACTIONS_SQL = HEADER_SELECT + "FROM sales_transactions"

DETAIL_SELECT = f"""
SELECT transaction_number, CAST(stdetail_seq AS BIGINT) AS stdetail_seq, {strip('plu')} AS plu,
       stdetail_item_description, CAST(stdetail_price AS DOUBLE) AS stdetail_price,
       CAST(stdetail_qty AS DOUBLE) AS stdetail_qty, CAST(stdetail_amount AS DOUBLE) AS stdetail_amount,
       CAST(stdetail_discount_percentage AS DOUBLE) AS stdetail_discount_percentage,
       CAST(stdetail_discount_amount AS DOUBLE) AS stdetail_discount_amount,
       CAST(stdetail_extradisc_pct AS DOUBLE) AS stdetail_extradisc_pct,
       CAST(stdetail_extradisc_amt AS DOUBLE) AS stdetail_extradisc_amt,
       CAST(stdetail_net_price AS DOUBLE) AS stdetail_net_price,
       CAST(stdetail_point_received AS BIGINT) AS stdetail_point_received,
       CAST(stdetail_flag_void AS BIGINT) AS stdetail_flag_void,
       CAST(stdetail_flag_status AS BIGINT) AS stdetail_flag_status,
       CAST(stdetail_flag_paket_discount AS BIGINT) AS stdetail_flag_paket_discount,
       stdetail_upsizeto, micros_transaction_number
"""

LOAD_SALES_DETAILS_SQL = DETAIL_SELECT + "FROM sales_transaction_details"

TICKET_SELECT = f"""
SELECT {pos_date('sales_date')} AS sales_date, cash_register_id, CAST(order_id AS BIGINT) AS order_id,
       transaction_number, branch_id, micros_transaction_number
"""

LOAD_TICKETS_SQL = TICKET_SELECT + "FROM daily_table"

LOAD_ORDER_LINES_SQL = f"""
SELECT {pos_date('sales_date')} AS sales_date, cash_register_id, CAST(order_id AS BIGINT) AS order_id,
       {strip('plu')} AS plu, dorder_ordertxt, CAST(pdisc AS BIGINT) AS pdisc, CAST(price AS DOUBLE) AS price,
       {strip('dorder_upref')} AS dorder_upref, branch_id, {pos_date('dorder_receiveon')} AS dorder_receiveon
FROM daily_order
"""

LOAD_PAYMENTS_SQL = """
SELECT transaction_number, CAST(payment_types AS BIGINT) AS payment_types,
       CAST(paid_paid_amount AS DOUBLE) AS paid_paid_amount
FROM paid
"""

LOAD_PART_DISCOUNTS_SQL = f"""
SELECT {strip('transaction_number')} AS transaction_number, {pos_date(strip('disc_time'))} AS disc_time,
       {strip('plu')} AS plu, CAST({strip('flag_void')} AS BIGINT) AS flag_void,
       {pos_ts(strip('copy_date'))} AS copy_date, strftime({pos_ts(strip('copy_date'))}, '%H:%M:%S') AS copy_date_time,
       {strip('branch_id')} AS branch_id, {pos_date(strip('transaction_date'))} AS transaction_date,
       TRUE AS part_disc
FROM part_disc
"""

TYPE_MICROS_ALL_SQL = f"""
SELECT {strip('transaction_number')} AS transaction_number, {strip('dtype')} AS dtype,
       CAST(strptime({strip('sales_date')}, '%Y-%m-%d') AS DATE) AS sales_date
FROM transaction_type_micros
"""

LOAD_TYPE_MICROS_SQL = f"""
SELECT * FROM ({TYPE_MICROS_ALL_SQL}) WHERE transaction_number <> ''
"""

_TT = f"CAST(strptime({strip('date')} || ' ' || substr({strip('timetrans')}, 1, 15), '%Y-%m-%d %H:%M:%S.%f') AS TIMESTAMP)"

LOAD_TYPE_TIME_SQL = f"""
SELECT {strip('transaction_number')} AS transaction_number,
       CASE WHEN strftime({_TT}, '%f') = '000000' THEN strftime({_TT}, '%H:%M:%S')
            ELSE strftime({_TT}, '%H:%M:%S.%f') END AS timetrans,
       {_TT} AS datetime_trans, {strip('type_trans')} AS type_trans
FROM transaction_type_time
"""

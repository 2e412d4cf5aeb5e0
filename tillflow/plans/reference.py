"""Reference SQL by query name: DuckDB statements over the raw tables, used
to test the Spark queries that have a fixed, stateable result."""

from __future__ import annotations

from tillflow.plans import analytics_sql, audits_sql, facts_sql, pos_sql


def reference_sql() -> dict[str, str]:
    return {
        "load_branches": pos_sql.LOAD_BRANCHES_SQL,
        "load_payment_types": pos_sql.LOAD_PAYMENT_TYPES_SQL,
        "load_item_master": pos_sql.LOAD_ITEM_MASTER_SQL,
        "load_sales_transactions": pos_sql.LOAD_SALES_TRANSACTIONS_SQL,
        "load_sales_details": pos_sql.LOAD_SALES_DETAILS_SQL,
        "load_tickets": pos_sql.LOAD_TICKETS_SQL,
        "load_order_lines": pos_sql.LOAD_ORDER_LINES_SQL,
        "load_payments": pos_sql.LOAD_PAYMENTS_SQL,
        "load_part_discounts": pos_sql.LOAD_PART_DISCOUNTS_SQL,
        "load_type_micros": pos_sql.LOAD_TYPE_MICROS_SQL,
        "load_type_time": pos_sql.LOAD_TYPE_TIME_SQL,
        "transaction_calendar": facts_sql.TRANSACTION_CALENDAR_SQL,
        "order_type_timeline": facts_sql.ORDER_TYPE_TIMELINE_SQL,
        "ticket_order_lines": facts_sql.TICKET_ORDER_LINES_SQL,
        "ticket_order_lines_revised": facts_sql.TICKET_ORDER_LINES_REVISED_SQL,
        "order_lines_with_ticket": facts_sql.ORDER_LINES_WITH_TICKET_SQL,
        "detail_with_item": facts_sql.DETAIL_WITH_ITEM_SQL,
        "payments_with_type": facts_sql.PAYMENTS_WITH_TYPE_SQL,
        "sales_detail_fact": facts_sql.SALES_DETAIL_FACT_SQL,
        "sales_detail_fact_revised": facts_sql.SALES_DETAIL_FACT_REVISED_SQL,
        "sales_detail_fact_early_dedup": facts_sql.SALES_DETAIL_FACT_EARLY_DEDUP_SQL,
        "sales_detail_fact_price_checked": facts_sql.SALES_DETAIL_FACT_PRICE_CHECKED_SQL,
        "sales_order_fact": facts_sql.SALES_ORDER_FACT_SQL,
        "matched_order_fact": facts_sql.MATCHED_ORDER_FACT_SQL,
        "detail_ticket_lines": facts_sql.DETAIL_TICKET_LINES_SQL,
        "paid_fact": facts_sql.PAID_FACT_SQL,
        "paid_detail_fact": facts_sql.PAID_DETAIL_FACT_SQL,
        "dump_and_reload_ticket_lines": facts_sql.TICKET_ORDER_LINES_SQL,
        "upsert_latest_headers": analytics_sql.UPSERT_LATEST_HEADERS_SQL,
        "branch_daily_sales": analytics_sql.BRANCH_DAILY_SALES_SQL,
        "hourly_transactions": analytics_sql.HOURLY_TRANSACTIONS_SQL,
        "weekly_chain_sales": analytics_sql.WEEKLY_CHAIN_SALES_SQL,
        "customer_visit_summary": analytics_sql.CUSTOMER_VISIT_SUMMARY_SQL,
        "member_retention_cohorts": analytics_sql.MEMBER_RETENTION_COHORTS_SQL,
        "sales_restatements": analytics_sql.SALES_RESTATEMENTS_SQL,
        "late_arrival_profile": analytics_sql.LATE_ARRIVAL_PROFILE_SQL,
        "item_daily_sales": analytics_sql.ITEM_DAILY_SALES_SQL,
        "payment_mix_daily": analytics_sql.PAYMENT_MIX_DAILY_SQL,
        "order_type_mix_daily": analytics_sql.ORDER_TYPE_MIX_DAILY_SQL,
        "top_items_per_branch": analytics_sql.TOP_ITEMS_PER_BRANCH_SQL,
        "discount_usage_daily": analytics_sql.DISCOUNT_USAGE_DAILY_SQL,
        "basket_pairs": analytics_sql.BASKET_PAIRS_SQL,
        "unknown_branch_headers": analytics_sql.UNKNOWN_BRANCH_HEADERS_SQL,
        "unmatched_detail_plu": analytics_sql.UNMATCHED_DETAIL_PLU_SQL,
        "unknown_payment_types": analytics_sql.UNKNOWN_PAYMENT_TYPES_SQL,
        "ticket_line_reconciliation": analytics_sql.TICKET_LINE_RECONCILIATION_SQL,
        "orphan_order_lines": analytics_sql.ORPHAN_ORDER_LINES_SQL,
        "transaction_reconciliation": analytics_sql.TRANSACTION_RECONCILIATION_SQL,
        "resent_headers": analytics_sql.RESENT_HEADERS_SQL,
        "duplicate_audit_extracts": analytics_sql.DUPLICATE_AUDIT_EXTRACTS_SQL,
        "item_master_conflicts": analytics_sql.ITEM_MASTER_CONFLICTS_SQL,
        "order_types_resolved": audits_sql.ORDER_TYPES_RESOLVED_SQL,
        "discount_audit": audits_sql.DISCOUNT_AUDIT_SQL,
        "cashier_sessions": audits_sql.CASHIER_SESSIONS_SQL,
        "branch_member_overlap": audits_sql.BRANCH_MEMBER_OVERLAP_SQL,
    }

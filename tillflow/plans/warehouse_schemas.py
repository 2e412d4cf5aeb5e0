"""Declared columns of the warehouse tables, by table name."""

from __future__ import annotations

WAREHOUSE_SCHEMAS: dict[str, str] = {
    "load_branches": """
        branch_id string, branch_sap string, branch_name string, branch_profile bigint
    """,
    "load_payment_types": """
        payment_types bigint, paid_payment_description string, paid_types string, card_code string
    """,
    "load_item_master": """
        plu string, item_burui string, item_article_code string, item_long_description string
    """,
    "load_sales_transactions": """
        transaction_number string, st_cashier_id bigint, st_customer_id string, st_spending_program_id
        string, st_transaction_date date, st_transaction_year string, st_transaction_month string,
        st_transaction_day string, st_transaction_dayname string, st_transaction_week string,
        st_total_discount double, st_branch_id bigint, st_cash_register_id bigint, st_total_paid double,
        st_net_price double, st_tax double, st_flag_return bigint, st_register_return bigint,
        st_trans_date_return date, st_trans_num_return string, st_trans_time string, st_store_type string,
        st_receiveon date
    """,
    "report_tenders_daily": """
        tender_type string, total double, percent_of_total double, count bigint, average double, date date,
        date_year string, date_month string, date_day string, date_dayname string, date_weeks string
    """,
    "report_discounts_daily": """
        discount_type string, percent bigint, total bigint, percent_of_total bigint, count bigint, average
        double, date date, date_year string, date_month string, date_day string, date_dayname string,
        date_weeks string
    """,
    "report_store_kpis": """
        store_code string, location string, net_sales bigint, prep_cost bigint, labor_cost double, margin
        bigint, fc_percent bigint, lc_percent bigint, checks bigint, per_check double, voids bigint, date
        date, date_year string, date_month string, date_day string, date_dayname string, date_weeks string
    """,
    "report_order_type_sales": """
        location_name string, location_reference string, order_type_name string, sales_net_VAT_after_disc
        bigint, store_code string, date date, date_year string, date_month string, date_day string,
        date_dayname string, date_weeks string
    """,
    "report_takeaway_fee": """
        discount_total bigint, family_group_name string, gross_sales_after_disc bigint, location_name
        string, location_reference bigint, menu_item_name string, order_type_name string, sales_count
        bigint, sales_total bigint, store_code string, date date, date_year string, date_month string,
        date_day string, date_dayname string, date_weeks string
    """,
    "report_sales_mix": """
        item string, family_group string, major_group string, gross_sales bigint, item_discounts bigint,
        sales_less_item_disc bigint, percent_sales double, qty_sold bigint, percent_qty_sold double,
        average_price double, date date, date_year string, date_month string, date_day string, date_dayname
        string, date_weeks string
    """,
    "report_store_budget": """
        store_code string, store string, date_opened date, date_year string, date_month string, date_day
        string, date_dayname string, date_weeks string, sqm double, type_store string, location string,
        store_status string, year bigint, month bigint, sales double, days bigint, adt bigint, at bigint,
        transaction bigint
    """,
    "report_store_forecast": """
        site string, store string, city string, type_of_store string, om string, dm string, total_days
        bigint, sales bigint, trx bigint, adt bigint, at bigint, month string, year bigint
    """,
    "report_store_directory": """
        site_code string, store_name string, city string, type string, region_no string, region_name string,
        district_no string, district_name string, address string, telephone string, email string, id_sm
        string, store_manager string, sm_hp_number string, operational_hours_store_for_dine_in string,
        operational_hours_store_for_take_away string, community_store string, drive_thru string, reserve
        string, nitro string, coffee_forward string, delivery_store string, ice_cream string, fizzio string,
        mpos string, masterclass string, digital_menu_board string, two_mastrena_eoc string, cashless
        string, esb string, shopee_food string, opening_date date, opening_date_year string,
        opening_date_month string, opening_date_day string, opening_date_dayname string, opening_date_weeks
        string
    """,
    "sales_detail_fact": """
        transaction_number string, stdetail_seq bigint, plu string, stdetail_item_description string,
        stdetail_price double, stdetail_qty double, stdetail_amount double, stdetail_discount_percentage
        double, stdetail_discount_amount double, stdetail_extradisc_pct double, stdetail_extradisc_amt
        double, stdetail_net_price double, stdetail_point_received bigint, stdetail_flag_void bigint,
        stdetail_flag_status bigint, stdetail_flag_paket_discount bigint, stdetail_upsizeto string,
        micros_transaction_number string, part_disc boolean, st_transaction_date date, st_year string,
        st_month string, st_day string, st_dayname string, st_week string, branch_id string, sales_date
        date, cash_register_id string, order_id bigint, dorder_ordertxt string, pdisc bigint, price double,
        dorder_upref string, dorder_receiveon date, dtype string, timetrans string, datetime_trans
        timestamp_ntz, type_trans string, disc_time date, flag_void bigint, copy_date timestamp_ntz,
        copy_date_time string, transaction_date date
    """,
    "sales_detail_fact_revised": """
        transaction_number string, stdetail_seq bigint, plu string, stdetail_item_description string,
        stdetail_price double, stdetail_qty double, stdetail_amount double, stdetail_discount_percentage
        double, stdetail_discount_amount double, stdetail_extradisc_pct double, stdetail_extradisc_amt
        double, stdetail_net_price double, stdetail_point_received bigint, stdetail_flag_void bigint,
        stdetail_flag_status bigint, stdetail_flag_paket_discount bigint, stdetail_upsizeto string,
        micros_transaction_number string, part_disc boolean, st_transaction_date date, st_year string,
        st_month string, st_day string, st_dayname string, st_week string, branch_id string, sales_date
        date, cash_register_id string, order_id bigint, receiveOn date, dorder_ordertxt string, pdisc
        bigint, dorder_upref string, dorder_receiveon date, dtype string, timetrans string, datetime_trans
        timestamp_ntz, type_trans string, disc_time date, flag_void bigint, copy_date date, copy_date_time
        string, transaction_date date
    """,
    "sales_order_fact": """
        transaction_number string, stdetail_seq bigint, plu string, stdetail_item_description string,
        stdetail_price double, stdetail_qty double, stdetail_amount double, stdetail_discount_percentage
        double, stdetail_discount_amount double, stdetail_extradisc_pct double, stdetail_extradisc_amt
        double, stdetail_net_price double, stdetail_point_received bigint, stdetail_flag_void bigint,
        stdetail_flag_status bigint, stdetail_flag_paket_discount bigint, stdetail_upsizeto string,
        micros_transaction_number string, sbu bigint, year string, month string, day string, dayname string,
        week string, branch_id string, dtype string, timetrans string, datetime_trans timestamp_ntz,
        type_trans string, sales_date date, cash_register_id string, order_id bigint, qty double,
        dorder_ordertxt string, pdisc bigint, price double, dorder_upref string, dorder_receiveon date,
        part_disc boolean, disc_time date, flag_void bigint, copy_date timestamp_ntz, copy_date_time string,
        transaction_date date
    """,
    "paid_fact": """
        transaction_number string, payment_types bigint, paid_paid_amount double, paid_payment_description
        string, paid_types string, card_code string, sales_date date, cash_register_id string, order_id
        bigint, branch_id string, micros_transaction_number string, plu string, dorder_ordertxt string,
        pdisc bigint, price double, dorder_upref string, dorder_receiveon date, dtype string, timetrans
        string, datetime_trans timestamp_ntz, type_trans string
    """,
}
# Variants of the facts above, with columns of their own behind the shared ones.
WAREHOUSE_SCHEMAS["sales_detail_fact_window"] = WAREHOUSE_SCHEMAS["sales_detail_fact"]
WAREHOUSE_SCHEMAS["sales_detail_fact_early_dedup"] = (
    WAREHOUSE_SCHEMAS["sales_detail_fact_revised"].rstrip() + ", price double, qty double"
)

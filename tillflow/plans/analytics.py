"""Sales analytics and data-quality checks over the POS extracts.

Every query is a grouping or join over whole tables, planned by Catalyst:
partial (map-side) aggregation before each shuffle, master tables broadcast
after a size check, no data gathered on the driver.

"Distinct records" means rows compared on every extract field except
``source_file``, so repeated and re-sent rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import day_of_transaction, strip
from tillflow.operators.joins import broadcast_if_small
from tillflow.operators.rows import distinct_records, duplicate_audit
from tillflow.plans import pos
from tillflow.plans.headers import latest_headers
from tillflow.sources.extracts import EXTRACT_FIELDS, read_extract


def padded_branch(c: Column) -> Column:
    """A branch number written with at least three digits ('017')."""
    s = c.cast("string")
    return F.when(F.length(s) >= 3, s).otherwise(F.lpad(s, 3, "0"))


def distinct_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos.type_sales_details(distinct_records(read_extract(spark, base_dir, "sales_transaction_details")))


def _branches(spark: SparkSession, base_dir: str) -> DataFrame:
    return broadcast_if_small(pos.load_branches(spark, base_dir))


# Data quality


def duplicate_audit_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct records and repeated records of every POS extract."""
    frames = [
        duplicate_audit(read_extract(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "*")
        for t in EXTRACT_FIELDS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def item_master_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """PLUs whose item master rows disagree on category, article code or description.

    The master lists an item once per branch row; a non-blank PLU is reported
    when its rows carry more than one distinct category (item_burui), article
    code or description (NULLs are not values), with its row count, branch
    count and the distinct count of each attribute. Distinct counts are
    partial aggregates, so a PLU listed under every branch still reaches the
    shuffle as one row per distinct value and map task."""
    items = pos.type_item_master(read_extract(spark, base_dir, "item_master"), keep=("branch_id",))
    g = items.filter(F.col("plu") != "").groupBy("plu").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("branch_id").alias("branches"),
        F.count_distinct("item_burui").alias("categories"),
        F.count_distinct("item_article_code").alias("article_codes"),
        F.count_distinct("item_long_description").alias("descriptions"),
    )
    return g.filter((F.col("categories") > 1) | (F.col("article_codes") > 1) | (F.col("descriptions") > 1))


def resent_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions with more than one header row: rows, files and distinct variants."""
    raw = read_extract(spark, base_dir, "sales_transactions")
    fields = EXTRACT_FIELDS["sales_transactions"]
    per_txn = raw.groupBy("transaction_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(F.struct(*fields)).alias("variants"),
    )
    return per_txn.filter(F.col("rows") > 1)


def unknown_branch_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch ids used by sales headers that the branch master lacks."""
    raw = read_extract(spark, base_dir, "sales_transactions")
    hdr = raw.select("st_branch_id", "transaction_number", pos.pos_date("st_transaction_date").alias("d"))
    known = _branches(spark, base_dir).select("branch_id")
    missing = hdr.join(known, hdr["st_branch_id"] == known["branch_id"], "left_anti")
    return missing.groupBy("st_branch_id").agg(
        F.count_distinct("transaction_number").alias("transactions"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


def unmatched_detail_plu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold PLUs missing from the item master, with line count and net sales."""
    details = pos.load_sales_details(spark, base_dir)
    items = broadcast_if_small(pos.load_item_master(spark, base_dir).select("plu").distinct())
    missing = details.join(items, "plu", "left_anti")
    return missing.groupBy("plu").agg(
        F.count(F.lit(1)).alias("detail_lines"), F.sum("stdetail_net_price").alias("net_sales")
    )


def unknown_payment_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment type ids missing from the master or present with a blank class."""
    pays = pos.load_payments(spark, base_dir)
    types = broadcast_if_small(pos.load_payment_types(spark, base_dir))
    j = pays.join(types.select("payment_types", "paid_types"), "payment_types", "left")
    j = j.withColumn(
        "status",
        F.when(F.col("paid_types").isNull(), F.lit("unknown")).when(F.col("paid_types") == "", F.lit("blank_type")),
    ).filter(F.col("status").isNotNull())
    return j.groupBy("payment_types", "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("paid_paid_amount").alias("amount")
    )


def ticket_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order key: ticket rows and order-line rows, either may be zero."""
    key = ["branch_id", "sales_date", "cash_register_id", "order_id"]
    t = pos.load_tickets(spark, base_dir).select(*key, F.lit(1).alias("__t"), F.lit(0).alias("__l"))
    ln = pos.load_order_lines(spark, base_dir).select(*key, F.lit(0).alias("__t"), F.lit(1).alias("__l"))
    return t.unionByName(ln).groupBy(*key).agg(
        F.sum("__t").cast("long").alias("ticket_rows"), F.sum("__l").cast("long").alias("line_rows")
    )


def orphan_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose order key matches no ticket (repeats stay)."""
    key = ["branch_id", "sales_date", "cash_register_id", "order_id"]
    lines = pos.load_order_lines(spark, base_dir)
    tickets = pos.load_tickets(spark, base_dir).select(*key)
    cond = [lines[k].eqNullSafe(tickets[k]) for k in key]
    return lines.join(tickets, cond, "left_anti")


def transaction_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction: header net price against detail lines and payments."""
    hdr = latest_headers(spark, base_dir, ["st_net_price"]).select(
        "transaction_number", F.col("st_net_price").alias("__h"),
        F.lit(None).cast("double").alias("__d"), F.lit(0).alias("__dl"), F.lit(None).cast("double").alias("__p"),
    )
    det = distinct_details(spark, base_dir).select(
        "transaction_number", F.lit(None).cast("double").alias("__h"),
        F.col("stdetail_net_price").alias("__d"), F.lit(1).alias("__dl"), F.lit(None).cast("double").alias("__p"),
    )
    pay = pos.type_payments(distinct_records(read_extract(spark, base_dir, "paid"))).select(
        "transaction_number", F.lit(None).cast("double").alias("__h"),
        F.lit(None).cast("double").alias("__d"), F.lit(0).alias("__dl"), F.col("paid_paid_amount").alias("__p"),
    )
    g = hdr.unionByName(det).unionByName(pay).groupBy("transaction_number").agg(
        F.max("__h").alias("header_net_price"),
        F.sum("__dl").cast("long").alias("detail_lines"),
        F.sum("__d").alias("detail_net_sum"),
        F.sum("__p").alias("payment_sum"),
    )
    return g.withColumn("net_difference", F.col("header_net_price") - F.col("detail_net_sum"))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per sales day and days between sale and receipt."""
    h = latest_headers(spark, base_dir, ["st_transaction_date", "st_receiveon"])
    return h.groupBy(
        F.col("st_transaction_date").alias("transaction_date"),
        F.datediff("st_receiveon", "st_transaction_date").cast("long").alias("lag_days"),
    ).agg(F.count("transaction_number").alias("transactions"))


# Sales


#: Header columns that each summary reads.
BRANCH_SALES_COLUMNS = ["st_branch_id", "st_transaction_date", "st_flag_return", "st_net_price", "st_total_discount"]
VISIT_COLUMNS = ["st_customer_id", "st_branch_id", "st_transaction_date", "st_flag_return", "st_net_price"]
WEEKLY_COLUMNS = ["st_transaction_date", "st_transaction_year", "st_transaction_week", "st_flag_return", "st_net_price"]


def branch_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales, transactions, returns and discounts per branch and sales day."""
    return branch_daily_sales_of(latest_headers(spark, base_dir, BRANCH_SALES_COLUMNS))


def branch_daily_sales_of(headers: DataFrame) -> DataFrame:
    return headers.groupBy(
        padded_branch(F.col("st_branch_id")).alias("branch_id"),
        F.col("st_transaction_date").alias("sales_date"),
    ).agg(
        F.count_if(F.col("st_flag_return") == 0).alias("transactions"),
        F.count_if(F.col("st_flag_return") == 1).alias("return_transactions"),
        F.sum("st_net_price").alias("net_sales"),
        F.sum("st_total_discount").alias("total_discount"),
    )


def item_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, lines and net sales per item and sales day."""
    d = distinct_details(spark, base_dir).withColumn("sales_day", day_of_transaction("transaction_number"))
    return d.filter(F.col("sales_day").isNotNull()).groupBy("plu", "sales_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("stdetail_qty").alias("quantity"),
        F.sum("stdetail_net_price").alias("net_sales"),
    )


def payment_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment count and amount per sales day and payment class."""
    pays = pos.type_payments(distinct_records(read_extract(spark, base_dir, "paid")))
    types = broadcast_if_small(pos.load_payment_types(spark, base_dir))
    j = pays.join(types.select("payment_types", "paid_types"), "payment_types", "left")
    j = j.withColumn("sales_day", day_of_transaction("transaction_number")).filter(F.col("sales_day").isNotNull())
    return j.groupBy("sales_day", "paid_types").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("paid_paid_amount").alias("amount")
    )


def order_type_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct transactions per sales date and order type."""
    m = pos.load_type_micros(spark, base_dir)
    return m.groupBy("sales_date", "dtype").agg(F.count_distinct("transaction_number").alias("transactions"))


def hourly_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and net sales per branch and hour of day."""
    h = latest_headers(spark, base_dir, ["st_branch_id", "st_trans_time", "st_flag_return", "st_net_price"])
    return h.groupBy(
        padded_branch(F.col("st_branch_id")).alias("branch_id"),
        F.substring("st_trans_time", 1, 2).cast("long").alias("hour"),
    ).agg(
        F.count_if(F.col("st_flag_return") == 0).alias("transactions"),
        F.sum("st_net_price").alias("net_sales"),
    )


def top_items_per_branch(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items by quantity in each branch.

    Quantities are summed per (branch, item) first, so the ranking window sees
    at most one row per item of a branch, however hot the branch is."""
    d = distinct_details(spark, base_dir).filter(F.col("plu") != "")
    q = d.groupBy(F.substring("transaction_number", 1, 3).alias("branch_id"), "plu").agg(
        F.sum("stdetail_qty").alias("quantity")
    )
    w = Window.partitionBy("branch_id").orderBy(F.col("quantity").desc(), F.col("plu").asc())
    ranked = q.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= k)
    return ranked.select("branch_id", "rank", "plu", "quantity")


def discount_usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part-discount lines, voided lines and discounted transactions per branch and day."""
    pd_ = pos.load_part_discounts(spark, base_dir).distinct()
    active = F.col("flag_void") == 0
    return pd_.groupBy("branch_id", "disc_time").agg(
        F.count_if(active).alias("discounted_lines"),
        F.count_if(F.col("flag_void") != 0).alias("voided_lines"),
        F.count_distinct(F.when(active, F.col("transaction_number"))).alias("transactions"),
    )


def member_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, not returns, of member customers: one row per transaction."""
    h = latest_headers(spark, base_dir, VISIT_COLUMNS)
    return h.filter((F.col("st_customer_id") != "") & (F.col("st_flag_return") == 0))


def customer_visit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, branches, first and last visit and spend per member customer."""
    return member_visits(spark, base_dir).groupBy("st_customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("st_branch_id").alias("branches"),
        F.min("st_transaction_date").alias("first_visit"),
        F.max("st_transaction_date").alias("last_visit"),
        F.sum("st_net_price").alias("net_spend"),
    )


def basket_pairs(spark: SparkSession, base_dir: str, k: int = 100, probe_items: int = 64) -> DataFrame:
    """The ``k`` item pairs most often bought together in one transaction.

    Baskets are sets of distinct PLUs. Pairs are formed only from items that
    can still reach the top ``k`` (support pruning, exact): a pair is in no
    more baskets than either of its items, so once ``k`` pairs are known to
    reach ``c`` baskets, items in fewer than ``c`` baskets are dropped before
    pairing. ``c`` comes from the pairs of the ``probe_items`` most frequent
    items; with a long-tailed catalogue this keeps the pairs formed per basket
    far below the square of its size. Pair counts are partially aggregated
    before the shuffle and only the top ``k`` reach the final sort."""
    d = distinct_details(spark, base_dir).filter((F.col("stdetail_qty") > 0) & (F.col("plu") != ""))
    basket = d.select("transaction_number", "plu").distinct()
    freq = basket.groupBy("plu").agg(F.count(F.lit(1)).alias("baskets"))
    probe = freq.orderBy(F.col("baskets").desc(), "plu").limit(probe_items).select("plu")
    # The floor is a scalar subquery of the same plan, so the basket shuffle
    # is shared with the main query rather than recomputed by a second job.
    floor = (
        pair_counts(basket.join(F.broadcast(probe), "plu"))
        .orderBy(F.col("transactions").desc())
        .limit(k)
        .agg(F.when(F.count(F.lit(1)) >= k, F.min("transactions")).otherwise(F.lit(1)).alias("floor"))
        .scalar()
    )
    kept = freq.filter(F.col("baskets") >= floor).select("plu")
    # The kept items are joined without a hint: AQE broadcasts them when the
    # measured side is small and shuffles otherwise.
    counts = pair_counts(basket.join(kept, "plu")).filter(F.col("transactions") >= floor)
    top = counts.orderBy(F.col("transactions").desc(), "plu_a", "plu_b").limit(k)
    w = Window.orderBy(F.col("transactions").desc(), "plu_a", "plu_b")
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "plu_a", "plu_b", "transactions")


def pair_counts(basket: DataFrame) -> DataFrame:
    """Baskets holding each unordered PLU pair (plu_a < plu_b)."""
    a, b = basket.alias("a"), basket.alias("b")
    pairs = a.join(b, (F.col("a.transaction_number") == F.col("b.transaction_number")) & (F.col("a.plu") < F.col("b.plu")))
    return pairs.groupBy(F.col("a.plu").alias("plu_a"), F.col("b.plu").alias("plu_b")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def weekly_chain_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain-wide net sales and transactions per Monday-first calendar week."""
    h = latest_headers(spark, base_dir, WEEKLY_COLUMNS)
    return h.groupBy("st_transaction_year", "st_transaction_week").agg(
        F.count_if(F.col("st_flag_return") == 0).alias("transactions"),
        F.sum("st_net_price").alias("net_sales"),
        F.min("st_transaction_date").alias("first_date"),
        F.max("st_transaction_date").alias("last_date"),
    )


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct member customers per branch and day.

    An HLL sketch per group (Apache DataSketches, mergeable across partial
    aggregates): small groups keep an exact coupon list, large ones a fixed
    2^lg_config_k-bucket sketch (about 0.8% standard error at the default),
    so memory per group stays bounded however many customers a branch has."""
    raw = read_extract(spark, base_dir, "sales_transactions")
    c = strip("st_customer_id")
    rows = raw.select(
        F.col("st_branch_id").alias("branch_id"),
        pos.pos_date("st_transaction_date").alias("sales_date"),
        c.alias("__c"),
    ).filter(F.col("__c") != "")
    return rows.groupBy("branch_id", "sales_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("__c", lg_config_k)).cast("double").alias("customers_estimate")
    )


def approx_basket_value_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile transaction value per branch."""
    h = latest_headers(spark, base_dir, ["st_branch_id", "st_flag_return", "st_net_price"]).filter(F.col("st_flag_return") == 0)
    g = h.groupBy(padded_branch(F.col("st_branch_id")).alias("branch_id")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("st_net_price", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return g.select("branch_id", "transactions", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])

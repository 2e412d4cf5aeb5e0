"""Cleanup rules applied between the fact joins.

Each rule is a ``Column`` predicate or expression. Rules that follow a join
take the join's match marker, because they treat matched and unmatched rows
differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PLU given to the placeholder order line of a ticket without order lines.
PLACEHOLDER_PLU = "SCCRM01"


def billable_line() -> Column:
    """An order line counts when pdisc = 1, or pdisc = 0 and it has a price or an upref.

    Any other pdisc (or NULL) drops the line."""
    pdisc, price, upref = F.col("pdisc"), F.col("price"), F.col("dorder_upref")
    return F.coalesce((pdisc == 1) | ((pdisc == 0) & ((price != 0) | (upref != ""))), F.lit(False))


def keep_unmatched_or(hit: str, predicate: Column) -> Column:
    """Unmatched rows pass; matched rows must satisfy ``predicate``."""
    return ~F.col(hit) | F.coalesce(predicate, F.lit(False))


def price_consistent() -> Column:
    """Net price equals the order price, or both are non-zero, net is lower and an
    extra discount explains the gap. Rows without an order price fail."""
    net, price, extra = F.col("stdetail_net_price"), F.col("price"), F.col("stdetail_extradisc_amt")
    return F.coalesce(
        (net == price) | ((net != 0) & (price != 0) & (net < price) & (extra != 0)), F.lit(False)
    )


def placeholder_price() -> Column:
    """The placeholder line takes the detail's net price as its price."""
    return F.when(F.col("plu") == PLACEHOLDER_PLU, F.col("stdetail_net_price")).otherwise(F.col("price"))


def zero_upsized_net_price() -> Column:
    """An add-on line with an upref and zero price nets to zero."""
    return F.when(
        (F.col("dorder_upref") != "") & (F.col("price") == 0), F.lit(0.0)
    ).otherwise(F.col("stdetail_net_price"))


def nonzero_payment_or_unknown_type() -> Column:
    """Keep a payment with a non-zero amount, or one whose type is unknown."""
    return F.coalesce((F.col("paid_paid_amount") != 0) | F.col("paid_types").isNull(), F.lit(False))

"""Audits, branch queries, patterns of purchases and price reactions, against
reference SQL or plain Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir, duck
from tillflow.plans import analytics_sql, audits_sql, branches


def test_small_sketches_stay_near_the_exact_overlap(spark):
    base = data_dir("sf0.1")
    got = branches.branch_member_overlap(spark, base, lg_nominal=9).toPandas().set_index(["branch_a", "branch_b"]).sort_index()
    want = duck(base).execute(audits_sql.BRANCH_MEMBER_OVERLAP_SQL).df().set_index(["branch_a", "branch_b"]).sort_index()
    assert got.index.equals(want.index)
    either = want.members_a + want.members_b - want.shared_members
    assert ((got.shared_members - want.shared_members).abs() <= 0.2 * either).all()


def daily_baskets(folder):
    """Baskets by transaction, and each member's purchases by day."""
    con = duck(data_dir(folder))
    baskets = defaultdict(set)
    for t, plu in con.execute(
        f"WITH {analytics_sql.DISTINCT_DETAILS_CTE} SELECT transaction_number, plu FROM dd WHERE stdetail_qty > 0 AND plu <> ''"
    ).fetchall():
        baskets[t].add(plu)
    members = defaultdict(lambda: defaultdict(set))
    for t, member, day in con.execute(
        f"WITH {analytics_sql.LATEST_CTE} SELECT transaction_number, st_customer_id, st_transaction_date FROM latest "
        "WHERE st_customer_id <> '' AND st_flag_return = 0"
    ).fetchall():
        if t in baskets:
            members[member][day] |= baskets[t]
    return list(baskets.values()), [[days[d] for d in sorted(days)] for days in members.values()]


def followed(steps, days):
    at = 0
    for step in steps:
        while at < len(days) and not step <= days[at]:
            at += 1
        if at == len(days):
            return False
        at += 1
    return True

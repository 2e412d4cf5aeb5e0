"""Analytics queries and the keyed header table against their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillflow.plans import analytics, analytics_sql


@pytest.mark.parametrize(("k", "probe_items"), [(1, 2), (7, 2), (40, 3), (100, 1000)])
def test_basket_pairs_pruning_is_exact(spark, k, probe_items):
    """The top-k pairs equal a full pair count whether the probe finds a high
    floor (few probe items, small k) or none (more probe items than PLUs)."""
    base = data_dir("sf0.01")
    sql = analytics_sql.BASKET_PAIRS_SQL.replace("LIMIT 100", f"LIMIT {k}")
    assert_same_rows(analytics.basket_pairs(spark, base, k=k, probe_items=probe_items), duck(base), sql)

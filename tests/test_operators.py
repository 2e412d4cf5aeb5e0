"""Join semantics, cleanup rules and row-set operators on small hand-built rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillflow.operators import rules
from tillflow.operators.joins import join_inner, join_left, join_outer, join_right, overwrite_join
from tillflow.operators.rows import backfill_siblings, diff_rows, duplicate_audit


def test_null_keys_match_and_right_wins_even_with_null(spark):
    left = spark.createDataFrame([(None, "l1"), ("a", "l2"), ("b", "l3")], "k string, v string")
    right = spark.createDataFrame([(None, None), ("a", "r2"), ("a", "r3")], "k string, v string")
    rows = sorted(join_left(left, right, ["k"]).collect(), key=repr)
    assert rows == sorted([(None, None), ("a", "r2"), ("a", "r3"), ("b", "l3")], key=repr)


def test_right_join_keeps_right_rows_and_left_wins(spark):
    left = spark.createDataFrame([("a", "l")], "k string, v string")
    right = spark.createDataFrame([("a", "r"), ("z", "rz")], "k string, v string")
    assert sorted(join_right(left, right, ["k"]).collect()) == [("a", "l"), ("z", "rz")]


def test_inner_and_outer_modes(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "k string, x int")
    right = spark.createDataFrame([("a", 10), ("c", 30)], "k string, y int")
    assert join_inner(left, right, ["k"]).collect() == [("a", 1, 10)]
    out = sorted(join_outer(left, right, ["k"]).collect(), key=repr)
    assert out == sorted([("a", 1, 10), ("b", 2, None), ("c", None, 30)], key=repr)


def test_keys_named_differently_and_marker(spark):
    left = spark.createDataFrame([("017", "t1"), ("999", "t2")], "branch_key string, txn string")
    right = spark.createDataFrame([("017", "CF017")], "branch_id string, sap string")
    rows = sorted(overwrite_join(left, right, [("branch_key", "branch_id")], hit="m").collect())
    assert rows == [("017", "t1", "017", "CF017", True), ("999", "t2", None, None, False)]


def test_join_argument_errors(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(TypeError):
        join_left(df, df, "k")
    with pytest.raises(ValueError):
        join_left(df, df, [])
    with pytest.raises(ValueError):
        join_left(df, df, ["nope"])
    with pytest.raises(ValueError):
        overwrite_join(df, df, ["k"], "sideways")


def test_billable_line_rule(spark):
    cases = [(1, 0.0, "", True), (0, 5.0, "", True), (0, 0.0, "U", True), (0, 0.0, "", False), (2, 5.0, "", False)]
    df = spark.createDataFrame([c[:3] for c in cases], "pdisc long, price double, dorder_upref string")
    assert [r[0] for r in df.select(rules.billable_line()).collect()] == [c[3] for c in cases]


def test_price_consistent_rule(spark):
    cases = [(0.0, 0.0, 0.0, True), (5.0, 5.0, 0.0, True), (4.0, 5.0, 1.0, True), (4.0, 5.0, 0.0, False),
             (6.0, 5.0, 1.0, False), (0.0, 5.0, 5.0, False), (4.0, None, 1.0, False)]
    df = spark.createDataFrame([c[:3] for c in cases], "stdetail_net_price double, price double, stdetail_extradisc_amt double")
    assert [r[0] for r in df.select(rules.price_consistent()).collect()] == [c[3] for c in cases]


def test_zero_payment_rule(spark):
    df = spark.createDataFrame([(0.0, "CS"), (0.0, None), (5.0, "CS")], "paid_paid_amount double, paid_types string")
    assert [r[0] for r in df.select(rules.nonzero_payment_or_unknown_type()).collect()] == [False, True, True]


def test_backfill_siblings(spark):
    df = spark.createDataFrame(
        [("t", 1, ""), ("t", 1, "A"), ("u", 1, ""), ("u", 1, "A"), ("u", 1, "B"), ("v", 1, None)],
        "transaction_number string, stdetail_seq long, dorder_upref string",
    )
    out = backfill_siblings(df, ["transaction_number", "stdetail_seq"], ["dorder_upref"]).distinct()
    got = sorted((r[0], r[2]) for r in out.collect())
    assert got == [("t", "A"), ("u", "A"), ("u", "B"), ("v", None)]


def test_duplicate_audit_counts(spark):
    df = spark.createDataFrame([("a", "f1"), ("a", "f2"), ("a", "f1"), ("b", "f1")], "x string, source_file string")
    r = duplicate_audit(df).first()
    assert (r["rows"], r["distinct_records"], r["repeated_records"]) == (4, 2, 1)


def test_duplicate_audit_shuffles_no_texts_and_tells_records_apart(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), (None, "", 1), ("", None, 1), ("1:a", "", 1), ("a", "bc", 2), ("a", "bc", 1)]
    audit = duplicate_audit(spark.createDataFrame(rows, "x string, y string, n long"))
    r = audit.first()
    assert (r["rows"], r["distinct_records"], r["repeated_records"]) == (7, 6, 1)
    keys = re.findall(r"Exchange hashpartitioning\((.*)\)", audit._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("x#" in k or "y#" in k for k in keys)


def test_diff_rows_with_multiplicity(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    right = spark.createDataFrame([("a",), ("c",), (None,)], "x string")
    got = sorted(diff_rows(left, right).collect(), key=repr)
    assert got == sorted([("a", "left", 1), ("b", "left", 1), ("c", "right", 1)], key=repr)


def test_keep_unmatched_or(spark):
    df = spark.createDataFrame([(False, None), (True, ""), (True, "x")], "h boolean, v string")
    assert [r[0] for r in df.select(rules.keep_unmatched_or("h", F.col("v") != "")).collect()] == [True, False, True]


def test_unknown_payment_types_kept_with_null_or_blank_descriptions(spark):
    from tillflow.plans.facts import payments_with_type_of
    pays = spark.createDataFrame([("t1", 1, 5.0), ("t2", 2, 6.0), ("t3", 999, 7.0)],
                                 "transaction_number string, payment_types long, paid_paid_amount double")
    types = spark.createDataFrame([(1, "Cash", "CS", "C"), (2, "Odd", "", "X")],
                                  "payment_types long, paid_payment_description string, paid_types string, card_code string")
    assert sorted(payments_with_type_of(pays, types).collect()) == [
        ("t1", 1, 5.0, "Cash", "CS", "C"), ("t3", 999, 7.0, None, None, None)]
    assert sorted(payments_with_type_of(pays, types, unknown_as_blank=True).collect())[1] == ("t3", 999, 7.0, "", "", "")

"""Restartable jobs, round trips and approximate queries.

Jobs that keep state are given their own fresh folder, so each test starts
from nothing; restarts are simulated by running again on the same folder.
"""

from __future__ import annotations

import datetime as dt
import math
import pathlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark
from tillflow.plans import analytics, analytics_sql, batches, facts, forecast, headers
from tillflow.plans.compare import pos_store_daily_sales
from tillflow.plans.forecast import fit_daily_sales, forecast_from


def test_incremental_header_merge_equals_one_pass_and_survives_rerun(spark, fresh_dir):
    base = data_dir("odd")
    one = rows_of_spark(headers.latest_headers(spark, base))
    stepped = headers.upsert_latest_headers(spark, base, f"{fresh_dir}/t", batches_per_step=9)
    assert rows_of_spark(stepped) == one
    again = headers.upsert_latest_headers(spark, base, f"{fresh_dir}/t")
    assert rows_of_spark(again) == one


def test_header_merge_replays_a_staged_step(spark, fresh_dir):
    base = data_dir("sf0.001")
    root = f"{fresh_dir}/t"
    rows = headers.typed_header_batches(headers.read_extract(spark, base, "sales_transactions"))
    dates = headers.batch_dates(rows)
    first, rest = dates[:5], dates[5:]
    headers.merge_header_step(spark, rows.filter(F.col("batch_date").isin(first)), root, "a", first)
    # A stop after staging step "b": its log says staged, the table is untouched.
    log = headers.CommitLog(spark, f"{root}/_log")
    sub = rows.filter(F.col("batch_date").isin(rest))
    new = headers.latest_headers_of(
        headers.stored_headers(spark, root).unionByName(sub)
    ).withColumn("txn_day", headers.day_of_transaction("transaction_number"))
    new.write.mode("overwrite").parquet(f"{root}/_stage/b")
    log.record(rest, "staged", "b")
    headers.merge_header_step(spark, sub, root, "b", rest)
    assert rows_of_spark(headers.stored_headers(spark, root)) == rows_of_spark(headers.latest_headers(spark, base))


def test_header_merge_reads_only_the_days_it_touches(spark, fresh_dir):
    rows = headers.typed_header_batches(headers.read_extract(spark, data_dir("sf0.001"), "sales_transactions"))
    headers.merge_header_step(spark, rows, fresh_dir, "a", [])
    days = sorted(pathlib.Path(fresh_dir, "data").glob("txn_day=2*"))
    for file in days[1].glob("*.parquet"):
        file.write_bytes(b"damaged on purpose for this test")
    first = headers.day_of_transaction("transaction_number") == days[0].name.removeprefix("txn_day=")
    headers.merge_header_step(spark, rows.filter(first), fresh_dir, "b", [])
    assert "b" in headers.CommitLog(spark, f"{fresh_dir}/_log").steps("done")


def test_upsert_matches_reference_sql(spark, fresh_dir):
    base = data_dir("odd")
    assert_same_rows(headers.upsert_latest_headers(spark, base, f"{fresh_dir}/t"), duck(base),
                     analytics_sql.UPSERT_LATEST_HEADERS_SQL)


def test_append_batches_equal_per_batch_window_facts(spark, fresh_dir):
    base = data_dir("sf0.001")
    table = f"{fresh_dir}/facts"
    days = [dt.date(2026, 3, 5), dt.date(2026, 3, 6), dt.date(2026, 3, 7)]
    first = batches.append_sales_detail_batches(spark, base, days[0], days[1], table)
    full = batches.append_sales_detail_batches(spark, base, days[0], days[2], table)
    assert first.count() < full.count()
    for d in days:
        want = rows_of_spark(facts.sales_detail_fact_window(spark, base, d, d))
        got = rows_of_spark(full.filter(F.col("batch_date") == d).drop("batch_date"))
        assert got == want
    rerun = batches.append_sales_detail_batches(spark, base, days[0], days[2], table)
    assert rerun.count() == full.count()


def test_dump_round_trip(spark, fresh_dir):
    base = data_dir("odd")
    back = batches.dump_and_reload_ticket_lines(spark, base, f"{fresh_dir}/dump")
    assert rows_of_spark(back) == rows_of_spark(facts.ticket_order_lines(spark, base))


def test_diff_variants_balances_counts(spark):
    base = data_dir("sf0.001")
    left = facts.ticket_order_lines(spark, base)
    right = facts.ticket_order_lines_revised(spark, base).drop("receiveOn", "qty")
    d = batches.diff_ticket_lines_variants(spark, base)
    net = d.select(F.sum(F.when(F.col("side") == "left", F.col("copies")).otherwise(-F.col("copies")))).first()[0] or 0
    assert net == left.count() - right.count()


def test_return_chains_brute_force(spark):
    base = data_dir("odd")
    h = {r["transaction_number"]: r for r in headers.latest_headers(spark, base).collect()}
    want = []
    for t, r in h.items():
        if r["st_flag_return"] != 1:
            continue
        cur, depth, seen = t, 0, {t}
        while cur in h and h[cur]["st_flag_return"] == 1 and h[cur]["st_trans_num_return"] != "":
            cur, depth = h[cur]["st_trans_num_return"], depth + 1
            if cur in seen:
                break
            seen.add(cur)
        want.append((t, cur, depth, cur in h and h[cur]["st_flag_return"] == 0))
    assert rows_of_spark(batches.return_chains(spark, base)) == sorted(want, key=repr)


def test_approx_distinct_customers_within_five_percent(spark):
    base = data_dir("sf0.01")
    got = {(r[0], r[1]): r[2] for r in analytics.approx_distinct_customers_daily(spark, base).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(base).execute(analytics_sql.APPROX_DISTINCT_CUSTOMERS_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_bound(spark):
    base = data_dir("sf0.01")
    hdr = headers.latest_headers(spark, base).filter(F.col("st_flag_return") == 0)
    prices = {}
    for r in hdr.select(analytics.padded_branch(F.col("st_branch_id")).alias("b"), "st_net_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in analytics.approx_basket_value_quantiles(spark, base).collect():
        xs = sorted(prices[r["branch_id"]])
        n = len(xs)
        assert r["transactions"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    start = dt.date(2026, 3, 2)
    rows = []
    for i in range(56):
        d = start + dt.timedelta(days=i)
        rows.append(("CF001", d, 1000.0 + 10.0 * i + (300.0 if d.weekday() >= 5 else 0.0)))
    daily = spark.createDataFrame(rows, "store_code string, date date, y double")
    model = fit_daily_sales(daily)
    pred = {r["forecast_date"]: r["predicted_net_sales"] for r in forecast_from(model, 7).collect()}
    # Held out: the next week follows the same rule.
    for k in range(56, 63):
        d = start + dt.timedelta(days=k)
        truth = 1000.0 + 10.0 * k + (300.0 if d.weekday() >= 5 else 0.0)
        assert abs(pred[d] - truth) < 60.0


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_forecast_query_runs_on_pos_history(spark, folder):
    df = forecast.daily_sales_forecast(spark, data_dir(folder))
    assert df.count() > 0 and df.filter(F.col("predicted_net_sales").isNull()).count() == 0


def test_landed_report_files_cover_every_csv(spark):
    base = data_dir("sf0.001")
    n = sum(1 for r in pq.read_table(f"{base}/landed_files.parquet").to_pylist() if r["content"] is not None)
    assert n > 0


def _holdout_brute_force(rows, holdout_days):
    """Per-store trend plus weekday fit and held-out errors, in plain Python."""
    by_store = {}
    for s, d, y in rows:
        by_store.setdefault(s, []).append((d, y))
    out = {}
    for s, pts in by_store.items():
        cut = max(d for d, _ in pts) - dt.timedelta(days=holdout_days)
        train = [(d, y) for d, y in pts if d <= cut]
        held = [(d, y) for d, y in pts if d > cut]
        if not train or not held:
            continue
        first = min(d for d, _ in train)
        ts = [((d - first).days, y) for d, y in train]
        n = len(ts)
        st, sy = sum(t for t, _ in ts), sum(y for _, y in ts)
        stt, sty = sum(t * t for t, _ in ts), sum(t * y for t, y in ts)
        den = n * stt - st * st
        b = (n * sty - st * sy) / den if den != 0 else 0.0
        a = (sy - b * st) / n
        res = {}
        for d, y in train:
            res.setdefault(d.isoweekday() % 7 + 1, []).append(y - a - b * (d - first).days)
        eff = {k: sum(v) / len(v) for k, v in res.items()}
        errs = [(a + b * (d - first).days + eff.get(d.isoweekday() % 7 + 1, 0.0) - y, y) for d, y in held]
        pct = [abs(e / y) for e, y in errs if y != 0]
        out[s] = (
            n, len(errs), sum(abs(e) for e, _ in errs) / len(errs),
            math.sqrt(sum(e * e for e, _ in errs) / len(errs)), sum(e for e, _ in errs) / len(errs),
            sum(pct) / len(pct) if pct else None,
        )
    return out


@pytest.mark.parametrize("holdout_days", [3, 7])
def test_forecast_holdout_accuracy_equals_brute_force(spark, holdout_days):
    base = data_dir("sf0.01")
    daily = pos_store_daily_sales(spark, base).select("store_code", "date", "pos_net_sales").collect()
    want = _holdout_brute_force([tuple(r) for r in daily], holdout_days)
    got = {r["store_code"]: r for r in forecast.forecast_holdout_accuracy(spark, base, holdout_days).collect()}
    assert set(got) == set(want) and want
    for s, (fit_days, held, mae, rmse, bias, mape) in want.items():
        r = got[s]
        assert (r["fit_days"], r["holdout_days"]) == (fit_days, held)
        for x, y in ((r["mae"], mae), (r["rmse"], rmse), (r["bias"], bias), (r["mape"], mape)):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)

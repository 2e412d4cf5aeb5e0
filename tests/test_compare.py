"""Report-versus-POS comparisons against a brute-force statement.

The report side is parsed in plain Python from the landed files (latest file
by modified time then generation, last line); the POS side comes from the
reference SQL of the keyed header table.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir, duck, rows_of_spark
from tests.test_reports import csv_records, landed_rows, mdy, ymd
from tillflow.plans import analytics_sql, compare

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def latest_values(folder, match, key, value):
    meta = {r["path"]: (r["modified"], r["generation"]) for r in landed_rows(folder)}
    best = {}
    for path, _, line_no, f in csv_records(folder, match):
        k = key(f)
        order = (*meta[path], line_no)
        if k not in best or order > best[k][0]:
            best[k] = (order, value(f))
    return {k: v for k, (_, v) in best.items()}


def pos_daily(folder):
    con = duck(data_dir(folder))
    daily = con.execute(analytics_sql.BRANCH_DAILY_SALES_SQL).fetchall()
    codes = {r[0].strip(): r[1].strip() for r in con.execute("SELECT branch_id, branch_sap FROM branches").fetchall()}
    out = {}
    for branch, day, _, _, net, _ in daily:
        if branch in codes:
            out[(codes[branch], day)] = out.get((codes[branch], day), 0.0) + net
    return out


def outer(a, b):
    return {k: (a.get(k), b.get(k)) for k in set(a) | set(b)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pos_vs_kpi_net_sales(spark, folder):
    kpi = latest_values(folder, lambda r: r == "CompareKPIsByDate", lambda f: (f[0], mdy(f[2], "-")),
                        lambda f: round(abs(float(f[3]))))
    want = [(k[0], k[1], p, q, None if p is None or q is None else p - q)
            for k, (p, q) in outer(pos_daily(folder), kpi).items()]
    got = rows_of_spark(compare.pos_vs_kpi_net_sales(spark, data_dir(folder)))
    assert got == sorted(want, key=repr)


def monthly(folder):
    out = {}
    for (code, day), v in pos_daily(folder).items():
        k = (code, day.year, day.month)
        out[k] = out.get(k, 0.0) + v
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_budget_vs_actual_monthly(spark, folder):
    budget = latest_values(folder, lambda r: r.startswith("sci_budget_"), lambda f: (f[0], int(f[7]), int(f[8])),
                           lambda f: abs(float(f[9])))
    want = [(k[0], k[1], k[2], b, a, None if a is None or b is None or b == 0 else a / b)
            for k, (b, a) in outer(budget, monthly(folder)).items()]
    got = rows_of_spark(compare.budget_vs_actual_monthly(spark, data_dir(folder)))
    assert got == sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in want), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_vs_actual_monthly(spark, folder):
    fc = latest_values(folder, lambda r: r.startswith("sci_forecast_"),
                       lambda f: (f[0], int(f[12]), MONTHS.index(f[11].lower()) + 1),
                       lambda f: None if f[7] == "" else round(float(f[7])))
    want = [(k[0], k[1], k[2], f, a, None if a is None or f is None else a - f)
            for k, (f, a) in outer(fc, monthly(folder)).items()]
    got = rows_of_spark(compare.forecast_vs_actual_monthly(spark, data_dir(folder)))
    assert got == sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in want), key=repr)


def test_order_type_report_vs_pos(spark):
    folder = "sf0.01"
    rep = latest_values(folder, lambda r: r == "IQRYOTComparisonV1", lambda f: (f[5], ymd(f[0]), f[3].upper()),
                        lambda f: abs(int(f[4])))
    con = duck(data_dir(folder))
    codes = {r[0].strip(): r[1].strip() for r in con.execute("SELECT branch_id, branch_sap FROM branches").fetchall()}
    types = {}
    for t, d in con.execute("SELECT trim(transaction_number), trim(dtype) FROM transaction_type_micros").fetchall():
        if t and d:
            types[t] = min(types.get(t, d), d)
    pos = {}
    for r in con.execute(analytics_sql.UPSERT_LATEST_HEADERS_SQL).fetchdf().itertuples():
        b = str(r.st_branch_id).zfill(3)
        if b not in codes:
            continue
        k = (codes[b], r.st_transaction_date.date() if hasattr(r.st_transaction_date, "date") else r.st_transaction_date,
             types.get(r.transaction_number, "UNKNOWN").upper())
        pos[k] = pos.get(k, 0.0) + r.st_net_price
    want = [(k[0], k[1], k[2], a, b, None if a is None or b is None else b - a) for k, (a, b) in outer(rep, pos).items()]
    got = rows_of_spark(compare.order_type_report_vs_pos(spark, data_dir(folder)))
    assert [(r[0], r[1], r[2]) for r in got] == sorted([(r[0], r[1], r[2]) for r in want], key=repr)
    assert got == sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in want), key=repr)


def test_month_names_cover_the_year():
    assert compare.MONTH_NAMES == MONTHS and dt.date(2026, 12, 1).strftime("%B").lower() == MONTHS[-1]

"""Report loaders against a plain-Python parse of the same landed files.

The Python side splits each CSV line by hand and converts fields with
``int``, ``float``, ``abs``, ``round`` and ``strptime``: a brute-force
statement of what every loader returns.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, rows_of_spark
from tillflow.plans import reports
from tillflow.sources import landed


def landed_rows(folder):
    return pq.read_table(f"{data_dir(folder)}/landed_files.parquet").to_pylist()


def csv_records(folder, match):
    out = []
    for f in landed_rows(folder):
        p, content = f["path"], f["content"]
        name = p.rsplit("/", 1)[-1]
        if content is None or "/data_output/" not in p or not p.endswith(".csv") or "District Allocation" in name:
            continue
        report = re.sub(r"\.csv$", "", name[21:])
        if not match(report):
            continue
        lines = re.split(r"\r?\n", content)
        for i, line in enumerate(lines):
            if i == 0 or (i == len(lines) - 1 and line == ""):
                continue
            out.append((p, report, i + 1, [x.strip() for x in line.split(",")]))
    return out


def date_parts(d):
    return [d, str(d.year), str(d.month), str(d.day), d.strftime("%A"), d.strftime("%W")]


def mdy(s, sep):
    m, d, y = s.split(sep)
    return dt.date(int(y), int(m), int(d))


def ymd(s):
    y, m, d = s.split("-")
    return dt.date(int(y), int(m), int(d))


def norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_report_csv(spark, folder):
    want = [(p, r, n, tuple(f)) for p, r, n, f in csv_records(folder, lambda r: True)]
    got = [(p, r, n, tuple(f)) for p, r, n, f in rows_of_spark(landed.scan_report_csv(spark, data_dir(folder)))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_tenders_daily(spark, folder):
    want = [
        [f[0], float(f[1]), float(f[2]), int(f[3]), float(f[4]), *date_parts(mdy(f[5], "/"))]
        for *_, f in csv_records(folder, lambda r: r == "TendersDailyDetail")
    ]
    assert norm(rows_of_spark(reports.report_tenders_daily(spark, data_dir(folder)))) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_discounts_daily(spark, folder):
    want = [
        [f[0], None if f[1] == "" else round(float(f[1])), abs(int(f[2])), round(abs(float(f[3]))), int(f[4]),
         round(abs(float(f[5])), 2), *date_parts(mdy(f[6], "/"))]
        for *_, f in csv_records(folder, lambda r: r == "DiscDailyDetail")
    ]
    assert norm(rows_of_spark(reports.report_discounts_daily(spark, data_dir(folder)))) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_store_kpis(spark, folder):
    want = [
        [f[0], f[1] or None, round(abs(float(f[3]))), int(f[4]), float(int(f[5])), int(f[6]), int(f[7]), int(f[8]),
         int(f[9]), round(abs(float(f[10])), 2), abs(int(f[11])), *date_parts(mdy(f[2], "-"))]
        for *_, f in csv_records(folder, lambda r: r == "CompareKPIsByDate")
    ]
    assert norm(rows_of_spark(reports.report_store_kpis(spark, data_dir(folder)))) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_order_type_sales(spark, folder):
    want = [
        [f[1], f[2], f[3], abs(int(f[4])), f[5], *date_parts(ymd(f[0]))]
        for *_, f in csv_records(folder, lambda r: r == "IQRYOTComparisonV1")
    ]
    assert norm(rows_of_spark(reports.report_order_type_sales(spark, data_dir(folder)))) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_takeaway_fee(spark, folder):
    want = [
        [abs(int(f[1])), f[2], abs(int(f[3])), f[4], int(f[5]), f[6], f[7], abs(int(f[8])), abs(int(f[9])), f[10],
         *date_parts(ymd(f[0]))]
        for *_, f in csv_records(folder, lambda r: r == "IQRYSalesTakeAwayFee")
    ]
    assert norm(rows_of_spark(reports.report_takeaway_fee(spark, data_dir(folder)))) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_sales_mix(spark, folder):
    want = [
        [f[0], f[1], f[2], int(f[3]) if re.fullmatch(r"[0-9]+", f[3]) else None, abs(int(f[4])), int(f[5]),
         round(float(f[6]), 2), round(float(f[7])), round(float(f[8]), 2), round(float(f[9]), 2),
         *date_parts(mdy(f[10], "/"))]
        for *_, f in csv_records(folder, lambda r: r == "SalesMixItemsSummary")
    ]
    assert norm(rows_of_spark(reports.report_sales_mix(spark, data_dir(folder)))) == norm(want)


def day_first_or_iso(s):
    try:
        return dt.datetime.strptime(s, "%d/%m/%Y").date()
    except ValueError:
        return ymd(s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_store_budget(spark, folder):
    want = []
    for *_, f in csv_records(folder, lambda r: r.startswith("sci_budget_")):
        d = day_first_or_iso(f[2])
        want.append([f[0], f[1], *date_parts(d), None if f[3] == "" else float(f[3]), f[4], f[5], f[6], int(f[7]),
                     int(f[8]), abs(float(f[9])), None if f[10] == "" else int(f[10]),
                     None if f[11] == "" else round(abs(float(f[11]))), round(abs(float(f[12]))),
                     round(abs(float(f[13])))])
    assert norm(rows_of_spark(reports.report_store_budget(spark, data_dir(folder)))) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_store_forecast(spark, folder):
    want = [
        [*f[:6], int(f[6]), None if f[7] == "" else round(float(f[7])), round(float(f[8])), round(float(f[9])),
         round(float(f[10])), f[11], int(f[12])]
        for *_, f in csv_records(folder, lambda r: r.startswith("sci_forecast_"))
    ]
    assert norm(rows_of_spark(reports.report_store_forecast(spark, data_dir(folder)))) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_store_directory(spark, folder):
    want = []
    for f in landed_rows(folder):
        name = f["path"].rsplit("/", 1)[-1]
        if f["content"] is None or "District Allocation & list store" not in name or not name.endswith(".csv"):
            continue
        for rec in csv.DictReader(io.StringIO(f["content"], newline="")):
            od = rec.get("Opening Date") or ""
            d = dt.datetime.strptime(od[:10], "%Y-%m-%d").date() if od else None
            vals = [rec.get(h) for h in reports.STORE_DIRECTORY_HEADERS if h != "Opening Date"]
            want.append([*vals, *(date_parts(d) if d else [None] * 6)])
    assert norm(rows_of_spark(reports.report_store_directory(spark, data_dir(folder)))) == norm(want)

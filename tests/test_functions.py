"""Column functions against Python's own date, rounding and stripping rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillflow.functions import columns as C


def test_monday_week_matches_strftime(spark):
    start = dt.date(1990, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 15000, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r[0]: r[1] for r in df.select("d", C.monday_week(F.col("d"))).collect()}
    assert all(got[d] == d.strftime("%W") for d in days)


def test_calendar_parts_examples(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),), (dt.date(2021, 5, 1),)], "d date")
    rows = df.select(*C.calendar_parts(F.col("d"), "x_")).collect()
    assert [r["x_week"] for r in rows] == ["00", "01", "17"]
    assert rows[2]["x_dayname"] == "Saturday" and rows[2]["x_month"] == "5" and rows[2]["x_day"] == "1"


def test_round_cents_matches_python(spark):
    rng = random.Random(7)
    values = [2.675, 2.665, 0.125, 1.005, -2.675, -0.125, 0.0, 1234.565, 15000.5, 0.005, 2.5, -1.115]
    values += [round(rng.uniform(-1e6, 1e6), 3) for _ in range(3000)]
    values += [rng.randint(-10**6, 10**6) / 1000 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(C.round_cents(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]


def test_round_int_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (0.49,), (None,)], "x double")
    assert [r[0] for r in df.select(C.round_int(F.col("x"))).collect()] == [2, 4, -2, 0, None]


def test_strip_removes_unicode_white_space_only_at_ends(spark):
    # Made-up field values with tabs, no-break and ideographic spaces.
    texts = ["  a b\t", " x　", "\t\t", "", "a ", "in side"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(C.strip("s")).collect()] == [t.strip() for t in texts]


def test_pos_timestamp_and_time_of_day(spark):
    df = spark.createDataFrame([("2026/03/07 08:15:02.123000000",), ("2026/03/07 08:15:02.000000000",)], "s string")
    rows = df.select(C.pos_timestamp("s").alias("t")).select(
        "t", C.time_of_day(F.col("t")), C.time_of_day_micros(F.col("t"))
    ).collect()
    assert rows[0][0] == dt.datetime(2026, 3, 7, 8, 15, 2, 123000)
    assert rows[0][1] == "08:15:02" and rows[0][2] == "08:15:02.123000" and rows[1][2] == "08:15:02"


def test_report_dates_accept_optional_padding(spark):
    df = spark.createDataFrame([("3/4/2026", "03-04-2026", "2026-3-4", "04/03/2026")], "a string, b string, c string, d string")
    r = df.select(
        C.report_date("a", "mdy/"), C.report_date("b", "mdy-"), C.report_date("c", "ymd-"),
        C.date_day_first_or_iso("d"), C.date_day_first_or_iso(F.lit("2026-03-04")),
    ).first()
    assert set(r) == {dt.date(2026, 3, 4)}


def test_digits_only_and_blank_guards(spark):
    df = spark.createDataFrame([("12",), ("-12",), ("1.5",), ("",)], "s string")
    assert [r[0] for r in df.select(C.digits_only_long("s")).collect()] == [12, None, None, None]
    assert [r[0] for r in df.select(C.blank_to_null("s")).collect()] == ["12", "-12", "1.5", None]


def test_day_of_transaction(spark):
    df = spark.createDataFrame([("017002-07032026-1794",), ("bad",), ("x-99999999-1",)], "s string")
    assert [r[0] for r in df.select(C.day_of_transaction("s")).collect()] == [dt.date(2026, 3, 7), None, None]


def test_batch_date_from_file_name(spark):
    df = spark.createDataFrame([("data_source_20260302_paid_20260302_022527.txt",)], "s string")
    assert df.select(C.batch_date("s")).first()[0] == dt.date(2026, 3, 2)


def test_replacement_characters_removed(spark):
    # Made-up description holding a replacement character and an accent.
    df = spark.createDataFrame([("caf� x é",)], "s string")
    assert df.select(C.remove_replacement_chars("s")).first()[0] == "caf x é"

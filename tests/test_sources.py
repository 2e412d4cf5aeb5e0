"""Delimited text scans and table sinks, through real files in a fresh folder."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillflow.sources.extracts import read_extract, scan_delimited
from tillflow.sources.sinks import conform_to_schema, write_append, write_overwrite

FIELDS = ["a", "b", "c"]


def write_file(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_scan_keeps_blanks_quotes_and_ignores_extra_fields(spark, fresh_dir):
    # Made-up extract rows: a blank field, a literal quote, an extra field, CRLF endings.
    write_file(fresh_dir, "data_source_20260302_x_20260302_000000.txt",
               b'A|B|C\r\n1||3\r\n"q|x|y|extra\r\n')
    df = scan_delimited(spark, fresh_dir, FIELDS)
    rows = sorted(df.select(*FIELDS).collect())
    assert rows == [('"q', "x", "y"), ("1", "", "3")]
    assert {r[0] for r in df.select("source_file").collect()} == {"data_source_20260302_x_20260302_000000.txt"}


def test_scan_fails_on_a_short_row(spark, fresh_dir):
    write_file(fresh_dir, "x.txt", b"A|B|C\n1|2\n")
    with pytest.raises(PySparkException):
        scan_delimited(spark, fresh_dir, FIELDS).collect()


def test_scan_drops_undecodable_bytes_and_dedups_raw_lines(spark, fresh_dir):
    # Made-up line with an invalid UTF-8 byte.
    write_file(fresh_dir, "x.txt", b"A|B|C\ncaf\xe9 x|1|2\ncaf\xe9 x|1|2\n")
    df = scan_delimited(spark, fresh_dir, FIELDS, lossy_utf8=True, distinct_lines=True)
    assert [r[0] for r in df.collect()] == ["caf x"]


def test_sinks_overwrite_append_and_conform(spark, fresh_dir):
    df = spark.createDataFrame([(1, "x", "d1"), (2, "y", "d2")], "n int, s string, day string")
    out = os.path.join(fresh_dir, "t")
    write_overwrite(df, out, partition_by=["day"])
    write_overwrite(df.filter("day = 'd1'").withColumn("s", F.lit("z")), out, partition_by=["day"], dynamic=True)
    assert sorted(spark.read.parquet(out).select("n", "s").collect()) == [(1, "z"), (2, "y")]
    write_append(df.filter("day = 'd2'"), out, partition_by=["day"])
    assert spark.read.parquet(out).count() == 3
    c = conform_to_schema(df, "s string, n bigint, missing double")
    assert c.columns == ["s", "n", "missing"] and c.first()["missing"] is None


def test_positional_read_renames_by_position(spark, fresh_dir):
    raw = spark.createDataFrame([("017", "CF017", "Name ", "110", "f.txt")],
                                "c1 string, c2 string, c3 string, c4 string, source_file string")
    raw.write.parquet(os.path.join(fresh_dir, "branches.parquet"))
    df = read_extract(spark, fresh_dir, "branches")
    assert df.columns == ["branch_id", "branch_sap", "branch_name", "branch_profile", "source_file"]

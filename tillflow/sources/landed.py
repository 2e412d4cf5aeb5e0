"""Landed report files: the catalogue of objects in the report bucket.

``landed_files`` holds one row per landed object (generation, path, modified
time, size, the text of a CSV, or cells A1 and B2 of a workbook). Finance
reports arrive as CSV files under ``.../data_output/`` named
``data_source_<yyyymmdd>_<Report>.csv``.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from tillflow.functions.columns import strip
from tillflow.sources.extracts import BATCH_PREFIX_LEN, table_path

REPORT_FOLDER = "/data_output/"
STORE_DIRECTORY_MARK = "District Allocation"


def read_landed_files(spark: SparkSession, base_dir: str, table: str = "landed_files") -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def file_name_of(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def report_name_of(path: str | Column) -> Column:
    """File name after the 21-character batch prefix, without '.csv'."""
    name = file_name_of(path)
    rest = F.substring(name, BATCH_PREFIX_LEN + 1, 1 << 30)
    return F.regexp_replace(rest, r"\.csv$", "")


def report_csv_files(landed: DataFrame) -> DataFrame:
    """Landed finance report CSVs, store directory files excluded."""
    p = F.col("path")
    return landed.filter(
        F.col("content").isNotNull()
        & p.contains(REPORT_FOLDER)
        & p.endswith(".csv")
        & ~file_name_of(p).contains(STORE_DIRECTORY_MARK)
    )


def split_report_lines(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Split report CSV text into header-skipped, comma-split, stripped records.

    Lines end at CRLF or LF. Line 1 (the header) is skipped, as is the empty
    text after the final line break. There is no quoting: quotes are ordinary
    characters. ``line_no`` is the 1-based line number in the file. ``carry``
    names file columns to keep on every record."""
    # Split once, then explode: the line count must not be recomputed per line.
    split = files.select(
        "path",
        report_name_of("path").alias("report"),
        F.split(F.col("content"), r"\r?\n", -1).alias("__lines"),
        *carry,
    ).select("path", "report", "__lines", F.size("__lines").alias("__n"), *carry)
    lines = split.select(
        "path", "report", "__n", F.posexplode("__lines").alias("__pos", "__line"), *carry
    )
    lines = lines.filter(
        (F.col("__pos") > 0) & ~((F.col("__pos") == F.col("__n") - 1) & (F.col("__line") == ""))
    )
    return lines.select(
        "path",
        "report",
        (F.col("__pos") + 1).cast("long").alias("line_no"),
        F.transform(F.split(F.col("__line"), ",", -1), lambda x: strip(x)).alias("fields"),
        *carry,
    )


def scan_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every landed finance report CSV."""
    return split_report_lines(report_csv_files(read_landed_files(spark, base_dir)))


def fields_at_least(fields: Column, n: int, report: str) -> Column:
    """The fields array, failing the job when a record has fewer than ``n``."""
    return F.when(F.size(fields) >= n, fields).otherwise(
        F.raise_error(F.lit(f"{report}: record with fewer than {n} fields"))
    )


@pandas_udf(ArrayType(ArrayType(StringType())))
def parse_quoted_csv(content: pd.Series) -> pd.Series:
    """Quote-aware CSV records of each file's text (RFC 4180: quoted fields may
    hold commas and line breaks; a doubled quote is one quote)."""
    def parse(text):
        if text is None:
            return None
        return [list(r) for r in csv.reader(io.StringIO(text, newline=""))]

    return content.map(parse)

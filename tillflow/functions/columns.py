"""Scalar column expressions shared by every loader.

All helpers return native ``Column`` expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` treats as white space: ASCII
# space, tab, line feed, vertical tab, form feed, carriage return, the four
# ASCII information separators, next line, no-break space, and the Unicode
# space separators, line and paragraph separators.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text layout of a POS extract timestamp: '2026/03/07 08:15:02.123000000'.
POS_TIMESTAMP = "yyyy/M/d H:m:s.SSSSSSSSS"

# Calendar names and formats used in the calendar columns.
DAY_NAME = "EEEE"

# The Unicode replacement character, left where a decoder met bytes that are
# not valid UTF-8.
REPLACEMENT_CHAR = "\ufffd"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove white space (any Unicode space, tabs included) from both ends."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def pos_timestamp(c: str | Column) -> Column:
    """Parse POS text 'yyyy/MM/dd HH:mm:ss.fffffffff' to a microsecond timestamp.

    Invalid text fails the job (ANSI parsing)."""
    return F.to_timestamp_ntz(col_of(c), F.lit(POS_TIMESTAMP))


def pos_date(c: str | Column) -> Column:
    """The date part of a POS timestamp."""
    return F.to_date(pos_timestamp(c))


def time_of_day(ts: Column) -> Column:
    """'HH:MM:SS' of a timestamp."""
    return F.date_format(ts, "HH:mm:ss")


def time_of_day_micros(ts: Column) -> Column:
    """'HH:MM:SS', plus '.ffffff' only when the microseconds are non-zero."""
    return F.when(
        F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "HH:mm:ss")
    ).otherwise(F.date_format(ts, "HH:mm:ss.SSSSSS"))


def parse_time_of_day(date_text: Column, time_text: Column) -> Column:
    """Combine an ISO date and a 'HH:MM:SS.fffffffff' time of day to a timestamp."""
    return F.to_timestamp_ntz(
        F.concat_ws(" ", date_text, time_text), F.lit("yyyy-M-d H:m:s.SSSSSSSSS")
    )


def report_date(c: str | Column, layout: str) -> Column:
    """Parse a finance report date; `layout` is 'mdy/', 'mdy-' or 'ymd-'.

    Padding is optional in every layout."""
    pattern = {"mdy/": "M/d/yyyy", "mdy-": "M-d-yyyy", "ymd-": "yyyy-M-d"}[layout]
    return F.to_date(col_of(c), pattern)


def date_day_first_or_iso(c: str | Column) -> Column:
    """Day-first 'd/M/yyyy', else ISO 'yyyy-M-d'; neither fails the job."""
    c = col_of(c)
    return F.coalesce(F.try_to_date(c, "d/M/yyyy"), F.to_date(c, "yyyy-M-d"))


def optional_date(c: str | Column) -> Column:
    """First ten characters read as 'yyyy-M-d'; blank gives NULL."""
    return F.to_date(F.nullif(F.substring(col_of(c), 1, 10), F.lit("")), "yyyy-M-d")


def monday_week(d: Column) -> Column:
    """Two-digit Monday-first week of the year, '00' before the first Monday."""
    # weekday(): Monday = 0. Equivalent to strftime('%W').
    return F.lpad(
        F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("string"), 2, "0"
    )


def calendar_parts(d: Column, prefix: str, names=("year", "month", "day", "dayname", "week")) -> list[Column]:
    """Year, month and day as unpadded text, English day name, Monday-first week."""
    y, m, dd, dn, w = names
    return [
        F.year(d).cast("string").alias(f"{prefix}{y}"),
        F.month(d).cast("string").alias(f"{prefix}{m}"),
        F.dayofmonth(d).cast("string").alias(f"{prefix}{dd}"),
        F.date_format(d, DAY_NAME).alias(f"{prefix}{dn}"),
        monday_week(d).alias(f"{prefix}{w}"),
    ]


def round_int(c: Column) -> Column:
    """Round half to even to an integer (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(c, 0).cast("long")


def round_cents(c: Column) -> Column:
    """Round a double to 2 places the way Python's ``round(x, 2)`` does.

    The exact binary value is rounded, ties to even: 2.675 (stored just below)
    gives 2.67, 2.665 (stored just above) gives 2.67, 0.125 gives 0.12. The
    product x * 100 is exact except on a representable .5 tie, where the
    Dekker split of x recovers the sign of the product's rounding error."""
    a = F.abs(c)
    p = a * F.lit(100.0)
    f = F.floor(p).cast("double")
    frac = p - f
    split = a * F.lit(134217729.0)
    hi = split - (split - a)
    err = (hi * F.lit(100.0) - p) + (a - hi) * F.lit(100.0)
    up = f + F.lit(1.0)
    even = F.when(F.pmod(f, F.lit(2.0)) == 0, f).otherwise(up)
    r = (
        F.when(frac < 0.5, f)
        .when(frac > 0.5, up)
        .when(err > 0, up)
        .when(err < 0, f)
        .otherwise(even)
    )
    mag = r / F.lit(100.0)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c < 0, -mag).otherwise(mag)


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def digits_only_long(c: str | Column) -> Column:
    """The integer when the text is one or more ASCII digits, else NULL."""
    c = col_of(c)
    return F.when(c.rlike("^[0-9]+$"), c.cast("long"))


def batch_date(source_file: str | Column) -> Column:
    """Batch date yyyymmdd in characters 13-20 of an extract file name."""
    return F.to_date(F.substring(col_of(source_file), 13, 8), "yyyyMMdd")


def remove_replacement_chars(c: str | Column) -> Column:
    """Drop U+FFFD, which marks bytes that were not valid UTF-8."""
    return F.replace(col_of(c), F.lit(REPLACEMENT_CHAR), F.lit(""))


def day_of_transaction(txn: str | Column) -> Column:
    """The ddmmyyyy date between the first and second '-' of a transaction number.

    NULL when the number does not have that form."""
    part = F.split_part(col_of(txn), F.lit("-"), F.lit(2))
    return F.when(part.rlike("^[0-9]{8}$"), F.try_to_date(part, "ddMMyyyy"))

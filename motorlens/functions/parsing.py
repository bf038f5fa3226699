"""Column expressions that read collected text into typed values.

All are built from Spark's native functions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value sentinel collectors write.
NA = "N.A."

# Units a measure may end with, matched in any case.
MEASURE_UNITS = ("km", "cc", "kg", "kw", "/yr", "as of today")

# White space trimmed from text values: space, tab, newline, carriage
# return, vertical tab, form feed and no-break space.
WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0"

_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
_ONLY_DECIMAL = r"\A[0-9]+(?:\.[0-9]+)?\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines)."""
    return F.trim(col, F.lit(WHITE_SPACE))


def is_sentinel(col: Column) -> Column:
    """True when the trimmed value is exactly `N.A.`; false for null."""
    return F.coalesce(strip_ws(col) == F.lit(NA), F.lit(False))


def parse_measure(col: Column) -> Column:
    """A measure such as `$85,800`, `59,246 km (59k /yr)` or `96.0 kW` as a
    double; null for `N.A.`, `NaN`, empty text and junk like `12d`.

    Parenthesised notes, `$` and commas are removed; what remains must be a
    plain decimal number, optionally followed by one unit, inside white space.
    """
    units = "|".join(u.replace("/", r"\/") for u in MEASURE_UNITS)
    bare = strip_ws(F.regexp_replace(col, r"\([^)]*\)|[$,]", ""))
    number = F.regexp_extract(bare, rf"(?i)^\s*([0-9]+(?:\.[0-9]+)?)\s*(?:{units})?\s*$", 1)
    # Most values are plain numbers, which need no cutting. Other text that is no
    # number was cut to "", which gives null.
    return F.when(col.rlike(_ONLY_DECIMAL), col).otherwise(number).try_cast("double")


def parse_measure_int(col: Column) -> Column:
    """As :func:`parse_measure`, as an int (fractions truncated); null outside
    the range of an int."""
    return parse_measure(col).try_cast("int")


def parse_money(col: Column) -> Column:
    """Keep only digits and dots and read a number; empty or malformed gives null."""
    s = F.regexp_replace(col, r"[^0-9.]", "")
    return F.nullif(F.regexp_extract(s, _PLAIN_DECIMAL.replace("^", "^(").replace("$", ")$"), 1), F.lit("")).cast(
        "double"
    )


def parse_count(col: Column) -> Column:
    """A count written with thousands separators (`1,077`) as an int."""
    return parse_int_text(strip_ws(F.regexp_replace(col, ",", "")))


def parse_int_text(s: Column) -> Column:
    """An integer written as plain digits, optionally signed; else null."""
    as_long = F.nullif(F.regexp_extract(s, r"^([+-]?[0-9]{1,18})$", 1), F.lit("")).cast("long")
    return F.when(as_long.between(-(2**31), 2**31 - 1), as_long.cast("int"))


def parse_reg_date(col: Column) -> Column:
    """Registration date from `d-MMM-yyyy`, `d-MMM-yy`, `yyyy-MM-dd` or
    `d/M/yyyy` (month names in any case); two-digit years 69 to 99 are 19xx,
    others 20xx. Impossible dates and other text give null.

    Two-digit years are widened to four digits first, so each format is one
    strict ``try_to_date``.
    """
    s = strip_ws(col)
    two = F.right(s, F.lit(2))
    century = F.when(two >= "69", F.lit("19")).otherwise(F.lit("20"))
    widened = F.concat(F.regexp_replace(s, r"[0-9]{2}$", ""), century, two)
    return (
        F.when(s.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"), F.try_to_date(s, "d-MMM-yyyy"))
        .when(s.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"), F.try_to_date(widened, "d-MMM-yyyy"))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(s, "d/M/yyyy"))
    )


def parse_year_month(col: Column) -> Column:
    """First day of the month of a `yyyy-MM` text; null if it does not parse."""
    s = strip_ws(col)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd"))

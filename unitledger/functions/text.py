"""Scalar Column expressions for serials, dates, cell text and numbers.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing run of Unicode white space or byte-order marks.
_OUTER_WHITESPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"

# Longest leading decimal number: white space, sign, digits, point, exponent.
_LEADING_NUMBER = r"(?U)^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

# A comma after each digit that is followed by pairs of digits and then the
# last three: Indian digit grouping (12,34,567).
_INDIAN_GROUPS = r"(\d)(?=(?:\d\d)*\d{3}$)"


def clean_serial(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs, no-break spaces and case stay."""
    return F.trim(c)


def strip_whitespace(c: Column) -> Column:
    """Remove all leading and trailing Unicode white space and U+FEFF marks."""
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def canonical_serial(c: Column) -> Column:
    """One spelling for all keying variants of a serial: no outer white space, upper case; NULL for no serial."""
    spelled = F.upper(strip_whitespace(c))
    return F.when(spelled != "", spelled)


def iso_date(c: Column) -> Column:
    """The calendar date of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(c, "yyyy-MM-dd")


def calendar_days(start: Column, end: Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def as_of_date(value=None) -> Column:
    """The report date: ``value`` when given, else today's date on the cluster clock."""
    return F.current_date() if value is None else F.lit(value).cast("date")


def two_decimals(c: Column) -> Column:
    """Round half up to two decimals, as shown on the totals banner."""
    return F.round(c, 2).cast(T.DecimalType(38, 2))


def text_matches(text: Column, values: list, exact: bool) -> Column:
    """Case-folded test of ``text`` against literal ``values``: whole value or substring.

    NULL text never matches; an empty list matches nothing.
    """
    folded = F.lower(text)
    wanted = [F.lower(F.lit(v)) for v in values]
    if not wanted:
        return F.lit(False)
    if exact:
        hit = folded.isin(*wanted)
    else:
        hit = folded.contains(wanted[0])
        for w in wanted[1:]:
            hit = hit | folded.contains(w)
    return F.coalesce(hit, F.lit(False))


def cell_text(c: Column, data_type: T.DataType) -> Column:
    """A cell as the report grid shows it: numbers as digits, timestamps to the second."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, T.StringType):
        return c
    return c.cast("string")


def lenient_number(text: Column) -> Column:
    """The longest leading decimal number in ``text``; 0 when there is none.

    ``'12ab'`` is 12, ``'-1.5e2x'`` is -150, ``'1,200'`` is 1; NaN, empty and
    NULL are 0.
    """
    prefix = F.regexp_extract(text, _LEADING_NUMBER, 1)
    value = F.when(prefix != "", prefix.try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def indian_grouping(value: Column) -> Column:
    """Round half up to two decimals and group digits the Indian way.

    100000 gives ``1,00,000.00`` and -123 gives ``-123.00``.
    """
    rounded = two_decimals(value)
    plain = F.abs(rounded).cast("string")
    whole = F.substring_index(plain, ".", 1)
    fraction = F.substring_index(plain, ".", -1)
    grouped = F.regexp_replace(whole, _INDIAN_GROUPS, "$1,")
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, grouped, F.lit("."), fraction)

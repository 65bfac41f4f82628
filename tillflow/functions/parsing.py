"""Column expressions that type raw invoice CSV text.

An invoice line arrives as text.  These expressions turn each field into its
typed value, or null where the text does not parse, without ever raising (the
session may run in ANSI mode).  All are built-in Spark expressions, so they
run inside generated code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optionally signed decimal number with an optional exponent: 12, 2.675, .5, 1e3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The one invoice time layout the streaming job accepts.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
STRICT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The second layout the day split accepts: month/day/year hour:minute, no seconds.
SHORT_US_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
SHORT_US_TIME_FORMAT = "M/d/yyyy H:mm"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(text: str | Column) -> Column:
    """Trimmed text as a 64-bit integer; null if not ``[+-]digits`` or out of range."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_finite(x: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_decimal(text: str | Column) -> Column:
    """Trimmed decimal text (optional exponent) as a finite double, else null.

    ``nan``, ``inf``, ``free``, ``1.5d`` and hex floats do not qualify, and a
    value too large for a double does not either.
    """
    t = F.trim(_col(text))
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def parse_customer(text: str | Column) -> Column:
    """Customer number: the trimmed decimal text truncated to an integer, as digits.

    ``17850.0``, ``17850`` and `` 17850.9 `` all give ``17850``; text that is
    not a finite number gives null.
    """
    value = parse_decimal(text)
    whole = value - (value % F.lit(1.0))
    # Numbers of over 38 digits fit no decimal.
    return F.when(whole.isNotNull(), F.coalesce(whole.try_cast("decimal(38,0)").cast("string"), F.format_string("%.0f", whole)))


def parse_strict_time(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text that names a real time, else null."""
    t = _col(text)
    return F.when(t.rlike(STRICT_TIME_PATTERN), F.try_to_timestamp(t, F.lit(STRICT_TIME_FORMAT)))


def parse_split_time(text: str | Column) -> Column:
    """Invoice time in either layout the splitter accepts, else null.

    ``yyyy-MM-dd HH:mm:ss`` is tried first, then ``M/d/yyyy H:mm``; text that
    matches neither, or names an impossible time, gives null.
    """
    t = _col(text)
    return F.coalesce(
        parse_strict_time(t),
        F.when(t.rlike(SHORT_US_TIME_PATTERN), F.try_to_timestamp(t, F.lit(SHORT_US_TIME_FORMAT))),
    )


def clean_description(text: str | Column) -> Column:
    """Each comma becomes one space; nothing is trimmed; null becomes ``''``."""
    return F.coalesce(F.translate(_col(text), ",", " "), F.lit(""))


def text_or_empty(text: str | Column) -> Column:
    """The text as is, or ``''`` for null."""
    return F.coalesce(_col(text), F.lit(""))

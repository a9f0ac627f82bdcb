"""Strict text-to-value parsing for raw sensor exports.

Every raw column arrives as text.  These expressions turn text into typed
values with the rules the reports depend on, and they never raise: text that
does not follow the rule becomes NULL.  They are plain Catalyst expressions,
so they run inside whole-stage code generation on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written with ASCII digits: optional sign, digits with an
# optional decimal point, optional exponent.  Surrounding white space is
# allowed and ignored.  NaN, infinity, grouping commas and non-ASCII digits
# do not match.  Quantifiers are possessive (the pieces never need to give
# characters back), so a long junk value fails in linear time.
NUMBER_PATTERN = r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+$"

# The only accepted time layout; slashes in it become dashes.
TIMESTAMP_PATTERN = r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_DOUBLE_MAX = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to DOUBLE; anything that is not a plain decimal number is NULL.

    `' 21.40 '` is 21.4 and `'1e3'` is 1000.  `'NA'`, `''`, `'1,25'`,
    `'nan'`, `'inf'`, full-width digits and a Unicode minus give NULL, and so
    does a number too large for a double.
    """
    text = _col(c)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) <= F.lit(_DOUBLE_MAX)), value)


def parse_timestamp(c: Column | str) -> Column:
    """`YYYY/MM/DD HH:MM:SS` or `YYYY-MM-DD HH:MM:SS` text to TIMESTAMP_NTZ.

    Slashes count as dashes.  Any other layout, and impossible dates or
    times such as February 30 or hour 25, give NULL.  The result carries no
    time zone, so hour and day buckets never depend on the session zone.
    """
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))


# Doubles of this magnitude or more are whole numbers already.
_WHOLE_DOUBLES = float(2**52)


def truncate_toward_zero(c: Column | str) -> Column:
    """Drop the fractional part of a DOUBLE: 1.5 -> 1, -0.5 -> 0, NULL stays NULL.

    `floor` and `ceil` return BIGINT, so values too large for it, which have
    no fractional part anyway, are passed through unchanged.
    """
    value = _col(c)
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("double")
    return F.when(F.abs(value) >= F.lit(_WHOLE_DOUBLES), value).otherwise(truncated)


def format_timestamp(c: Column | str) -> Column:
    """TIMESTAMP_NTZ to `YYYY-MM-DD HH:MM:SS` text, NULL staying NULL."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def _without_end_zeros(text: Column) -> Column:
    """Decimal text without the zeros that end its fraction, and without the point if nothing follows it."""
    return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))


def format_number(c: Column | str) -> Column:
    """DOUBLE to plain decimal text that reads back to the same double.

    Spark prints small and large doubles in scientific notation (`1.0E-4`);
    the shortest decimal digits are kept here instead (`0.0001`).  Values
    with more than 18 decimals or beyond the decimal range keep Spark's own
    text, which always reads back exactly.

    Most numbers are printed without an exponent anyway and only lose their
    end zeros; the others take the much slower way through a decimal.
    """
    value = _col(c)
    # Zero is added to print -0.0 as 0.
    printed = (value + F.lit(0.0)).cast("string")
    # Twenty characters have room for 18 decimals at most.
    is_plain = (F.octet_length(printed) <= 20) & ~F.contains(printed, F.lit("E"))
    converted = _without_end_zeros(value.try_cast("decimal(38,18)").cast("string"))
    return (F.when(is_plain, _without_end_zeros(printed))
            .when(converted.try_cast("double") == value, converted).otherwise(value.cast("string")))

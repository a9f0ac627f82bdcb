"""Exact totals of DOUBLE readings, and means rounded from them.

Rounding a DOUBLE mean gives different answers on different engines and even
in different summation orders (1.005 is stored as 1.00499999...).  Reports
therefore sum values as the decimals they were written as and round the exact
quotient half away from zero with integer arithmetic, which is deterministic
at any data size.

A total is a struct of two decimals, the next lower whole number and the
fraction above it, so that a group may hold very large and very small values
at once.  Fractions keep 26 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION = "decimal(27,26)"
# Values of at least this magnitude do not fit a decimal.
EXACT_LIMIT = 1e38


def _total(whole: Column, fraction: Column) -> Column:
    """The struct of a sum given in two parts; its `whole` is NULL if either part is."""
    return F.struct(
        F.try_add(whole, F.floor(fraction)).try_cast("decimal(38,0)").alias("whole"),
        F.pmod(fraction, F.lit(1)).cast(FRACTION).alias("fraction"),
    )


def exact_total(c: Column | str) -> Column:
    """Aggregate: the exact total of a DOUBLE column; `whole` is NULL without values or on overflow.

    Spark converts a double to decimal through its text form, so `21.4`
    counts as exactly 21.4 rather than the binary neighbour.  (Before Java 19
    that text can be off in its last of 17 digits for values past 10^17.)
    Magnitudes of EXACT_LIMIT or more are left out; see `exact_total_holds`.
    """
    value = F.col(c) if isinstance(c, str) else c
    whole = value - value % F.lit(1.0)
    # A double has at most 17 digits: the larger it is, the fewer of them are decimals.
    fraction = (
        F.when(F.abs(value) < 1e10, (value.try_cast("decimal(36,26)") - whole.try_cast("decimal(10,0)")).cast(FRACTION))
        .when(F.abs(value) < 1e16, (value.try_cast("decimal(24,8)") - whole.try_cast("decimal(16,0)")).cast(FRACTION))
        .when(value.isNotNull(), F.lit(0).cast(FRACTION)))
    return _total(F.try_sum(whole.try_cast("decimal(38,0)")), F.try_sum(fraction))


def sum_of_totals(part: Column, values: Column) -> Column:
    """Aggregate: the total of partial totals, NULL unless every part with values has one.

    A partial total is NULL when its own sum overflowed; summing the rest
    would silently leave it out, so the whole total becomes NULL.
    """
    missing = F.max(F.when((values > 0) & part["whole"].isNull(), F.lit(1)).otherwise(F.lit(0)))
    return F.when(missing == 0, _total(F.try_sum(part["whole"]), F.try_sum(part["fraction"])))


def multiplied_total(total: Column, times: Column) -> Column:
    """A total multiplied by a whole number below 10^10."""
    times = times.try_cast("decimal(10,0)")
    return _total(F.try_multiply(total["whole"], times), F.try_multiply(total["fraction"], times))


def exact_total_holds(total: Column, values: Column, max_value: Column, min_value: Column) -> Column:
    """Whether the exact `total` of `values` present values is complete; callers use a DOUBLE sum where it is not."""
    fits = (max_value < F.lit(EXACT_LIMIT)) & (min_value > F.lit(-EXACT_LIMIT))
    return (values == 0) | (total["whole"].isNotNull() & fits)


def total_as_double(total: Column) -> Column:
    """The DOUBLE nearest to a total."""
    whole, fraction = total["whole"], total["fraction"]
    return F.coalesce(
        (whole.try_cast("decimal(11,0)") + fraction).cast("double"),
        (whole.try_cast("decimal(30,0)") + fraction.cast("decimal(8,7)")).cast("double"),
        whole.cast("double"))


def exact_quotient(total: Column, count: Column) -> Column:
    """The DOUBLE nearest to `total / count`, wherever 26 decimals of the quotient settle it."""
    plain = total_as_double(total) / count
    divided = F.try_divide(total["whole"].try_cast("decimal(11,0)") + total["fraction"], count.cast("decimal(20,0)"))
    return F.when(F.abs(plain) < 1e-9, plain).otherwise(F.coalesce(divided.cast("double"), plain))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the mean of a DOUBLE column's present values, the same in any order of summation; NULL without any.

    Groups holding a value too large for the exact total take a DOUBLE mean.
    """
    total, count = exact_total(c), F.count(c)
    holds = exact_total_holds(total, count, F.max(c), F.min(c))
    return F.when(count > 0, F.when(holds, exact_quotient(total, count)).otherwise(F.avg(c)))


def rounded_quotient(total: Column, count: Column, decimals: int = 2) -> Column:
    """`total / count` rounded half away from zero, as DOUBLE; NULL if either is NULL or too large.

    With `s = 2 * 10^decimals`, the rounded quotient in units of 10^-decimals
    is `floor((floor(s |total|) + n) / 2n)` with the sign of the total.
    Integer division keeps it exact for any group size.
    """
    whole, scale = total["whole"], F.lit(2 * 10**decimals)
    part = total["fraction"] * scale
    # try_ arithmetic: a total too large for it gives NULL rather than failing the job.
    size = F.try_multiply(F.abs(whole), scale).try_cast("decimal(38,0)")
    n = count.cast("decimal(20,0)")
    numerator = F.try_add(size + F.when(whole < 0, -F.ceil(part)).otherwise(F.floor(part)), n).try_cast("decimal(38,0)")
    denominator = n * 2
    steps = F.floor(F.try_divide(numerator, denominator))
    # try_divide on DECIMAL keeps only a few fractional digits; correct the
    # floor when rounding of the quotient pushed it up to the next integer.
    steps = F.when(steps * denominator > numerator, steps - 1).otherwise(steps)
    signed = F.when(whole < 0, -steps).otherwise(steps)
    return F.when(count > 0, signed.cast("double") / F.lit(float(10**decimals)))

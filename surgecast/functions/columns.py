"""Column helpers: parsing, rounding, trimming and time arithmetic.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. No thousands
# separators, exponents, or words such as "Suppressed".
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An optional sign followed by digits only.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# English month names in calendar order.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: str | Column) -> Column:
    """Text read as a plain decimal number (double); anything else is null."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double"))


def plain_integer(c: str | Column) -> Column:
    """Text read as an integer (bigint); anything else is null."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_INTEGER_PATTERN), c.try_cast("bigint"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals by scaling, rounding half to even, and unscaling."""
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def at_least_one(c: str | Column) -> Column:
    """``max(x, 1)`` that keeps nulls (``greatest`` would turn a null into 1)."""
    c = col_(c)
    return F.when(c < 1, F.lit(1)).otherwise(c)


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def month_number(c: str | Column) -> Column:
    """English month name to 1..12; unknown names give null."""
    pairs = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), col_(c))


def window_start(ts: str | Column, hours: int = 6) -> Column:
    """Start of the tumbling window of ``hours`` holding ``ts`` (aligned to the UTC epoch)."""
    return F.window(col_(ts), f"{hours} hours").start


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col_(ts))


def hour_of_day(ts: str | Column) -> Column:
    """UTC hour 0..23, independent of the session time zone."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def weekday_monday0(ts: str | Column) -> Column:
    """UTC weekday with Monday = 0 (1970-01-01 was a Thursday, weekday 3)."""
    days = F.floor(epoch_micros(ts) / F.lit(86_400_000_000))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where neither side is null or NaN (an aggregate).

    Null with fewer than two such rows, or where either side has one value only.
    """
    x, y = col_(x).cast("double"), col_(y).cast("double")
    both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    x, y = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))

"""Exact money arithmetic.

Tables store amounts as doubles with cent precision. Floating-point sums depend on row order, so all
sums and comparisons use integer cents, which are converted back to amounts at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    count,
    count_if,
    format_string,
    lit,
    raise_error,
    rint,
    signum,
    try_divide,
    when,
)

from stallbook.functions import ColumnOrName, as_column

WIDE_INTEGER = "decimal(30,0)"
# Two amounts below this many cents can be added without 64-bit overflow.
MAX_CENTS = 2.0**62


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents. An out-of-range amount fails the job with an error reporting its value."""
    cents = rint(as_column(amount) * 100)
    overflow_error = raise_error(
        format_string("The amount %s is too large to be summed to the cent.", amount)
    )
    return when(F.abs(cents) >= MAX_CENTS, overflow_error).otherwise(cents.cast("long"))


def to_amount(cents: ColumnOrName) -> Column:
    """Convert cents to the nearest double amount."""
    return as_column(cents) / 100


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum an integer column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(column), lit(0))


def sum_cents(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount column in cents, or 0 if there are no values."""
    return sum_or_zero(to_cents(amount))


def sum_amounts(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount column in currency units, or 0 if there are no values."""
    return to_amount(sum_cents(amount))


def item_cents() -> Column:
    """Return an item's price plus freight in cents, or null if either is null."""
    return to_cents("price") + to_cents("freight_value")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `percent` of two integers, rounded half away from zero to two decimals.

    Integer division determines the last digit, so floating-point error cannot round an exact tie the wrong way.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    abs_numerator = F.abs(numerator).cast(WIDE_INTEGER)
    abs_denominator = F.abs(denominator).cast(WIDE_INTEGER)
    basis_points = call_function(
        "div", abs_numerator * 20_000 + abs_denominator, abs_denominator * 2
    )
    return when(
        denominator != 0,
        basis_points * (signum(numerator) * signum(denominator)).cast("long") / 100,
    )


def rounded_mean(column: ColumnOrName) -> Column:
    """Return the mean of a double column, rounded half away from zero to two decimals.

    The inner rounding removes floating-point summation error, which would otherwise determine how ties round.
    """
    return F.round(F.round(avg(column), 9), 2)


def share_where(condition: ColumnOrName) -> Column:
    """Return the fraction of a group's rows that satisfy `condition`, or null if there are no rows."""
    return try_divide(count_if(condition), count("*"))

"""Exact arithmetic for money and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, lit, nullif, rint


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def to_fixed_point(value: Column, scale_factor: int) -> Column:
    """Convert a double to a fixed-point integer: its shortest decimal representation times ``scale_factor``, floored.

    For example, 1.005 scaled by 1000 gives 1005, although its binary value is slightly less. Doubles sort in the same
    order as their shortest decimals, so comparing with the nearest fixed-point value as a double is exact for results
    of up to 15 digits, and much cheaper than casting each value to a decimal.
    """
    rounded = rint(value * scale_factor)
    return rounded.try_cast("long") - (value < rounded / scale_factor).cast("long")


def ratio(numerator: Column, denominator: Column, precision: int = 9) -> Column:
    """Return the exact quotient, rounded once (half away from zero) to ``decimal(precision, 2)``.

    The result is null when the denominator is zero. ``round(avg(x), 2)`` would round twice, because
    ``avg`` has its own fixed scale. Truncating the quotient to three decimal places first does not
    affect the rounded result.
    """
    thousandths = integer_divide(numerator * Decimal(1000), nullif(denominator, lit(0)))
    return (thousandths * Decimal("0.001")).cast(f"decimal({precision},2)")


def percentage(part: Column, total: Column, precision: int = 5) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`ratio`."""
    return ratio(part * Decimal(100), total, precision)


def mean_ceiling(value: Column) -> Column:
    """Return an aggregate expression for the ceiling of the exact mean of an integer column.

    An integer is less than the result if and only if it is less than the mean.
    """
    total = F.sum(value.cast("decimal(28,0)"))
    count = greatest(F.count(value), lit(1))
    return integer_divide(total, count) + (total % count > 0).cast("long")

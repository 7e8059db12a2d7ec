"""Exact arithmetic for monetary amounts and percentages.

Amounts arrive as doubles but represent decimals: 10.1 means exactly 10.10. Decimal arithmetic
rounds half-cent ties correctly and makes sums independent of how rows are partitioned.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nanvl,
    nullifzero,
    rint,
    try_divide,
    when,
)

# Both types leave enough precision to multiply by a 32-bit factor. The first preserves the digits of
# doubles below one billion; the second preserves those of larger values.
_FACTOR_TYPES = ("decimal(27,18)", "decimal(27,7)")
_AMOUNT_TYPE = "decimal(28,10)"
_AMOUNT_LIMIT = 1e18


def exact(amount: Column) -> Column:
    """Cast an amount to a decimal that is safe to sum. Returns null if non-finite or at least 10^18 in magnitude."""
    return amount.try_cast(_AMOUNT_TYPE)


def exact_sum(column: str) -> Column:
    """Return the decimal sum of the values that `exact` can represent, or null if there are none."""
    return F.sum(exact(col(column)))


def overflow_sum(column: str) -> Column:
    """Return the sum, as a double, of the finite amounts that are too large for `exact_sum`."""
    amount = col(column)
    return F.sum(
        when((F.abs(amount) >= _AMOUNT_LIMIT) & (F.abs(amount) < math.inf), amount)
    )


def combine_sums(exact_part: Column, overflow_part: Column) -> Column:
    """Add an `exact_sum` and an `overflow_sum` as doubles. Returns null only if both are null."""
    exact_part = exact_part.cast("double")
    return coalesce(exact_part + overflow_part, exact_part, overflow_part)


def amount_sum(column: str) -> Column:
    """Sum a column of amounts of any magnitude. Returns null if there are no values."""
    return combine_sums(exact_sum(column), overflow_sum(column))


def times_in_cents(amount: Column, factor: Column) -> Column:
    """Multiply an amount exactly by an integer or decimal, then round to cents, half away from zero."""
    products = (
        F.round(amount.try_cast(decimal_type) * factor, 2).cast("double")
        for decimal_type in _FACTOR_TYPES
    )
    return coalesce(*products, amount * factor)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return ``scale * numerator / denominator`` rounded half away from zero to two decimal places.

    Both operands must be integers or decimals. The quotient is truncated to three decimal places, which
    is all the rounding needs, so no intermediate result is rounded. Returns null for a zero denominator.
    """
    thousandths = call_function(
        "div", numerator * (1000 * scale), nullifzero(denominator)
    )
    return F.round(thousandths, -1) / 1000


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return an exact percentage rounded to two decimal places, or null if ``whole`` is zero."""
    return rounded_ratio(part, whole, 100)


def percent(part: Column, whole: Column) -> Column:
    """Return an unrounded percentage, or null if ``whole`` is zero."""
    return try_divide((part * 100).cast("double"), whole.cast("double"))


def variance_percent(actual: Column, budget: Column) -> Column:
    """Return the percentage over budget, rounded to two decimal places. Falls back to doubles on decimal overflow."""
    approximate = nanvl(F.round(percent(actual - budget, budget), 2), lit(None))
    return coalesce(
        rounded_percent(exact(actual) - exact(budget), exact(budget)), approximate
    )


def to_hundredths(value: Column) -> Column:
    """Convert a value with two decimal places to an integer number of hundredths."""
    return rint(value * 100).cast("bigint")

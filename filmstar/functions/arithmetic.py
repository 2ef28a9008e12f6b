"""Arithmetic helpers for overflow-safe sums and means that avoid double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmstar.functions.columns import ColumnOrName, as_column

# Represents any bigint or rating without loss of precision.
_MEASURE_TYPE = "decimal(28,1)"


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact integer quotient as a bigint, discarding the remainder."""
    return F.call_function("div", dividend, divisor)


def decimal_sum(col: ColumnOrName) -> Column:
    """Sum an integer column as decimal(38,0) to avoid 64-bit overflow."""
    return F.sum(as_column(col).cast("decimal(28,0)"))


def variance_or_null(col: ColumnOrName) -> Column:
    """Return the population variance, or null for constant input to avoid floating-point noise."""
    return F.when(F.min(col) < F.max(col), F.var_pop(col))


def rounded_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Round ``total / count`` half away from zero to two decimals; return null if ``count`` is 0.

    Decimal division already rounds its result, so rounding again can be off by 0.01. Truncating
    the quotient to three decimals preserves the digit that determines the rounding direction.
    """
    total = as_column(total)
    count = F.nullifzero(count)
    integer_part = integer_divide(total, count)
    thousandths = integer_divide(total % count * Decimal(1000), count)
    return F.round(integer_part + thousandths * Decimal("0.001"), 2).cast(
        "decimal(22,2)"
    )


def rounded_mean(col: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Compute the exact mean of the non-null values, rounded to two decimals.

    If given, ``weight`` is used as each row's frequency weight.
    """
    col = as_column(col).cast(_MEASURE_TYPE)
    if weight is None:
        return rounded_ratio(F.sum(col), F.count(col))
    weight = as_column(weight)
    return rounded_ratio(
        F.sum(col * weight), decimal_sum(F.when(col.isNotNull(), weight))
    )

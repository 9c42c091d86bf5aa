"""Statistics computed from a count, a sum and a sum of squares.

All three are integers, so they aggregate exactly across partitions, batches and days, and the
results do not depend on row order. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

from chatterlens.functions.columns import ColumnOrName

_DIGIT_BASE = 10**12
_DIGITS = 4
_BIGINT_HEADROOM = (2**63 - 1) // _DIGIT_BASE


def wide(expression: str) -> str:
    """Build SQL that casts an integer to a 38-digit decimal so count products cannot overflow."""
    return f"CAST({expression} AS DECIMAL(38, 0))"


def scaled_variance(count: str, total: str, sum_sq: str) -> str:
    """Build SQL for the population variance times ``count`` squared, which is an exact integer."""
    return f"({wide(count)} * ({sum_sq}) - {wide(total)} * ({total}))"


def _scaled_variance_as_double(count: str, total: str, sum_sq: str) -> str:
    bigint_sql = f"try_multiply({count}, {sum_sq}) - try_multiply({total}, {total})"
    return f"coalesce(double({bigint_sql}), double({scaled_variance(count, total, sum_sq)}))"


def has_variance(count: str, total: str, sum_sq: str) -> Column:
    """Check whether the variance is positive, meaning the values are not all equal."""
    return expr(f"{_scaled_variance_as_double(count, total, sum_sq)} > 0")


def population_sd(count: str, total: str, sum_sq: str) -> Column:
    """Return the population standard deviation, which is exactly 0 if all values are equal."""
    scaled_variance_sql = _scaled_variance_as_double(count, total, sum_sq)
    return expr(f"sqrt({scaled_variance_sql} / (double({count}) * ({count})))")


def variation_coefficient(sd: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the signed coefficient of variation, ``sd / mean``, or null if the mean is 0."""
    return try_divide(sd, mean)


def variance_sort_key(count: str, total: str, sum_sq: str) -> Column:
    """Build an array sort key that orders rows by exact variance, for counts up to 10**12.

    Floating-point rounding can make close variances equal and equal ones differ. The key instead
    uses long division to compute the variance to 48 decimal places, enough to distinguish any two
    distinct variances. Nearly all counts are small enough to use bigint arithmetic.
    """

    def long_division(remainder: str, divisor: str) -> str:
        digits = []
        for _ in range(_DIGITS):
            digits.append(f"{remainder} * {_DIGIT_BASE} div {divisor}")
            remainder = f"({remainder} * {_DIGIT_BASE} % {divisor})"
        return f"array({', '.join(digits)})"

    fits_bigint = f"double({count}) * greatest({count}, {sum_sq}) <= {_BIGINT_HEADROOM}"
    bigint_sql = long_division(
        f"({count} * {sum_sq} - {total} * {total})", f"({count} * {count})"
    )
    decimal_sql = long_division(
        scaled_variance(count, total, sum_sq), f"({wide(count)} * {count})"
    )
    return expr(f"IF({fits_bigint}, {bigint_sql}, {decimal_sql})")

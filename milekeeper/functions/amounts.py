"""Exact decimal arithmetic. Operands are column names or SQL expressions.

Cleaning rounds half to even, so that rounding does not bias totals. Reports round half away from
zero, as their readers expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from milekeeper.functions.cells import COMPACT_DECIMAL_TYPE
from milekeeper.schema import MONEY

PERCENT_TYPE = "decimal(5,2)"
WIDE_DECIMAL_TYPE = "decimal(28,2)"
EXACT_TOTAL_TYPE = "decimal(38,10)"

_COMPACT_DECIMAL_LIMIT = 99_999


def null_if_negative(amount: str) -> Column:
    """Replace negative amounts with null. Zero is preserved."""
    return expr(f"CASE WHEN {amount} >= 0 THEN {amount} END")


def round_half_even(amount: str, scale: int, result_type: str) -> Column:
    """Round half to even to `scale` places. Return null if the result overflows `result_type`."""
    return expr(f"try_cast(bround({amount}, {scale}) AS {result_type})")


def total(amount: str, result_type: str = "bigint") -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return expr(
        f"coalesce(cast(sum({amount}) AS {result_type}), cast(0 AS {result_type}))"
    )


def short_name(name: str) -> str:
    """Return the compact decimal column's name. Where that column is set, the original is null."""
    return f"_short_{name}"


def to_compact_decimal(amount: str) -> Column:
    """Cast to a compact decimal for faster shuffles and sums. Return null if the cast is lossy."""
    compact_amount = f"cast({amount} AS {COMPACT_DECIMAL_TYPE})"
    return expr(f"""
        CASE WHEN {amount} > {_COMPACT_DECIMAL_LIMIT} OR {amount} < -{_COMPACT_DECIMAL_LIMIT} THEN NULL
             WHEN {compact_amount} = {amount} THEN {compact_amount}
        END
    """)


def sum_split_amounts(compact_amount: str, wide_amount: str) -> Column:
    """Aggregate amounts stored in either a compact or a wide decimal column into an exact sum.

    Returns null if there are no amounts, or if the sum of `wide_amount` exceeds 27 integer digits.
    """
    return expr(f"""
        CASE WHEN count({wide_amount}) = 0 THEN cast(sum({compact_amount}) AS {EXACT_TOTAL_TYPE})
             ELSE try_cast(try_sum({wide_amount}) AS decimal(37,10)) + coalesce(sum({compact_amount}), 0)
        END
    """)


def to_cents(amount: str) -> Column:
    """Convert a stored amount to integer cents, which Spark sums much faster than a wide decimal.

    To avoid overflow, use it only for sums over a bounded number of rows, such as one member's.
    """
    return expr(f"bigint({amount} * 100)")


def from_cents(cents: str) -> Column:
    """Convert integer cents to a decimal amount. This is the exact inverse of `to_cents`."""
    return expr(f"cast({cents} * 0.01 AS {WIDE_DECIMAL_TYPE})")


def ratio(dividend: str, divisor: str, result_type: str = MONEY) -> Column:
    """Divide exactly and round half away from zero to two places. Return null for a zero divisor.

    Spark's decimal division already rounds, and double rounding can be off by a cent. Subtracting
    the remainder first makes the division exact and truncates the quotient to three places.
    """
    scaled_dividend = f"cast({dividend} AS decimal(31,2)) * 1000"
    divisor = f"nullif(cast({divisor} AS decimal(31,2)), 0)"
    truncated = (
        f"({scaled_dividend} - {scaled_dividend} % {divisor}) / {divisor} * 0.001"
    )
    return expr(f"cast(round({truncated}, 2) AS {result_type})")


def percent(
    numerator: str, denominator: str, result_type: str = PERCENT_TYPE
) -> Column:
    """Return `numerator` as a percentage of `denominator`, with the same rounding as `ratio`."""
    return ratio(f"cast({numerator} AS decimal(29,2)) * 100", denominator, result_type)

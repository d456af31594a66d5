"""Null-safe and zero-safe arithmetic helpers, and exact rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    rint,
    try_divide,
    try_mod,
    when,
)

ColumnOrName = Column | str

MONEY = "decimal(24,2)"
CENT = Decimal("0.01")


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def money(value: ColumnOrName) -> Column:
    """Cast the value to the decimal type used for all aggregated amounts."""
    return column(value).cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    return (column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return money(column(cents) * CENT)


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(column(value), lit(0))


def clip_negative(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return greatest(column(value), lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if either operand is null or the denominator is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change: null if `previous` is null or 0, otherwise -1 if `current` is null."""
    return ratio(or_zero(current) - column(previous), previous)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate a decimal column to its mean, without the rounding that `avg` applies to decimals."""
    return ratio(F.sum(value), count(value))


def rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide integers or decimals exactly, rounding half away from zero. Return null if the denominator is zero.

    Floating point is much faster, so it is used when its error cannot affect the result: the scaled quotient is below
    1e12 and not close to a rounding tie. Otherwise the quotient is truncated to one extra digit before rounding,
    because plain decimal division would cause double rounding.
    """
    estimate = ratio(numerator, denominator) * 10.0**places
    is_float_safe = (F.abs(estimate) < 1e12) & (
        F.abs(estimate - rint(estimate)) < 0.499
    )
    scaled_numerator = column(numerator) * Decimal(10 ** (places + 1))
    truncated = try_divide(
        scaled_numerator - try_mod(scaled_numerator, denominator), denominator
    )
    rounded = when(is_float_safe, rint(estimate).cast("bigint")).otherwise(
        F.round(truncated / 10).cast("decimal(28,0)")
    )
    return rounded * Decimal(1).scaleb(-places)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 4
) -> Column:
    """Return a ratio in the format the marts store: a rounded decimal, or 0 if the denominator is zero."""
    return or_zero(rounded_quotient(numerator, denominator, places))

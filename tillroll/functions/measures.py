"""Derived line-item measures and exact rounding. Monetary amounts never use floating-point arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
)

from tillroll.model import TOTAL_TYPE


def discount_or_zero() -> Column:
    """`discount_applied`, where an omitted discount is 0.00."""
    return expr("coalesce(discount_applied, 0.00)")


def is_discounted() -> Column:
    """Check whether the item has a positive discount. A negative discount is a surcharge."""
    return expr("discount_applied > 0")


def unit_price() -> Column:
    """Return the unit price after the per-unit discount."""
    return expr("original_price - discount_applied")


def item_total() -> Column:
    """Return the net amount of the line item."""
    return col("quantity") * unit_price()


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return ((col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero, returning null if the divisor is 0."""
    return when(divisor != 0, call_function("div", dividend, divisor))


def discount_ratio() -> Column:
    """Return discount / price, rounded half away from zero to four decimal places, or null if the price is 0.

    Uses integer cents to avoid double rounding, because Spark's decimal division rounds before `round` is applied.
    """
    discount_cents = to_cents("discount_applied")
    price_cents = to_cents("original_price")
    half_basis_points = integer_divide(discount_cents * 20000, price_cents)
    basis_points = half_basis_points - integer_divide(half_basis_points, lit(2))
    return (basis_points.cast("decimal(15,0)") * lit(Decimal("0.0001"))).cast(
        "decimal(15,4)"
    )


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return total_or_zero(F.sum(amount))


def total_or_zero(amount: Column | str) -> Column:
    """Cast a summed amount to the type used by all reports, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def report_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts for reporting, rounding half to even to one decimal place. Null if `denominator` is 0."""
    return bround(
        try_divide(numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")),
        1,
    )


def report_percent(count: Column, total_count: Column) -> Column:
    """Return `count` as a percentage of `total_count`, rounded like `report_ratio`."""
    return report_ratio(count * 100, total_count).cast("decimal(4,1)")

"""Decimal arithmetic for money, ratios and percentages.

All results stay decimal: a Python float literal would turn an expression into a
double. ``F.round`` on a decimal rounds half away from zero. Divisions are
guarded so a zero or NULL denominator gives NULL instead of an ANSI error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_MONEY = "decimal(38,2)"


def money(col: Column) -> Column:
    """Round once, half away from zero, to cents as decimal(38,2)."""
    return F.round(col, 2).cast(REPORT_MONEY)


def as_decimal(col: Column, precision: int = 20, scale: int = 0) -> Column:
    return col.cast(f"decimal({precision},{scale})")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is NULL or 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded once to 2 places; NULL when whole is NULL or 0.

    Amounts are counted in cents and divided as integers, half away from zero,
    since a decimal quotient is itself rounded before its last places.
    """
    cents = lambda amount: F.abs(amount.cast("decimal(26,2)") * 100).cast("decimal(28,0)")
    divisor = F.nullif(cents(whole), F.lit(0))
    hundredths = F.call_function("div", cents(part) * 20_000 + divisor, divisor * 2).cast("decimal(20,0)")
    sign = (F.signum(part) * F.signum(whole)).cast("decimal(1,0)")
    return (hundredths * sign * F.lit(Decimal("0.01"))).cast(REPORT_MONEY)


def count_percent(count: Column, total: Column) -> Column:
    """Share of a row count in a total row count, in percent to 2 places."""
    return money(ratio(as_decimal(count) * F.lit(100), as_decimal(total)))


def mean(total: Column, count: Column) -> Column:
    """Sum over count rounded once to cents; NULL when the count is 0."""
    return money(ratio(total, as_decimal(count)))


def responsibility(claim: Column, coverage: Column) -> Column:
    """Claim minus coverage; NULL coverage counts as 0, a NULL claim gives NULL."""
    return claim - F.coalesce(coverage, F.lit(0))

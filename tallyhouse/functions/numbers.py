"""Exact arithmetic on integers and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"
"""SQL type of all monetary totals."""


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to floating point."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    return money_or_zero(F.sum(amount))

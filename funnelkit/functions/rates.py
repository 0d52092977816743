"""Ratios that stay null, instead of failing, on a zero denominator."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def numeric_bound(precision: int, scale: int) -> Column:
    """10^(precision - scale): the smallest absolute value a NUMERIC(precision, scale) cannot hold.

    A scale-0 literal of just enough digits, so comparing it with a decimal column
    widens to the column's scale instead of rounding the column.
    """
    return F.lit(Decimal(10 ** (precision - scale)))

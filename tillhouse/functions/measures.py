"""Arithmetic on money and quantities. Sums stay exact decimals; only ratios become doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(14,4)"
TOTAL_TYPE = "decimal(24,4)"
_SCALE_FACTOR = 10_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum a group's values, returning null if there are none."""
    return F.sum(value).cast(TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL_TYPE)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``, returning 0 if there are none."""
    return coalesce_zero(F.sum(F.when(condition, _to_column(value))))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def pro_rata(amount: Column | str, part: Column | str, whole: Column | str) -> Column:
    """Compute ``amount * part / whole`` for a positive ``whole``, rounded once to four places, half away from zero.

    Spark reduces the scale of high-precision decimal products and quotients, which would cause double
    rounding. Scaling the operands to integer ten-thousandths avoids that.
    """
    scaled_amount, scaled_part, scaled_whole = (
        (_to_column(value) * _SCALE_FACTOR).cast("decimal(25,0)")
        for value in (amount, part, whole)
    )
    product = scaled_amount * scaled_part
    dividend = F.abs(product) * 2 + scaled_whole
    divisor = scaled_whole * 2
    magnitude = ((dividend - dividend % divisor) / divisor / _SCALE_FACTOR).cast(
        TOTAL_TYPE
    )
    return F.when(product < 0, -magnitude).otherwise(magnitude)

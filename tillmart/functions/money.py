"""Exact money arithmetic. Amounts stay decimal, so totals do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.schemas import TOTAL_TYPE


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast the amount to `TOTAL_TYPE`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_amount(amount: Column | str = "total_cost") -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amount_or_zero(amount: Column | str = "total_cost") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def apply_rate(amount: Column, rate: Decimal) -> Column:
    """Multiply an amount by a rate and round to cents, with ties rounded away from zero."""
    return F.round(amount * F.lit(Decimal(str(rate))), 2).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

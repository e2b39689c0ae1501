"""Exact decimal arithmetic for money and rates.

Spark's ``avg`` over decimals keeps only a few fraction digits, which can flip
a half-cent rounding, and a Python float literal turns a rate into a double.
These helpers divide exact decimals with enough scale and round half away from
zero, the rounding of ``CAST(x AS NUMERIC(15,2))`` and ``ROUND(x, 2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.time import strict_cast
from ledgerlake.schemas import MONEY, RATE, TOTAL_MONEY


def to_cents(col: Column) -> Column:
    """Round money to two places, halves away from zero; 10^13 or more fails the job."""
    return strict_cast(col, "decimal(15,2)", "money")


def total_money(col: Column) -> Column:
    return col.cast(TOTAL_MONEY)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded to cents, or 0 when the count is 0 or null.

    ``total`` is a sum of cents; the quotient keeps 15 fraction digits, far more
    than rounding to cents needs.
    """
    quotient = total.cast("decimal(25,2)") / count.cast("decimal(20,0)")
    return F.when(F.coalesce(count, F.lit(0)) == 0, F.lit(0).cast(MONEY)).otherwise(
        F.round(quotient, 2).cast(MONEY)
    )


def rate_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to two places, or 0 when ``whole`` is 0 or null."""
    quotient = (part * F.lit(100)).cast("decimal(20,0)") / whole.cast("decimal(20,0)")
    return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit(0).cast(RATE)).otherwise(
        F.round(quotient, 2).cast(RATE)
    )

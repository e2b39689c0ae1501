"""Fraud scoring and risk classification rules, as column expressions.

Thresholds default to the rules the gold layer uses and can be changed per call.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNALS = ("signal_high_value", "signal_rapid_succession", "signal_foreign_transaction")


def fraud_signal_count(*signals: Column) -> Column:
    """How many of the signals are true; a null signal counts as false. Never null."""
    cols = signals or tuple(F.col(s) for s in SIGNALS)
    total = None
    for s in cols:
        one = F.when(s, F.lit(1)).otherwise(F.lit(0))
        total = one if total is None else total + one
    return total.cast("int")


def is_fraud_flagged(count: Column, at_least: int = 2) -> Column:
    return count >= F.lit(at_least)


def risk_classification(count: Column) -> Column:
    """0 signals is clean, 1 is suspicious, more is high risk."""
    return (
        F.when(count == 0, F.lit("clean"))
        .when(count == 1, F.lit("suspicious"))
        .otherwise(F.lit("high_risk"))
    )


def overall_risk_profile(
    risk_level: Column,
    fraud_flags: Column,
    negative_accounts: Column,
    many_flags: int = 3,
) -> Column:
    """First match wins: high, then medium, else low. Null or unknown levels count as neither."""
    return (
        F.when(
            (risk_level == "high") | (fraud_flags > many_flags) | (negative_accounts > 0),
            F.lit("high_risk"),
        )
        .when((risk_level == "medium") | fraud_flags.between(1, many_flags), F.lit("medium_risk"))
        .otherwise(F.lit("low_risk"))
    )


def signal_high_value(amount: Column, average: Column, factor: float | int = 3) -> Column:
    """Amount strictly above ``factor`` times the average; false when the average is null."""
    exact = F.lit(Decimal(str(factor)))  # a binary fraction would move the limit
    return F.coalesce(amount > average * exact, F.lit(False))


def is_negative_balance(balance: Column) -> Column:
    return balance < 0

"""Silver layer: required fields enforced, text cleaned, money in cents, dates parsed.

Each entity has a validity predicate and a projection. The predicate runs on
the raw values before any cast (an amount of 0.004 passes and becomes 0.00),
and Catalyst pushes its null checks into the Parquet scan. Casts are strict
(``functions.time.strict_cast``), so a surviving row with unparseable dates or
money of 10^13 fails the build whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import clean_code, iso_date, iso_timestamp, title_case, to_cents, trim_spaces


def _customer_rules() -> list[tuple[str, Column]]:
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_full_name", F.col("full_name").isNull()),
        ("null_email", F.col("email").isNull()),
        ("email_without_at", ~F.col("email").contains("@")),
    ]


def _account_rules() -> list[tuple[str, Column]]:
    return [
        ("null_account_id", F.col("account_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_balance", F.col("balance").isNull()),
    ]


def _transaction_rules() -> list[tuple[str, Column]]:
    return [
        ("null_transaction_id", F.col("transaction_id").isNull()),
        ("null_account_id", F.col("account_id").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("non_positive_amount", F.col("amount") <= 0),
    ]


_RULES = {
    "customers": _customer_rules,
    "accounts": _account_rules,
    "transactions": _transaction_rules,
}


def reject_rules(entity: str) -> list[tuple[str, Column]]:
    """(reason, breaks-rule predicate) pairs in the order they are checked."""
    return _RULES[entity]()


def is_valid(entity: str) -> Column:
    """True for raw rows the silver layer keeps."""
    cond = None
    for _, breaks in reject_rules(entity):
        ok = ~breaks
        cond = ok if cond is None else cond & ok
    return cond


def reject_reason(entity: str) -> Column:
    """The first rule a raw row breaks, or null when the row is kept."""
    expr = None
    for reason, breaks in reversed(reject_rules(entity)):
        expr = F.when(breaks, F.lit(reason)) if expr is None else F.when(breaks, F.lit(reason)).otherwise(expr)
    return expr


def valid_customer() -> Column:
    return is_valid("customers")


def valid_account() -> Column:
    return is_valid("accounts")


def valid_transaction() -> Column:
    return is_valid("transactions")


def _kept(valid: Column, expr: Column) -> Column:
    """``expr`` evaluated only on rows silver keeps (``valid`` is the entity's predicate).

    Catalyst may push a later filter on a cast column below the validity
    filter; guarding the strict cast keeps rejected rows with junk text from
    failing the job, while a kept row with bad text still fails it.
    """
    return F.when(valid, expr)


def silver_customers(raw: DataFrame) -> DataFrame:
    valid = valid_customer()
    return raw.filter(valid).select(
        "customer_id",
        title_case(trim_spaces(F.col("full_name"))).alias("full_name"),
        clean_code(F.col("email")).alias("email"),
        trim_spaces(F.col("phone")).alias("phone"),
        _kept(valid, iso_date(F.col("date_of_birth"))).alias("date_of_birth"),
        trim_spaces(F.col("address")).alias("address"),
        clean_code(F.col("risk_level")).alias("risk_level"),
        clean_code(F.col("customer_segment")).alias("customer_segment"),
        _kept(valid, iso_timestamp(F.col("created_at"))).alias("created_at"),
        "is_active",
        "ingested_at",
        "partition_date",
    )


def silver_accounts(raw: DataFrame) -> DataFrame:
    valid = valid_account()
    return raw.filter(valid).select(
        "account_id",
        "customer_id",
        clean_code(F.col("account_type")).alias("account_type"),
        clean_code(F.col("account_status")).alias("account_status"),
        _kept(valid, to_cents(F.col("balance"))).alias("balance"),
        clean_code(F.col("currency"), "upper").alias("currency"),
        _kept(valid, to_cents(F.col("credit_limit"))).alias("credit_limit"),
        _kept(valid, iso_date(F.col("opened_date"))).alias("opened_date"),
        _kept(valid, iso_date(F.col("last_activity_date"))).alias("last_activity_date"),
        "is_negative_balance",
        "ingested_at",
        "partition_date",
    )


def silver_transactions(raw: DataFrame) -> DataFrame:
    valid = valid_transaction()
    return raw.filter(valid).select(
        "transaction_id",
        "account_id",
        clean_code(F.col("transaction_type")).alias("transaction_type"),
        _kept(valid, to_cents(F.col("amount"))).alias("amount"),
        clean_code(F.col("currency"), "upper").alias("currency"),
        trim_spaces(F.col("merchant_name")).alias("merchant_name"),
        clean_code(F.col("merchant_category")).alias("merchant_category"),
        clean_code(F.col("transaction_status")).alias("transaction_status"),
        _kept(valid, iso_timestamp(F.col("timestamp"))).alias("transaction_timestamp"),
        clean_code(F.col("location_country"), "upper").alias("location_country"),
        "is_foreign_transaction",
        "signal_high_value",
        "signal_rapid_succession",
        "signal_foreign_transaction",
        _kept(valid, to_cents(F.col("avg_account_amount"))).alias("avg_account_amount"),
        "ingested_at",
        "partition_date",
    )


SILVER = {
    "customers": silver_customers,
    "accounts": silver_accounts,
    "transactions": silver_transactions,
}


def silver(raw: DataFrame, entity: str) -> DataFrame:
    return SILVER[entity](raw)

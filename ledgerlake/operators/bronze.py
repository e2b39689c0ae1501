"""Bronze layer: the raw tables exposed unchanged, as views over all run dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.schemas import raw_columns


def bronze(raw: DataFrame, entity: str) -> DataFrame:
    """All raw rows and columns of an entity, untouched: no filter, trim or cast."""
    return raw.select(*raw_columns(entity))


def bronze_customers(raw: DataFrame) -> DataFrame:
    return bronze(raw, "customers")


def bronze_accounts(raw: DataFrame) -> DataFrame:
    return bronze(raw, "accounts")


def bronze_transactions(raw: DataFrame) -> DataFrame:
    return bronze(raw, "transactions")

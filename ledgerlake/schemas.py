"""Column layouts of the three feed entities and their raw tables.

The raw tables keep the feed's text as sent: ids, codes and dates are strings,
money is ``decimal(38,18)`` and flags are booleans. Each raw table adds the
load time ``ingested_at`` and the run date ``partition_date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_RAW = T.DecimalType(38, 18)
MONEY = T.DecimalType(15, 2)
TOTAL_MONEY = T.DecimalType(38, 2)
RATE = T.DecimalType(5, 2)

ENTITIES = ("customers", "accounts", "transactions")

# Feed fields of each entity, in raw-table order, with their raw types.
CUSTOMER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("customer_id", T.StringType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("date_of_birth", T.StringType()),
    ("address", T.StringType()),
    ("risk_level", T.StringType()),
    ("customer_segment", T.StringType()),
    ("created_at", T.StringType()),
    ("is_active", T.BooleanType()),
)

ACCOUNT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("account_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("account_type", T.StringType()),
    ("account_status", T.StringType()),
    ("balance", MONEY_RAW),
    ("currency", T.StringType()),
    ("credit_limit", MONEY_RAW),
    ("opened_date", T.StringType()),
    ("last_activity_date", T.StringType()),
    ("is_negative_balance", T.BooleanType()),
)

TRANSACTION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("transaction_id", T.StringType()),
    ("account_id", T.StringType()),
    ("transaction_type", T.StringType()),
    ("amount", MONEY_RAW),
    ("currency", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_category", T.StringType()),
    ("transaction_status", T.StringType()),
    ("timestamp", T.StringType()),
    ("location_country", T.StringType()),
    ("is_foreign_transaction", T.BooleanType()),
    ("signal_high_value", T.BooleanType()),
    ("signal_rapid_succession", T.BooleanType()),
    ("signal_foreign_transaction", T.BooleanType()),
    ("avg_account_amount", MONEY_RAW),
)

FEED_FIELDS = {
    "customers": CUSTOMER_FIELDS,
    "accounts": ACCOUNT_FIELDS,
    "transactions": TRANSACTION_FIELDS,
}

AUDIT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("ingested_at", T.TimestampNTZType()),
    ("partition_date", T.DateType()),
)

RAW_TABLES = {
    "customers": "raw_customers",
    "accounts": "raw_accounts",
    "transactions": "raw_transactions",
}

ID_COLUMNS = {
    "customers": "customer_id",
    "accounts": "account_id",
    "transactions": "transaction_id",
}


def raw_schema(entity: str) -> T.StructType:
    """Schema of an entity's raw table: feed fields, then the audit columns."""
    fields = FEED_FIELDS[entity] + AUDIT_FIELDS
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def feed_columns(entity: str) -> list[str]:
    return [n for n, _ in FEED_FIELDS[entity]]


def raw_columns(entity: str) -> list[str]:
    return [n for n, _ in FEED_FIELDS[entity] + AUDIT_FIELDS]

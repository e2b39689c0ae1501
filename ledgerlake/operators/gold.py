"""Gold layer: scored transactions, account summaries and customer risk profiles.

The gold tables keep the layer's documented multiplicity: silver is not
deduplicated, so a transaction whose account has k silver rows (one per
snapshot) is scored k times, an account summary counts those k copies, and a
customer profile sums its account rows. Only ``gold_transactions_flagged``
materialises that product. The summaries reach the same numbers without it:
transactions are aggregated per account first (a partial aggregate that
collapses even the hottest account to one row per task) and the totals are
then multiplied by the account's row count. That removes the skewed join from
every aggregate and shrinks the shuffle to one row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import exact_mean, rate_pct, total_money
from ledgerlake.operators.scoring import (
    fraud_signal_count,
    is_fraud_flagged,
    overall_risk_profile,
    risk_classification,
)
from ledgerlake.operators.skew import salted_join
from ledgerlake.schemas import MONEY, RATE

FLAGGED_COLUMNS = [
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "currency",
    "merchant_name",
    "merchant_category",
    "transaction_status",
    "transaction_timestamp",
    "location_country",
    "signal_high_value",
    "signal_rapid_succession",
    "signal_foreign_transaction",
    "fraud_signal_count",
    "is_fraud_flagged",
    "risk_classification",
    "account_type",
    "account_status",
    "partition_date",
]

ACCOUNT_SUMMARY_COLUMNS = [
    "account_id",
    "customer_id",
    "account_type",
    "account_status",
    "balance",
    "currency",
    "credit_limit",
    "is_negative_balance",
    "total_transactions",
    "total_volume",
    "avg_transaction_amount",
    "max_transaction_amount",
    "fraud_flagged_count",
    "completed_volume",
    "fraud_rate_pct",
    "partition_date",
]

CUSTOMER_RISK_COLUMNS = [
    "customer_id",
    "full_name",
    "email",
    "risk_level",
    "customer_segment",
    "is_active",
    "total_accounts",
    "total_transactions",
    "total_volume",
    "total_fraud_flags",
    "negative_balance_accounts",
    "max_account_fraud_rate",
    "overall_risk_profile",
    "partition_date",
]


def score_transactions(txns: DataFrame) -> DataFrame:
    """Add the signal count, the fraud flag and the risk class to silver transactions."""
    count = fraud_signal_count()
    return txns.withColumns(
        {
            "fraud_signal_count": count,
            "is_fraud_flagged": is_fraud_flagged(count),
            "risk_classification": risk_classification(count),
        }
    )


def gold_transactions_flagged(txns: DataFrame, accounts: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Every silver transaction, scored, once per silver row of its account.

    Transactions without a matching account stay, with null account type and
    status. The join is salted on the heaviest account ids; pass ``hot`` (see
    ``skew.hot_keys``) when ``txns`` is expensive to recompute, so the sample
    is drawn from a cheaper source.
    """
    scored = score_transactions(txns).select(*[c for c in FLAGGED_COLUMNS if c not in ("account_type", "account_status")])
    acct = accounts.select("account_id", "account_type", "account_status")
    return salted_join(scored, acct, "account_id", "left", hot=hot).select(*FLAGGED_COLUMNS)


def account_row_counts(accounts: DataFrame) -> DataFrame:
    """(account_id, k): how many silver rows each account has."""
    return accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("k"))


def transaction_stats(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per-group transaction totals of scored transactions, counted once per transaction row."""
    amount = F.col("amount")
    flagged = F.col("is_fraud_flagged")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).alias("volume"),
        F.max(amount).alias("max_amount"),
        F.count_if(flagged).alias("flagged"),
        F.sum(F.when(flagged, amount).otherwise(F.lit(0))).alias("flagged_volume"),
        F.sum(F.when(F.col("transaction_status") == "completed", amount).otherwise(F.lit(0))).alias("completed_volume"),
        F.count_if(F.col("risk_classification") == "clean").alias("clean"),
        F.count_if(F.col("risk_classification") == "suspicious").alias("suspicious"),
        F.count_if(F.col("risk_classification") == "high_risk").alias("high_risk"),
        F.count_if(F.col("signal_foreign_transaction")).alias("foreign_signals"),
    )


def weighted_flagged_stats(txns: DataFrame, accounts: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of ``gold_transactions_flagged`` grouped by transaction columns ``keys``.

    Each transaction row counts once per silver row of its account, or once if
    its account is unknown, exactly as in the materialised gold table. The
    transactions are pre-aggregated per (account, keys) before the join, so the
    hottest account reaches the join as a handful of rows.
    """
    pre_keys = ["account_id", *[k for k in keys if k != "account_id"]]
    per_account = transaction_stats(score_transactions(txns), pre_keys)
    weighted = per_account.join(account_row_counts(accounts), "account_id", "left").withColumn(
        "w", F.coalesce(F.col("k"), F.lit(1))
    )
    w = F.col("w")
    return weighted.groupBy(*keys).agg(
        F.sum(F.col("n") * w).alias("transactions"),
        F.sum(F.col("clean") * w).alias("clean"),
        F.sum(F.col("suspicious") * w).alias("suspicious"),
        F.sum(F.col("high_risk") * w).alias("high_risk"),
        F.sum(F.col("flagged") * w).alias("flagged"),
        F.sum(F.col("foreign_signals") * w).alias("foreign_signals"),
        total_money(F.sum(F.col("volume") * w)).alias("volume"),
        total_money(F.sum(F.col("flagged_volume") * w)).alias("flagged_volume"),
        total_money(F.sum(F.col("completed_volume") * w)).alias("completed_volume"),
    )


def account_metrics(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account id in ``accounts``: the six summary metrics and the fraud rate.

    ``gold_transactions_flagged`` holds each transaction of the account k times
    (k = the account's silver rows), so counts and sums scale by k while the
    mean, the maximum and the rate do not change.
    """
    stats = transaction_stats(score_transactions(txns), ["account_id"]).join(
        account_row_counts(accounts), "account_id", "inner"
    )
    k = F.col("k")
    return stats.select(
        "account_id",
        (F.col("n") * k).alias("total_transactions"),
        total_money(F.col("volume") * k).alias("total_volume"),
        exact_mean(F.col("volume"), F.col("n")).alias("avg_transaction_amount"),
        F.col("max_amount").cast(MONEY).alias("max_transaction_amount"),
        (F.col("flagged") * k).alias("fraud_flagged_count"),
        total_money(F.col("completed_volume") * k).alias("completed_volume"),
        rate_pct(F.col("flagged"), F.col("n")).alias("fraud_rate_pct"),
    )


def attach_account_metrics(
    accounts: DataFrame, metrics: DataFrame, columns: tuple[str, ...] | list[str] | None = None
) -> DataFrame:
    """Keep every account row and zero-fill the metrics of accounts without transactions."""
    zero = {
        "total_transactions": F.lit(0).cast("bigint"),
        "total_volume": F.lit(0).cast("decimal(38,2)"),
        "avg_transaction_amount": F.lit(0).cast(MONEY),
        "max_transaction_amount": F.lit(0).cast(MONEY),
        "fraud_flagged_count": F.lit(0).cast("bigint"),
        "completed_volume": F.lit(0).cast("decimal(38,2)"),
        "fraud_rate_pct": F.lit(0).cast(RATE),
    }
    joined = accounts.join(metrics, "account_id", "left")
    return joined.select(
        *[F.coalesce(F.col(c), zero[c]).alias(c) if c in zero else F.col(c) for c in columns or ACCOUNT_SUMMARY_COLUMNS]
    )


def gold_account_summary(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per silver account row with its transaction metrics (see ``account_metrics``)."""
    return attach_account_metrics(accounts, account_metrics(txns, accounts))


def customer_metrics(summary: DataFrame) -> DataFrame:
    """Per customer id: totals over its account summary rows."""
    return summary.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.sum("total_transactions").cast("bigint").alias("total_transactions"),
        total_money(F.sum("total_volume")).alias("total_volume"),
        F.sum("fraud_flagged_count").cast("bigint").alias("total_fraud_flags"),
        F.count_if(F.col("is_negative_balance")).alias("negative_balance_accounts"),
        F.max("fraud_rate_pct").alias("max_account_fraud_rate"),
    )


def attach_customer_metrics(customers: DataFrame, metrics: DataFrame) -> DataFrame:
    zero = {
        "total_accounts": F.lit(0).cast("bigint"),
        "total_transactions": F.lit(0).cast("bigint"),
        "total_volume": F.lit(0).cast("decimal(38,2)"),
        "total_fraud_flags": F.lit(0).cast("bigint"),
        "negative_balance_accounts": F.lit(0).cast("bigint"),
        "max_account_fraud_rate": F.lit(0).cast(RATE),
    }
    joined = customers.join(metrics, "customer_id", "left")
    filled = joined.select(
        "customer_id",
        "full_name",
        "email",
        "risk_level",
        "customer_segment",
        "is_active",
        *[F.coalesce(F.col(c), v).alias(c) for c, v in zero.items()],
        "partition_date",
    )
    return filled.withColumn(
        "overall_risk_profile",
        overall_risk_profile(F.col("risk_level"), F.col("total_fraud_flags"), F.col("negative_balance_accounts")),
    ).select(*CUSTOMER_RISK_COLUMNS)


def gold_customer_risk(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per silver customer row with totals over its account summary rows."""
    return attach_customer_metrics(customers, customer_metrics(summary))

"""Reports for investigators: cases, compromised merchants, inactive accounts and how well the fraud rule does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import rate_pct, total_money
from ledgerlake.operators.scoring import fraud_signal_count
from ledgerlake.operators.skew import salted_join

INACTIVE = ("closed", "dormant")
_WHITE_SPACE = " \t\n\x0b\f\r"
_DAY_MICROS = 86_400_000_000


def _micros(col: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col(col))


def _latest(value: Column) -> Column:
    """The smallest ``value`` among a group's rows of the latest ``partition_date``."""
    return F.min(F.struct((-F.unix_date("partition_date")).alias("age"), value.alias("value")))["value"]


def statuses_as_of(accounts: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (account_id, partition_date) with the account's status as of each date.

    ``status_then`` is the status in the account's latest snapshot on or before the date (the smallest if its rows
    differ), and ``snapshot_date`` that snapshot's date; accounts without one yet are left out. An account has at
    most two rows a run date in the window below, however many transactions it has.
    """
    snapshots = accounts.groupBy("account_id", "partition_date").agg(F.min("account_status").alias("status"))
    events = snapshots.withColumn("snapshot", F.struct("status", "partition_date")).select("account_id", "partition_date", "snapshot").unionByName(
        asked.distinct(), allowMissingColumns=True
    )
    known = F.last("snapshot", ignorenulls=True).over(
        Window.partitionBy("account_id").orderBy("partition_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = events.withColumn("known", known).where(F.col("snapshot").isNull() & F.col("known").isNotNull())
    return found.select("account_id", "partition_date", F.col("known.status").alias("status_then"), F.col("known.partition_date").alias("snapshot_date"))


def inactive_account_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions on accounts that were closed or dormant by what was known on the run date.

    The status is looked up once for each account and run date, so transactions are never paired with snapshots, and
    only inactive accounts take part in the join with the transactions. There, the rows of a heavy account and date
    are spread over several tasks.
    """
    asked = txns.select("account_id", "partition_date")
    inactive = statuses_as_of(accounts, asked).where(F.col("status_then").isin(*INACTIVE))
    return salted_join(txns, inactive, ["account_id", "partition_date"], "inner").select(
        "transaction_id", "account_id", "transaction_type", "amount", "currency", "transaction_status",
        "transaction_timestamp", "partition_date", "status_then", "snapshot_date",
    )


def fraud_investigation_cases(txns: DataFrame, accounts: DataFrame, customers: DataFrame, days: int = 7) -> DataFrame:
    """Flagged transactions of each account, cut into cases where more than ``days`` pass between two of them.

    Transactions are first totalled in stretches as long as the gap that ends a case. Two of one stretch always share
    a case, so only the stretches of an account have to be looked at in order, and a heavy account has few of them.
    Transactions without a time form the account's last case.
    """
    gap = max(days * _DAY_MICROS, 1)
    flagged = txns.where(fraud_signal_count() >= 2).select("account_id", "transaction_id", "transaction_timestamp", "amount").distinct()
    stretches = flagged.groupBy("account_id", F.floor(_micros("transaction_timestamp") / F.lit(gap)).alias("stretch")).agg(
        F.min("transaction_timestamp").alias("first_at"), F.max("transaction_timestamp").alias("last_at"),
        F.count("*").alias("transactions"), F.sum("amount").alias("amount"),
    )
    in_order = Window.partitionBy("account_id").orderBy(F.col("stretch").asc_nulls_last())
    pause = _micros("first_at") - F.lag(_micros("last_at")).over(in_order)
    # The first stretch has no pause before it, and neither has the one without a time; both start a case.
    starts = (F.coalesce(pause > days * _DAY_MICROS, F.lit(True))).cast("int")
    cases = (
        stretches.withColumn("starts", starts)
        .withColumn("case_number", F.sum("starts").over(in_order).cast("int"))
        .groupBy("account_id", "case_number")
        .agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("transactions").alias("transactions"),
            total_money(F.sum("amount")).alias("amount"),
        )
    )
    owners = accounts.groupBy("account_id").agg(_latest(F.col("customer_id")).alias("customer_id"))
    contacts = customers.groupBy("customer_id").agg(_latest(F.struct("full_name", "email")).alias("contact"))
    return (
        cases.join(owners, "account_id", "left")
        .join(contacts, "customer_id", "left")
        .select(
            "account_id", "case_number", "first_at", "last_at", "transactions", "amount", "customer_id",
            F.col("contact.full_name").alias("full_name"), F.col("contact.email").alias("email"),
        )
    )


def compromised_merchants(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """How many of each merchant's accounts were defrauded after a visit, against the share among all accounts.

    An account's first visit to the merchant and its first fraud decide, so transactions are never paired.
    """
    merchant = F.nullif(F.btrim(F.lower("merchant_name"), F.lit(_WHITE_SPACE)), F.lit(""))
    frauds = reviews.where("is_fraud").select("transaction_id").distinct()
    first_frauds = (
        txns.where(F.col("transaction_timestamp").isNotNull())
        .join(frauds, "transaction_id", "left_semi")
        .groupBy("account_id")
        .agg(F.min("transaction_timestamp").alias("first_fraud"))
    )
    visits = txns.groupBy("account_id", merchant.alias("merchant")).agg(F.min("transaction_timestamp").alias("first_visit"))
    known = visits.join(first_frauds, "account_id", "left")
    totals = txns.select("account_id").distinct().join(first_frauds, "account_id", "left").agg(
        (F.count("first_fraud") / F.count("*")).alias("share")
    )
    rated = known.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(
        F.count("*").alias("accounts"), F.count_if(F.col("first_visit") < F.col("first_fraud")).alias("victims")
    )
    lift = F.when(F.col("share") > 0, F.col("victims") / F.col("accounts") / F.col("share"))
    return rated.crossJoin(F.broadcast(totals)).select("merchant", "accounts", "victims", lift.alias("lift"))


def fraud_rule_evaluation(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each combination of the three signals, how many reviewed transactions were fraud."""
    signals = ("signal_high_value", "signal_rapid_succession", "signal_foreign_transaction")
    sent = txns.groupBy("transaction_id").agg(*[F.coalesce(F.bool_or(s), F.lit(False)).alias(s) for s in signals], F.max("amount").alias("amount"))
    judged = reviews.groupBy("transaction_id").agg(F.bool_or("is_fraud").alias("is_fraud"))
    rows = sent.join(judged, "transaction_id").groupBy(*signals).agg(
        F.count("*").alias("reviewed"), F.count_if("is_fraud").alias("frauds"),
        total_money(F.coalesce(F.sum(F.when(F.col("is_fraud"), F.col("amount"))), F.lit(0))).alias("fraud_amount"),
    )
    # One row for each of at most eight combinations.
    total = F.sum("frauds").over(Window.partitionBy())
    return rows.select(
        *signals, (fraud_signal_count() >= 2).alias("is_fraud_flagged"), "reviewed", "frauds", "fraud_amount",
        rate_pct(F.col("frauds"), F.col("reviewed")).alias("fraud_pct"), rate_pct(F.col("frauds"), total).alias("share_of_frauds_pct"),
    )

"""Fraud dashboards, rankings and link reports over the silver and gold layers.

Aggregates of the flagged gold table are computed by ``weighted_flagged_stats``
(pre-aggregate per account, then weight by the account's silver row count),
never by materialising the flagged table. Rankings use ``row_number`` with a
rank filter, which Spark turns into a per-task group limit before the shuffle,
so only the top rows of each task travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import flatten_lines, rate_pct, total_money, week_start
from ledgerlake.operators.gold import (
    account_metrics,
    attach_account_metrics,
    score_transactions,
    transaction_stats,
    weighted_flagged_stats,
)
from ledgerlake.operators.snapshots import latest_per_key
from ledgerlake.schemas import MONEY


def daily_fraud_summary(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per run date: scored transactions by risk class, flags, volumes and the fraud rate."""
    s = weighted_flagged_stats(txns, accounts, ["partition_date"])
    return s.select(
        "partition_date",
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("clean").cast("bigint").alias("clean"),
        F.col("suspicious").cast("bigint").alias("suspicious"),
        F.col("high_risk").cast("bigint").alias("high_risk"),
        F.col("flagged").cast("bigint").alias("flagged"),
        "volume",
        F.coalesce(F.col("flagged_volume"), F.lit(0).cast("decimal(38,2)")).alias("flagged_volume"),
        rate_pct(F.col("flagged"), F.col("transactions")).alias("fraud_rate_pct"),
    )


def fraud_by_merchant_category(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    s = weighted_flagged_stats(txns, accounts, ["merchant_category"])
    return s.select(
        "merchant_category",
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("flagged").cast("bigint").alias("flagged"),
        "volume",
        rate_pct(F.col("flagged"), F.col("transactions")).alias("fraud_rate_pct"),
    )


def fraud_by_country(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    s = weighted_flagged_stats(txns, accounts, ["location_country"])
    return s.select(
        "location_country",
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("flagged").cast("bigint").alias("flagged"),
        F.col("foreign_signals").cast("bigint").alias("foreign_signals"),
        "volume",
        rate_pct(F.col("flagged"), F.col("transactions")).alias("fraud_rate_pct"),
    )


def fraud_by_account_type(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (account_type, account_status); transactions of unknown accounts fall in (null, null).

    Transactions are summed per account first; every silver account row then
    contributes its account's totals, which is what the flagged table holds.
    """
    per_account = transaction_stats(score_transactions(txns), ["account_id"]).select(
        "account_id", "n", "flagged", "volume"
    )
    acct = accounts.select("account_id", "account_type", "account_status")
    matched = acct.join(per_account, "account_id", "inner").drop("account_id")
    unknown = (
        without_match(per_account, acct, "account_id")
        .drop("account_id")
        .withColumns({"account_type": F.lit(None).cast("string"), "account_status": F.lit(None).cast("string")})
    )
    both = matched.unionByName(unknown)
    out = both.groupBy("account_type", "account_status").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("flagged").cast("bigint").alias("flagged"),
        total_money(F.sum("volume")).alias("volume"),
    )
    return out.withColumn("fraud_rate_pct", rate_pct(F.col("flagged"), F.col("transactions")))


def weekly_account_activity(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and ISO week (Monday start) of the run date: counts and volumes."""
    weekly = txns.withColumn("week_start", week_start(F.col("partition_date")))
    s = weighted_flagged_stats(weekly, accounts, ["account_id", "week_start"])
    return s.select(
        "account_id",
        "week_start",
        F.col("transactions").cast("bigint").alias("transactions"),
        "volume",
        F.col("flagged").cast("bigint").alias("flagged"),
        F.coalesce(F.col("completed_volume"), F.lit(0).cast("decimal(38,2)")).alias("completed_volume"),
    )


def customer_risk_distribution(customer_risk: DataFrame) -> DataFrame:
    return customer_risk.groupBy("customer_segment", "overall_risk_profile").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.count_distinct("customer_id").alias("customers"),
        total_money(F.sum("total_volume")).alias("total_volume"),
        F.count_if(F.col("is_active")).alias("active_rows"),
    )


def _top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank; a distributed top-k, then a tiny window."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_fraud_accounts(txns: DataFrame, accounts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the most flagged transactions (each account once)."""
    known = accounts.select("account_id").distinct()
    wanted = ["account_id", "total_transactions", "fraud_flagged_count", "total_volume", "fraud_rate_pct"]
    metrics = attach_account_metrics(known, account_metrics(txns, accounts), wanted)
    order = [F.col("fraud_flagged_count").desc(), F.col("total_volume").desc(), F.col("account_id").asc()]
    return _top(metrics, order, n).select(
        "rank", "account_id", "total_transactions", "fraud_flagged_count", "total_volume", "fraud_rate_pct"
    )


def top_risky_customers(customer_risk: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most fraud flags across their accounts (each customer once)."""
    per_customer = customer_risk.groupBy("customer_id").agg(
        F.max("total_accounts").alias("total_accounts"),
        F.max("total_transactions").alias("total_transactions"),
        F.max("total_fraud_flags").alias("total_fraud_flags"),
        F.max("negative_balance_accounts").alias("negative_balance_accounts"),
        F.max("total_volume").alias("total_volume"),
    )
    order = [F.col("total_fraud_flags").desc(), F.col("total_volume").desc(), F.col("customer_id").asc()]
    return _top(per_customer, order, n).select(
        "rank",
        "customer_id",
        "total_accounts",
        "total_transactions",
        "total_fraud_flags",
        "negative_balance_accounts",
        "total_volume",
    )


def merchant_volume_ranking(txns: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the largest completed volume in each merchant category."""
    completed = txns.where(
        (F.col("transaction_status") == "completed")
        & F.col("merchant_name").isNotNull()
        & F.col("merchant_category").isNotNull()
    )
    per_merchant = completed.groupBy("merchant_category", "merchant_name").agg(
        total_money(F.sum("amount")).alias("completed_volume"),
        F.count(F.lit(1)).alias("transactions"),
    )
    w = Window.partitionBy("merchant_category").orderBy(F.col("completed_volume").desc(), F.col("merchant_name").asc())
    ranked = per_merchant.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("merchant_category", "rank", "merchant_name", "completed_volume", "transactions")


def balance_by_currency(latest_accounts: DataFrame) -> DataFrame:
    """Per (currency, account_status) of current snapshots: balances, never mixing currencies."""
    negative = F.col("balance") < 0
    return latest_accounts.groupBy("currency", "account_status").agg(
        F.count(F.lit(1)).alias("accounts"),
        total_money(F.sum("balance")).alias("total_balance"),
        F.count_if(negative).alias("negative_accounts"),
        total_money(F.coalesce(F.sum(F.when(negative, F.col("balance"))), F.lit(0))).alias("negative_balance"),
    )


def approx_amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per merchant category: exact row count and approximate p50, p90, p99 of amounts.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; the rank error is about 1/accuracy.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = txns.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "merchant_category",
        "n",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def approx_daily_active_accounts(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run date: exact row count and a HyperLogLog++ estimate of distinct accounts."""
    return txns.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("active_accounts"),
    )


def approx_distinct_merchants(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per merchant category: exact row count and estimated distinct merchant names."""
    named = txns.where(F.col("merchant_name").isNotNull())
    return named.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("merchant_name", rsd).cast("double").alias("merchants"),
    )


def without_match(aggregated: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``aggregated`` (one per ``key``) whose key ``other`` never holds.

    Written as a left join to the distinct keys of ``other`` and a null test
    rather than an anti join: Catalyst pushes an anti join below the
    aggregation that produced ``aggregated``, which would join every raw row,
    the hottest key's included, instead of one row per key.
    """
    known = other.select(key).distinct().withColumn("__known", F.lit(True))
    return aggregated.join(known, key, "left").where(F.col("__known").isNull()).drop("__known")


def orphan_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account ids used by transactions that no silver account has, with their load."""
    per_account = txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"), total_money(F.sum("amount")).alias("volume")
    )
    return without_match(per_account, accounts, "account_id")


def orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids named by silver accounts that no silver customer has."""
    per_customer = accounts.groupBy("customer_id").agg(
        F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("account_rows")
    )
    return without_match(per_customer, customers, "customer_id")


def customers_without_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    per_customer = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_rows"), F.max("partition_date").alias("last_partition_date")
    )
    return without_match(per_customer, accounts, "customer_id")


def negative_balance_recheck(accounts: DataFrame) -> DataFrame:
    """Account rows whose negative-balance flag is null or disagrees with the balance."""
    recomputed = F.col("balance") < 0
    return accounts.where(F.col("is_negative_balance").isNull() | (F.col("is_negative_balance") != recomputed)).select(
        "account_id", "partition_date", "balance", "is_negative_balance", recomputed.alias("recomputed")
    )


def late_transactions_report(txns: DataFrame) -> DataFrame:
    """Per run date: rows that happened two or more days earlier, after the date, or with no time."""
    lag = F.date_diff(F.col("partition_date"), F.to_date(F.col("transaction_timestamp")))
    return txns.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(lag >= 2).alias("late_transactions"),
        F.count_if(lag < 0).alias("future_transactions"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(F.col("transaction_timestamp").isNull()).alias("null_time_transactions"),
    )


def flatten_address(raw_customers: DataFrame) -> DataFrame:
    """Customer addresses on one line: each line feed becomes ', '."""
    return raw_customers.select("customer_id", "partition_date", flatten_lines(F.col("address")).alias("address"))


def cap_batch(raw_transactions: DataFrame, ds, n: int = 500) -> DataFrame:
    """The first ``n`` rows of run date ``ds`` by transaction id (binary order, nulls last)."""
    day = raw_transactions.where(F.col("partition_date") == F.lit(ds).cast("date"))
    return day.orderBy(F.col("transaction_id").asc_nulls_last()).limit(n)


def resent_transactions_report(txns: DataFrame) -> DataFrame:
    """Per run date: rows, rows whose id was already sent on an earlier date, and repeats within the load.

    Rows are first counted per (transaction id, run date) and each id's first
    run date is found from those counts, so no row-level self-join is needed.
    """
    per_day = txns.groupBy("transaction_id", "partition_date").agg(F.count(F.lit(1)).alias("n"))
    first = per_day.groupBy("transaction_id").agg(F.min("partition_date").alias("first_date"))
    marked = per_day.join(first, "transaction_id")
    return marked.groupBy("partition_date").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum(F.when(F.col("partition_date") > F.col("first_date"), F.col("n")).otherwise(0)).cast("bigint").alias(
            "resent_rows"
        ),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated_in_load_rows"),
    )


def account_status_transitions(accounts: DataFrame) -> DataFrame:
    """Each change of an account's status or negative-balance state between consecutive run dates.

    An account's snapshot for a run date is its silver row of that date (the
    deterministic latest of several); consecutive snapshots are compared with
    ``lag`` over the account's run dates, a group no larger than the number of
    run dates.
    """
    daily = latest_per_key(
        accounts.withColumn("__acct_day", F.concat_ws("|", F.col("account_id"), F.col("partition_date").cast("string"))),
        "__acct_day",
    ).drop("__acct_day")
    w = Window.partitionBy("account_id").orderBy("partition_date")
    negative = F.col("balance") < 0
    steps = daily.select(
        "account_id",
        "partition_date",
        F.lag("partition_date").over(w).alias("previous_date"),
        F.lag("account_status").over(w).alias("previous_status"),
        "account_status",
        F.lag(negative).over(w).alias("previous_negative"),
        negative.alias("negative"),
        F.lag("balance").over(w).alias("previous_balance"),
        "balance",
    )
    changed = F.col("previous_date").isNotNull() & (
        ~F.col("previous_status").eqNullSafe(F.col("account_status"))
        | ~F.col("previous_negative").eqNullSafe(F.col("negative"))
    )
    return steps.where(changed)

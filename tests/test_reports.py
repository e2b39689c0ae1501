"""Reports, signals and checks compared with DuckDB reference SQL."""

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import reports
from tests.conftest import need

EXACT = [
    "daily_fraud_summary",
    "fraud_by_merchant_category",
    "fraud_by_country",
    "fraud_by_account_type",
    "weekly_account_activity",
    "customer_risk_distribution",
    "top_fraud_accounts",
    "top_risky_customers",
    "merchant_volume_ranking",
    "orphan_transactions",
    "orphan_accounts",
    "customers_without_accounts",
    "negative_balance_recheck",
    "late_transactions_report",
    "flatten_address",
    "cap_batch",
    "dq_not_null",
    "dq_unique",
    "dq_accepted_values",
    "quality_report",
    "silver_reject_counts",
    "layer_row_reconciliation",
    "account_running_average",
    "rapid_succession_signal",
    "foreign_country_signal",
    "high_value_signal_recompute",
    "rescored_transactions_flagged",
    "signal_agreement_report",
    "resent_transactions_report",
    "latest_account_snapshot",
    "latest_customer_snapshot",
    "transactions_upsert",
    "account_summary_current",
    "customer_risk_current",
    "balance_by_currency",
    "landing_validation_report",
    "account_status_transitions",
]


def test_history_does_not_depend_on_segment_length(spark, data_dir):
    from ledgerlake.operators.history import with_history
    from tests.compare import rows_of

    txns = jobs.silver_transactions(spark, need(data_dir, "odd"))
    counts = txns.groupBy("account_id").count().orderBy("count", ascending=False).limit(20)
    forced = counts.select("account_id", F.lit(1000).alias("__fanout"))
    none = spark.createDataFrame([], "account_id string, __fanout int")
    a = with_history(txns, hot=forced)
    b = with_history(txns, hot=none)
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_status_transitions_match_brute_force(spark, data_dir):
    from ledgerlake.operators.snapshots import latest_per_key

    accounts = jobs.silver_accounts(spark, need(data_dir, "odd"))
    got = {(r.account_id, r.partition_date): (r.previous_status, r.account_status) for r in jobs.account_status_transitions(spark, need(data_dir, "odd")).collect()}
    daily = latest_per_key(accounts.withColumn("k", F.concat_ws("|", "account_id", F.col("partition_date").cast("string"))), "k").collect()
    by_account = {}
    for r in daily:
        by_account.setdefault(r.account_id, []).append(r)
    expected = {}
    for acct, rows in by_account.items():
        rows.sort(key=lambda r: r.partition_date)
        for prev, cur in zip(rows, rows[1:]):
            neg_prev = None if prev.balance is None else prev.balance < 0
            neg_cur = None if cur.balance is None else cur.balance < 0
            if prev.account_status != cur.account_status or neg_prev != neg_cur:
                expected[(acct, cur.partition_date)] = (prev.account_status, cur.account_status)
    assert got == expected


def test_accounts_without_transactions_are_ranked(spark, data_dir):
    txns = jobs.silver_transactions(spark, f"{data_dir}/sf0.001").where("account_id is not null")
    accounts = jobs.silver_accounts(spark, f"{data_dir}/sf0.001")
    used = txns.join(accounts, "account_id", "left_semi").first().account_id
    idle = [r.account_id for r in accounts.where(F.col("account_id") != used).select("account_id").distinct().limit(2).collect()]
    three = accounts.where(F.col("account_id").isin(used, *idle))
    ranked = reports.top_fraud_accounts(txns.where(F.col("account_id") == used), three).collect()
    assert {r.account_id for r in ranked} == {used, *idle}
    assert {r.total_transactions for r in ranked if r.account_id != used} == {0}

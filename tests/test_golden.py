"""Hand-computed cases for every threshold and null rule of the silver and gold layers.

All rows here are made up for the tests: they are not real customers, accounts or payments.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import gold, scoring, silver
from ledgerlake.schemas import raw_schema

DAY = dt.date(2024, 1, 31)
LOADED = dt.datetime(2024, 1, 31, 6, 0, 0)


def _customers(spark, rows, day=DAY):
    full = [
        (cid, name, email, "555", "1980-01-01", "1 Main St", risk, "retail", "2023-01-01T08:00:00", True, LOADED, day)
        for cid, name, email, risk in rows
    ]
    return spark.createDataFrame(full, raw_schema("customers"))


def _accounts(spark, rows, day=DAY):
    full = [
        (aid, cid, "checking", "active", None if bal is None else Decimal(bal), "usd", Decimal("100"), "2020-01-01", "2024-01-01", neg, LOADED, day)
        for aid, cid, bal, neg in rows
    ]
    return spark.createDataFrame(full, raw_schema("accounts"))


def _transactions(spark, rows, day=DAY):
    full = [
        (tid, aid, "debit", None if amt is None else Decimal(amt), "usd", "Shop", "retail", status, "2024-01-30T10:00:00", "us", False, hv, rs, fo, Decimal("100"), LOADED, day)
        for tid, aid, amt, status, hv, rs, fo in rows
    ]
    return spark.createDataFrame(full, raw_schema("transactions"))


@pytest.fixture
def layers(spark):
    txns = _transactions(
        spark,
        [
            ("t1", "a1", "100", " Completed ", True, True, False),
            ("t2", "a1", "50.005", "failed", True, None, False),
            ("t3", "a1", "0.004", "completed", False, False, False),
            ("t4", "a1", "0", "completed", True, True, True),
            ("t5", "a3", "10", "completed", True, True, True),
        ],
    )
    accts = _accounts(spark, [("a1", "c1", "100", False), ("a2", "c2", "-5", True), ("a3", "c1", None, False), ("a4", "c9", "1.005", None)])
    custs = _customers(
        spark,
        [
            ("c1", "mj", " MJ@Example.COM ", " LOW "),
            ("c2", "b", "b@example.com", "low"),
            ("c3", "c", "c@example.com", "medium"),
            ("c4", "d", "@", None),
            ("c5", "e", "nope", "high"),
            ("c6", "f", "f@example.com", "high"),
        ],
    )
    return silver.silver_customers(custs), silver.silver_accounts(accts), silver.silver_transactions(txns)


def test_scored_transactions(layers):
    _, accts, txns = layers
    rows = {r.transaction_id: r for r in gold.gold_transactions_flagged(txns, accts).collect()}
    assert set(rows) == {"t1", "t2", "t3", "t5"}
    t1, t2, t3, t5 = rows["t1"], rows["t2"], rows["t3"], rows["t5"]
    assert (t1.amount, t1.fraud_signal_count, t1.is_fraud_flagged, t1.risk_classification) == (Decimal("100.00"), 2, True, "high_risk")
    assert t1.transaction_status == "completed"
    assert (t2.amount, t2.fraud_signal_count, t2.risk_classification) == (Decimal("50.01"), 1, "suspicious")
    assert (t3.amount, t3.fraud_signal_count, t3.risk_classification) == (Decimal("0.00"), 0, "clean")
    assert (t5.amount, t5.fraud_signal_count, t5.is_fraud_flagged, t5.account_type) == (Decimal("10.00"), 3, True, None)


def test_account_summary(layers):
    _, accts, txns = layers
    rows = {r.account_id: r for r in gold.gold_account_summary(accts, txns).collect()}
    assert set(rows) == {"a1", "a2", "a4"}
    a1 = rows["a1"]
    assert (a1.total_transactions, a1.total_volume, a1.avg_transaction_amount, a1.max_transaction_amount) == (
        3, Decimal("150.01"), Decimal("50.00"), Decimal("100.00"))
    assert (a1.fraud_flagged_count, a1.completed_volume, a1.fraud_rate_pct) == (1, Decimal("100.00"), Decimal("33.33"))
    a2, a4 = rows["a2"], rows["a4"]
    assert (a2.total_transactions, a2.total_volume, a2.fraud_rate_pct) == (0, Decimal("0.00"), Decimal("0.00"))
    assert (a4.balance, a4.total_transactions) == (Decimal("1.01"), 0)


def test_customer_risk(layers):
    custs, accts, txns = layers
    summary = gold.gold_account_summary(accts, txns)
    rows = {r.customer_id: r for r in gold.gold_customer_risk(custs, summary).collect()}
    assert set(rows) == {"c1", "c2", "c3", "c4", "c6"}
    c1 = rows["c1"]
    assert c1.email == "mj@example.com" and c1.risk_level == "low"
    assert (c1.total_accounts, c1.total_transactions, c1.total_volume, c1.total_fraud_flags, c1.max_account_fraud_rate) == (
        1, 3, Decimal("150.01"), 1, Decimal("33.33"))
    assert c1.overall_risk_profile == "medium_risk"
    assert (rows["c2"].negative_balance_accounts, rows["c2"].overall_risk_profile) == (1, "high_risk")
    assert (rows["c3"].total_accounts, rows["c3"].overall_risk_profile) == (0, "medium_risk")
    assert rows["c4"].overall_risk_profile == "low_risk"
    assert rows["c6"].overall_risk_profile == "high_risk"


def test_snapshot_inflation(spark, layers):
    custs, _, txns = layers
    accts = _accounts(spark, [("a1", "c1", "100", False)]).unionByName(
        _accounts(spark, [("a1", "c1", "100", False)], day=dt.date(2024, 2, 1))
    )
    accts = silver.silver_accounts(accts)
    flagged = gold.gold_transactions_flagged(txns, accts)
    assert flagged.where(F.col("account_id") == "a1").count() == 6
    summary = gold.gold_account_summary(accts, txns)
    assert [r.total_transactions for r in summary.collect()] == [6, 6]
    c1 = gold.gold_customer_risk(custs, summary).where(F.col("customer_id") == "c1").first()
    assert (c1.total_transactions, c1.total_fraud_flags, c1.overall_risk_profile) == (12, 4, "high_risk")


@pytest.mark.parametrize("flags,profile", [(0, "low_risk"), (1, "medium_risk"), (3, "medium_risk"), (4, "high_risk")])
def test_risk_profile_thresholds(spark, flags, profile):
    df = spark.createDataFrame([("low", flags, 0)], "risk_level string, flags long, negatives long")
    got = df.select(scoring.overall_risk_profile(F.col("risk_level"), F.col("flags"), F.col("negatives"))).first()[0]
    assert got == profile


def test_high_value_threshold(spark):
    df = spark.createDataFrame([(Decimal("300.00"),), (Decimal("300.01"),)], "amount decimal(15,2)")
    got = [r[0] for r in df.select(scoring.signal_high_value(F.col("amount"), F.lit(Decimal("100.00")))).collect()]
    assert got == [False, True]


def test_rate_and_exact_mean(spark):
    rows = [("t%d" % i, "a1", "1.01", "completed", i == 0, i == 0, False) for i in range(32)]
    txns = silver.silver_transactions(_transactions(spark, rows))
    accts = silver.silver_accounts(_accounts(spark, [("a1", "c1", "1", False)]))
    assert gold.gold_account_summary(accts, txns).first().fraud_rate_pct == Decimal("3.13")
    many = [("u%d" % i, "a1", "1.01", "completed", False, False, False) for i in range(5000)]
    many += [("v%d" % i, "a1", "1.00", "completed", False, False, False) for i in range(5001)]
    txns = silver.silver_transactions(_transactions(spark, many))
    assert gold.gold_account_summary(accts, txns).first().avg_transaction_amount == Decimal("1.00")


def test_title_case(spark):
    custs = silver.silver_customers(_customers(spark, [("c1", " mary-jane o'NEIL ", "a@b.c", "low")]))
    assert custs.first().full_name == "Mary-Jane O'Neil"


def test_bad_text_in_kept_row_fails_the_build(spark):
    bad_date = _customers(spark, [("c1", "x", "a@b.c", "low")]).withColumn("date_of_birth", F.lit("nope"))
    with pytest.raises(Exception):
        silver.silver_customers(bad_date).collect()
    huge = _accounts(spark, [("a1", "c1", "10000000000000", False)])
    with pytest.raises(Exception):
        silver.silver_accounts(huge).collect()
    # A rejected row may carry junk text without failing anything.
    dropped = _customers(spark, [(None, "x", "a@b.c", "low")]).withColumn("date_of_birth", F.lit("nope"))
    assert silver.silver_customers(dropped).where(F.col("date_of_birth").isNull()).count() == 0


def test_bad_text_fails_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        bad_date = _customers(spark, [("c1", "x", "a@b.c", "low")]).withColumn("created_at", F.lit("yesterday"))
        with pytest.raises(Exception):
            silver.silver_customers(bad_date).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")

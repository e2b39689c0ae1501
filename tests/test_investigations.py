"""Investigators' reports and the customer history against reference SQL and small cases made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators import investigations, periods
from tests.compare import rows_of

QUERIES = ["customer_history", "inactive_account_transactions", "fraud_investigation_cases", "compromised_merchants", "fraud_rule_evaluation"]


SILVER_CUSTOMER = (
    "customer_id string, full_name string, email string, phone string, date_of_birth date, address string, risk_level string,"
    " customer_segment string, created_at timestamp_ntz, is_active boolean, partition_date date"
)
FIRST = dt.date(2024, 1, 1)


def _customers(spark, rows):
    """Rows (customer, day, risk level or null, active) as silver customers."""
    full = [(c, "N", "n@x", None, None, None, risk, "retail", None, active, FIRST + dt.timedelta(day)) for c, day, risk, active in rows]
    return spark.createDataFrame(full, SILVER_CUSTOMER)


def _periods(df):
    return rows_of([(r.customer_id, r.risk_level, r.is_active, r.valid_from, r.valid_to, r.is_current) for r in df.collect()])


def test_history_is_the_same_whatever_the_order_of_merges(spark, scratch):
    draw = random.Random(5)
    rows = [(f"c{c}", day, draw.choice(["low", "low", "high", None]), True) for c in range(12) for day in range(9) if draw.random() < 0.8]
    rows += rows[::7] + [("c0", 3, "medium", False)]
    whole = _periods(periods.merge_history(spark, f"{scratch}/whole", _customers(spark, rows)))
    for turn in range(2):
        groups = [[0, 4], [1], [2, 3, 8], [5], [6, 7]]
        draw.shuffle(groups)
        for days in groups:
            merged = periods.merge_history(spark, f"{scratch}/{turn}", _customers(spark, [r for r in rows if r[1] in days]))
        assert _periods(merged) == whole


def test_a_reloaded_date_replaces_what_it_gave_before(spark, scratch):
    days = [("a", 0, "low", True), ("a", 1, "low", True), ("a", 2, "low", True), ("b", 1, "high", True)]
    periods.merge_history(spark, scratch, _customers(spark, days))
    split = periods.merge_history(spark, scratch, _customers(spark, [("a", 1, "high", True)]))
    day = [FIRST + dt.timedelta(k) for k in range(3)]
    assert _periods(split) == rows_of([
        ("a", "low", True, day[0], day[0], False), ("a", "high", True, day[1], day[1], False), ("a", "low", True, day[2], None, True),
    ])
    joined = periods.merge_history(spark, scratch, _customers(spark, []), dates=[day[1]])
    assert _periods(joined) == rows_of([("a", "low", True, day[0], None, True)])


def test_history_of_no_customers_is_empty(spark, scratch):
    assert periods.merge_history(spark, scratch, _customers(spark, [])).count() == 0


def _flagged(spark, rows):
    """Rows (account, transaction, hours since the first day or null, amount), all with three signals."""
    start = dt.datetime(2024, 1, 1)
    full = [(a, t, None if h is None else start + dt.timedelta(hours=h), m, True, True, True) for a, t, h, m in rows]
    return spark.createDataFrame(
        full, "account_id string, transaction_id string, transaction_timestamp timestamp_ntz, amount int, "
        "signal_high_value boolean, signal_rapid_succession boolean, signal_foreign_transaction boolean"
    ).withColumn("amount", F.col("amount").cast("decimal(15,2)"))


def test_cases_part_at_gaps_and_repeats_count_once(spark):
    txns = _flagged(spark, [
        ("a", "1", 0, 5), ("a", "1", 0, 5), ("a", "2", 24, 1), ("a", "3", 49, 1), ("a", "4", None, 2), ("a", "5", None, 2), ("b", "1", None, 7),
        # A chain of short gaps that is longer than the gap itself stays one case.
        *[("c", str(k), 20 * k, 1) for k in range(10)],
    ])
    accounts = spark.createDataFrame(
        [("a", "z", FIRST), ("a", "y", FIRST), ("a", "x", FIRST - dt.timedelta(1))], "account_id string, customer_id string, partition_date date"
    )
    customers = spark.createDataFrame([("y", "Ann", "b@x", FIRST), ("y", "Ann", "a@x", FIRST)], "customer_id string, full_name string, email string, partition_date date")
    found = investigations.fraud_investigation_cases(txns, accounts, customers, days=1).collect()
    got = {(r.account_id, r.case_number): (r.transactions, int(r.amount), r.customer_id, r.email) for r in found}
    assert got == {
        ("a", 1): (2, 6, "y", "a@x"), ("a", 2): (1, 1, "y", "a@x"), ("a", 3): (2, 4, "y", "a@x"), ("b", 1): (1, 7, None, None), ("c", 1): (10, 10, None, None),
    }


def test_status_is_that_of_the_latest_snapshot_so_far(spark):
    """A null among the rows of a snapshot gives way, and later snapshots do not matter."""
    txns = spark.range(5000).selectExpr(
        "cast(id as string) transaction_id", "if(id % 5 = 0, 'small', 'heavy') account_id", "'debit' transaction_type", "cast(1 as decimal(15,2)) amount",
        "'USD' currency", "'completed' transaction_status", "cast(null as timestamp_ntz) transaction_timestamp", "date_add(date'2024-01-01', cast(id % 3 as int)) partition_date",
    )
    accounts = spark.sql("select * from values ('heavy', 'closed', date'2024-01-02'), ('heavy', null, date'2024-01-02'), ('heavy', 'active', date'2024-01-03'), "
                         "('small', 'dormant', date'2024-01-01') as t(account_id, account_status, partition_date)")
    found = investigations.inactive_account_transactions(txns, accounts)
    got = {(r.account_id, r.status_then, r.partition_date.day, r.snapshot_date.day): r["count"] for r in found.groupBy("account_id", "status_then", "partition_date", "snapshot_date").count().collect()}
    assert got == {("heavy", "closed", 2, 2): 1334, ("small", "dormant", 1, 1): 334, ("small", "dormant", 2, 1): 333, ("small", "dormant", 3, 1): 333}

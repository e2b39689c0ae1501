"""The salted join returns exactly the rows of the plain join, whatever keys are salted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators.history import segments
from ledgerlake.operators.skew import hot_keys, salted_join
from tests.compare import rows_of
from tests.conftest import need


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_equals_plain_join(spark, data_dir, how):
    txns = jobs.silver_transactions(spark, need(data_dir, "odd")).select("transaction_id", "account_id", "amount")
    accounts = jobs.silver_accounts(spark, need(data_dir, "odd")).select("account_id", "account_type", "partition_date")
    busiest = txns.groupBy("account_id").count().orderBy(F.desc("count")).limit(10)
    forced = busiest.select("account_id", F.lit(7).alias("__fanout"))
    plain = txns.join(accounts, "account_id", how)
    salted = salted_join(txns, accounts, "account_id", how, hot=forced).select(*plain.columns)
    assert rows_of(salted.collect()) == rows_of(plain.collect())
    sampled = salted_join(txns, accounts, "account_id", how).select(*plain.columns)
    assert rows_of(sampled.collect()) == rows_of(plain.collect())


def test_hot_keys_are_bounded_and_find_the_heaviest(spark, data_dir):
    txns = jobs.silver_transactions(spark, f"{data_dir}/sf0.01")
    hot = hot_keys(txns, "account_id", rows_per_task=500).collect()
    assert 1 <= len(hot) <= txns.count() // 250
    heaviest = txns.groupBy("account_id").count().orderBy(F.desc("count")).first().account_id
    assert heaviest in {r.account_id for r in hot}
    assert all(r["__fanout"] >= 2 for r in hot)


def test_only_heavy_accounts_are_cut_into_segments(spark):
    rows = [(account, dt.datetime(2024, 1, day)) for account in ("heavy", "ordinary") for day in (1, 2)]
    txns = spark.createDataFrame(rows, "account_id string, transaction_timestamp timestamp_ntz")
    hot = spark.createDataFrame([("heavy", 1)], "account_id string, __fanout int")
    cut = segments(txns, hot).groupBy("account_id").agg(F.count_distinct("__segment").alias("n"))
    assert {r["account_id"]: r["n"] for r in cut.collect()} == {"heavy": 2, "ordinary": 0}

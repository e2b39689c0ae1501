"""Learned scoring: held-out accuracy of the fraud model, brute-force check of the anomaly scores."""

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import learned
from tests.conftest import need


def test_fraud_model_beats_chance_on_held_out_accounts(spark, data_dir):
    txns = jobs.silver_transactions(spark, f"{data_dir}/sf0.01")
    features = learned.fraud_features(txns)
    model = learned.fit_fraud_model(features)
    assert model.held_out_auc > 0.7
    scored = learned.score_with_model(model, features)
    assert scored.count() == txns.count()
    assert scored.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0


def _brute_anomalies(rows, prior_rows=3):
    out = {}
    everyone = [math.log1p(float(s["amount"])) for s in rows]

    def zscore(r, logs):
        weight = len(logs) + prior_rows
        mean = (sum(logs) + prior_rows * sum(everyone) / len(everyone)) / weight
        square = (sum(v * v for v in logs) + prior_rows * sum(v * v for v in everyone) / len(everyone)) / weight
        return (math.log1p(float(r["amount"])) - mean) / math.sqrt(max(square - mean * mean, 0.0) + 0.01)

    for i, r in enumerate(rows):
        if r["transaction_timestamp"] is None:
            out[i] = (None, zscore(r, []), None, None)
            continue
        key = (r["transaction_timestamp"], r["transaction_id"])
        timed = [s for s in rows if s["account_id"] == r["account_id"] and s["transaction_timestamp"] is not None]
        earlier = [s for s in timed if (s["transaction_timestamp"], s["transaction_id"]) < key]
        logs = [math.log1p(float(s["amount"])) for s in earlier]

        def first(col):
            if r[col] is None:
                return None
            same = [(s["transaction_timestamp"], s["transaction_id"]) for s in timed if s[col] == r[col]]
            return key == min(same)

        out[i] = (len(logs), zscore(r, logs), first("merchant_name"), first("location_country"))
    return out


def _made_up_transactions(spark):
    # Made-up transactions for this test: peers with equal time and id, a null time, repeated merchants.
    t0 = dt.datetime(2024, 1, 1, 9, 0, 0)
    rows = [
        ("t1", "A", 10.0, "Shop", "US", t0),
        ("t2", "A", 12.0, "Shop", "US", t0 + dt.timedelta(minutes=1)),
        ("t2", "A", 12.0, "Shop", "US", t0 + dt.timedelta(minutes=1)),
        ("t3", "A", 11.0, "Cafe", "US", t0 + dt.timedelta(days=1)),
        ("t4", "A", 900.0, "Jeweller", "FR", t0 + dt.timedelta(days=2)),
        ("t5", "A", 9.0, None, None, None),
        ("t6", "B", 5.0, "Shop", "GB", t0),
    ]
    rows = [(a, b, decimal.Decimal(str(c)), d, e, f) for a, b, c, d, e, f in rows]
    schema = "transaction_id string, account_id string, amount decimal(15,2), merchant_name string, location_country string, transaction_timestamp timestamp_ntz"
    return spark.createDataFrame(rows, schema).withColumn("partition_date", F.lit(dt.date(2024, 1, 5)))


@pytest.mark.parametrize("source", ["made_up", "odd"])
def test_amount_anomalies_match_brute_force(spark, data_dir, source):
    if source == "made_up":
        txns = _made_up_transactions(spark)
    else:
        full = jobs.silver_transactions(spark, need(data_dir, "odd"))
        busiest = [r.account_id for r in full.groupBy("account_id").count().orderBy(F.desc("count"), "account_id").limit(5).collect()]
        txns = full.where(F.col("account_id").isin(busiest))
    rows = [r.asDict() for r in txns.collect()]
    expected = {}
    for i, (n, z, new_m, new_c) in _brute_anomalies(rows).items():
        expected.setdefault((rows[i]["transaction_id"], rows[i]["account_id"]), []).append((n, z, new_m, new_c))
    got = {}
    for r in learned.amount_anomalies(txns).collect():
        got.setdefault((r.transaction_id, r.account_id), []).append((r.history_count, r.amount_zscore, r.new_merchant, r.new_country))
    assert got.keys() == expected.keys()
    for k in expected:
        for (gn, gz, gm, gc), (en, ez, em, ec) in zip(sorted(got[k], key=repr), sorted(expected[k], key=repr)):
            assert (gn, gm, gc) == (en, em, ec), k
            assert (gz is None) == (ez is None), k
            if gz is not None:
                assert abs(gz - ez) < 1e-6, k


def test_first_transactions_of_an_account_are_scored(spark):
    txns = _made_up_transactions(spark)
    extreme = txns.where("transaction_id = 't6'").withColumns({"account_id": F.lit("C"), "amount": F.lit(decimal.Decimal("90000.00"))})
    scores = {r.account_id: r for r in learned.amount_anomalies(txns.union(extreme)).where("transaction_id = 't6'").collect()}
    assert scores["B"].history_count == scores["C"].history_count == 0
    assert scores["C"].anomaly_score > scores["B"].anomaly_score > 0

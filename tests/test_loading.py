"""Landing, envelope checks, raw loads and exports."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.schemas import FEED_FIELDS, raw_columns
from tests.compare import rows_of

# Made-up account records for these tests; not real customers or accounts.
ACCOUNT = {
    "account_id": "ACC-00000000000A",
    "customer_id": "c-1",
    "account_type": "savings",
    "account_status": "active",
    "balance": 10.5,
    "currency": "USD",
    "credit_limit": 1000,
    "opened_date": "2020-01-01",
    "last_activity_date": "2024-01-01",
    "is_negative_balance": False,
}


def _objects(spark, bodies, ds="2024-03-01", entity="accounts"):
    rows = [(f"bronze/{entity}/{ds}/{entity}_raw_{i}.json", entity, dt.date.fromisoformat(ds), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "object_key string, entity string, ds date, body string")


def _envelope(records, **extra):
    return json.dumps({"source": "test feed", "count": 99, "data": records, **extra})


def _table(spark, path):
    return spark.read.parquet(path).select(*raw_columns("accounts"))


def _brute_status(entity, body):
    try:
        doc = json.loads(body)
    except ValueError:
        return ("bad_json", None, None)
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return ("no_data", None, None)
    names = [n for n, _ in FEED_FIELDS[entity]]
    data = doc["data"]
    extra = sum(1 for r in data if isinstance(r, dict) and set(r) - set(names))
    if any(not isinstance(r, dict) or any(n not in r for n in names) for r in data):
        return ("missing_key", len(data), extra)
    for r in data:
        for name, dtype in FEED_FIELDS[entity]:
            v = r[name]
            if v is None:
                continue
            kind = dtype.simpleString()
            if kind.startswith("decimal"):
                ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            elif kind == "boolean":
                ok = isinstance(v, bool)
            else:
                ok = isinstance(v, str)
            if not ok:
                return ("bad_value", len(data), extra)
    return ("ok", len(data), extra)


def test_flagged_export_replaces_only_written_dates(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    out = f"{scratch}/flagged"
    first = jobs.flagged_transactions_export(spark, folder, out)
    flagged = jobs.gold_transactions_flagged(spark, folder).where("is_fraud_flagged")
    assert rows_of(first.collect()) == rows_of(flagged.collect())
    one_day = flagged.agg(F.max("partition_date")).first()[0]
    from ledgerlake.sources.exports import export_partitioned

    export_partitioned(flagged.where(F.col("partition_date") == one_day).limit(1), out, "partition_date")
    back = spark.read.parquet(out)
    assert back.where(F.col("partition_date") == one_day).count() == 1
    assert back.where(F.col("partition_date") != one_day).count() == flagged.where(F.col("partition_date") != one_day).count()


def test_fetch_deals_requests_out(spark):
    from ledgerlake.sources.feed import fetch_envelopes

    requests = spark.range(40).coalesce(1).selectExpr("'accounts' AS entity", "DATE '2024-03-01' AS ds", "concat('file:///', id) AS url")
    assert fetch_envelopes(requests).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert fetch_envelopes(requests, parallelism=3).rdd.getNumPartitions() == 3

"""Feed profile, rebuilt landing stores and the customer data export."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake import jobs
from ledgerlake.schemas import ENTITIES, FEED_FIELDS, feed_columns, raw_schema
from ledgerlake.sources import exports
from tests.compare import rows_of
from tests.conftest import need

KINDS = {type(None): "nulls", str: "strings", int: "numbers", float: "numbers", bool: "booleans", dict: "nested", list: "nested"}


def _profile(objects):
    """The same profile by plain loops over the bodies."""
    total, rows = Counter(), {}
    for o in objects:
        try:
            data = json.loads(o.body)["data"]
        except (ValueError, KeyError, TypeError):
            continue
        for record in data if isinstance(data, list) else []:
            if isinstance(record, dict):
                total[o.entity] += 1
                for key, value in record.items():
                    kinds, days = rows.setdefault((o.entity, key), (Counter(), []))
                    kinds[KINDS[type(value)]] += 1
                    days.append(o.ds)
    names = ("nulls", "strings", "numbers", "booleans", "nested")
    return [
        (e, key, key in [n for n, _ in FEED_FIELDS.get(e, ())], len(days), total[e] - len(days), *[kinds[n] for n in names], min(days), max(days))
        for (e, key), (kinds, days) in rows.items()
    ]


def test_profile_of_odd_bodies(spark):
    # Bodies made up for this test.
    bodies = ['{"data": [{"a": 1, "b": {"c": 2}}, 5, [1], null, {"a": null, "": "x"}]}', '{"data": {"a": 1}}', '{"data": [', "[]", "", '{"data": []}']
    objects = spark.createDataFrame([("accounts", dt.date(2024, 3, 1), b) for b in bodies], "entity string, ds date, body string")
    got = {r.key: (r.is_known, r.records, r.lacking, r.nulls, r.numbers, r.strings, r.nested) for r in jobs.feed_profile.feed_schema_drift(objects).collect()}
    assert got == {"a": (False, 2, 0, 1, 1, 0, 0), "b": (False, 1, 1, 0, 0, 0, 1), "": (False, 1, 1, 0, 0, 1, 0)}


def _raw(spark, entity, folder):
    return spark.read.schema(raw_schema(entity)).parquet(folder).select(*feed_columns(entity), "partition_date")


def _accounts(spark, n, day=1):
    """Made-up accounts, a third of them repeats of one row."""
    row = lambda k: (f"A{k}", "c", "savings", "active", Decimal(k), "USD", Decimal(5), "2020-01-01", None, False, None, dt.date(2024, 3, day))
    return spark.createDataFrame([row(0 if k % 3 == 0 else k) for k in range(n)], raw_schema("accounts"))


def _plain(value):
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return float(value) if isinstance(value, Decimal) else value


def test_export_holds_every_record_of_a_customer(spark, data_dir, scratch):
    folder = need(data_dir, "odd")
    rows = jobs.customer_data_export(spark, folder, f"{scratch}/out").collect()
    silver = {e: getattr(jobs, f"silver_{e}")(spark, folder).collect() for e in ENTITIES}
    owners = {}
    for a in silver["accounts"]:
        owners.setdefault(a.account_id, set()).add(a.customer_id)
    expected = []
    for entity, held in silver.items():
        for r in held:
            record = {k: _plain(v) for k, v in r.asDict().items() if k not in ("ingested_at", "partition_date")}
            for customer in owners.get(r.account_id, ()) if entity == "transactions" else [r.customer_id]:
                expected.append((customer, entity, r.partition_date, json.dumps(record, sort_keys=True)))
    assert rows_of((r.customer_id, r.entity, r.partition_date, json.dumps(json.loads(r.record), sort_keys=True)) for r in rows) == rows_of(expected)

    customer = Counter(r.customer_id for r in rows).most_common(1)[0][0]
    one = exports.read_by_key(spark, f"{scratch}/out", "customer_id", customer)
    assert one.count() == sum(r.customer_id == customer for r in rows)
    scan = next(line for line in one._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(bucket" in scan
    folders = spark.read.parquet(f"{scratch}/out").select("bucket").distinct().count()
    read = one.select("_metadata.file_path").distinct().collect()
    assert folders > 30 and len({r.file_path.rsplit("/", 2)[1] for r in read}) == 1

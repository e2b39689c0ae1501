"""Current-state tables: merging run dates in any order, or twice, gives the all-at-once result."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators.snapshots import latest_per_key, upsert_dated, upsert_table
from ledgerlake.sources.versions import read_parts
from tests.compare import rows_of
from tests.conftest import need


def test_merge_order_does_not_matter(spark, data_dir, scratch):
    silver = jobs.silver_accounts(spark, need(data_dir, "odd"))
    dates = [r.partition_date for r in silver.select("partition_date").distinct().orderBy("partition_date").collect()]
    chosen = dates[:3] + dates[-3:]
    rows = silver.where(F.col("partition_date").isin(chosen))
    expected = rows_of(latest_per_key(rows, "account_id").collect())
    order = chosen[:]
    random.Random(5).shuffle(order)
    state = f"{scratch}/accounts_current"
    for d in order + [order[0]]:
        current = upsert_table(spark, state, rows.where(F.col("partition_date") == d), "account_id")
    assert rows_of(current.collect()) == expected


def test_one_row_per_key_and_latest_date(spark, data_dir):
    silver = jobs.silver_transactions(spark, need(data_dir, "odd"))
    latest = latest_per_key(silver, "transaction_id")
    assert latest.count() == silver.select("transaction_id").distinct().count()
    newest = silver.groupBy("transaction_id").agg(F.max("partition_date").alias("d"))
    assert latest.join(newest, "transaction_id").where(F.col("d") != F.col("partition_date")).count() == 0


def test_a_late_row_leaves_the_files_of_other_dates(spark, scratch):
    """Rows made up for this test: a late copy of a transaction, and one that replaces an earlier copy."""
    def rows(*given):
        return spark.createDataFrame([(i, dt.date(2024, 1, d), None, v) for i, d, v in given], "id string, partition_date date, ingested_at timestamp_ntz, v int")

    def files():
        return {(f.partition_date.day, f.file) for f in read_parts(spark, scratch).select("partition_date", F.col("_metadata.file_path").alias("file")).distinct().collect()}

    upsert_dated(spark, scratch, rows(("a", 1, 1), ("b", 2, 1), ("c", 3, 1), ("d", 4, 1)), "id")
    before = files()
    merged = upsert_dated(spark, scratch, rows(("e", 2, 5), ("c", 2, 9)), "id")
    assert {(r.id, r.v) for r in merged.collect()} == {("a", 1), ("b", 1), ("c", 1), ("d", 1), ("e", 5)}
    assert {f for f in before if f[0] in (1, 4)} <= files()
    merged = upsert_dated(spark, scratch, rows(("a", 4, 7)), "id")
    assert {(r.id, r.partition_date.day, r.v) for r in merged.collect()} == {("a", 4, 7), ("b", 2, 1), ("c", 3, 1), ("d", 4, 1), ("e", 2, 5)}

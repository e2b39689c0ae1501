"""Streaming jobs: results after restarts equal the batch results."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators.signals import rapid_succession_signal
from ledgerlake.operators.silver import silver_accounts, silver_transactions
from ledgerlake.streaming.counts import daily_counts, read_daily_counts, start_daily_counts
from ledgerlake.streaming.rapid import read_signal, recompute, start_rapid_succession
from ledgerlake.streaming.scoring import read_raw_stream, start_fraud_scoring
from ledgerlake.sources.versions import write_parts
from tests.compare import rows_of
from tests.conftest import need

SPLIT = dt.date(2024, 2, 15)


def _raw(spark, data_dir, sf="sf0.001"):
    return spark.read.parquet(f"{data_dir}/{sf}/raw_transactions.parquet")


def _append_dates(raw, source, cond):
    raw.where(cond).write.mode("append").partitionBy("partition_date").parquet(source)


def test_scoring_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    raw = _raw(spark, data_dir)
    accounts = silver_accounts(spark.read.parquet(f"{data_dir}/sf0.001/raw_accounts.parquet"))
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _append_dates(raw, source, F.col("partition_date") < SPLIT)
    start_fraud_scoring(spark, source, accounts, out, ckpt, files_per_trigger=5).awaitTermination()
    _append_dates(raw, source, F.col("partition_date") >= SPLIT)
    start_fraud_scoring(spark, source, accounts, out, ckpt, files_per_trigger=5).awaitTermination()
    start_fraud_scoring(spark, source, accounts, out, ckpt, files_per_trigger=5).awaitTermination()
    expected = jobs.gold_transactions_flagged(spark, f"{data_dir}/sf0.001")
    assert rows_of(spark.read.parquet(out).collect()) == rows_of(expected.collect())


def test_daily_counts_take_late_rows(spark, data_dir, scratch):
    raw = _raw(spark, data_dir)
    source, result, ckpt = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/ckpt"
    # Later run dates first, then the earlier ones arrive late.
    _append_dates(raw, source, F.col("partition_date") >= SPLIT)
    start_daily_counts(spark, read_raw_stream(spark, source, files_per_trigger=4), result, ckpt).awaitTermination()
    _append_dates(raw, source, F.col("partition_date") < SPLIT)
    start_daily_counts(spark, read_raw_stream(spark, source, files_per_trigger=4), result, ckpt).awaitTermination()
    assert rows_of(read_daily_counts(spark, result).collect()) == rows_of(daily_counts(raw).collect())


def test_rapid_succession_corrects_out_of_order_rows(spark, data_dir, scratch):
    raw = _raw(spark, data_dir, "odd")
    source, state, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
    _append_dates(raw, source, F.col("partition_date") >= SPLIT)
    start_rapid_succession(spark, read_raw_stream(spark, source, files_per_trigger=7), state, ckpt).awaitTermination()
    _append_dates(raw, source, F.col("partition_date") < SPLIT)
    start_rapid_succession(spark, read_raw_stream(spark, source, files_per_trigger=7), state, ckpt).awaitTermination()
    expected = jobs.rapid_succession_signal(spark, need(data_dir, "odd"))
    assert rows_of(read_signal(spark, state).collect()) == rows_of(expected.collect())


def test_new_checkpoints_over_old_results_lose_nothing(spark, data_dir, scratch):
    """Two days; the second arrives after the checkpoints were replaced, and the first is read again."""
    raw = _raw(spark, data_dir)
    days = [r[0] for r in raw.select("partition_date").distinct().orderBy("partition_date").limit(2).collect()]
    source = f"{scratch}/src"
    for turn, day in enumerate(days):
        _append_dates(raw, source, F.col("partition_date") == day)
        start_daily_counts(spark, read_raw_stream(spark, source), f"{scratch}/counts", f"{scratch}/c{turn}").awaitTermination()
        start_rapid_succession(spark, read_raw_stream(spark, source), f"{scratch}/rapid", f"{scratch}/r{turn}").awaitTermination()
    both = raw.where(F.col("partition_date").isin(days))
    assert rows_of(read_daily_counts(spark, f"{scratch}/counts").collect()) == rows_of(daily_counts(both).collect())
    expected = rapid_succession_signal(silver_transactions(both))
    assert rows_of(read_signal(spark, f"{scratch}/rapid").collect()) == rows_of(expected.collect())


def test_rapid_succession_leaves_earlier_weeks_in_their_files(spark, scratch):
    day = dt.datetime(2024, 1, 3)
    columns = "transaction_id string, account_id string, transaction_timestamp timestamp_ntz, partition_date date"
    apply = lambda stored, *rows: recompute(stored, spark.createDataFrame([(i, "a", t, day.date()) for i, t in rows], columns))
    path = f"{scratch}/state"
    first = write_parts(apply(None, ("1", day), ("3", day + dt.timedelta(days=14, seconds=90)), ("4", None)), path, "week")
    changed = apply(first, ("2", day + dt.timedelta(days=14)))
    assert {r["transaction_id"] for r in changed.collect()} == {"2", "3", "4"}
    write_parts(changed, path, "week", replaced=[])
    gaps = {r["transaction_id"]: r["seconds_since_previous"] for r in read_signal(spark, path).collect()}
    assert gaps == {"1": None, "2": 14 * 86_400, "3": 90, "4": None}

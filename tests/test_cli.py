"""The command line runs named jobs and full builds."""

from ledgerlake import jobs
from ledgerlake.__main__ import main
from tests.compare import rows_of


def test_job_writes_its_result(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    assert main(["job", "daily_fraud_summary", "--tables", folder, "--out", f"{scratch}/summary"]) == 0
    written = spark.read.parquet(f"{scratch}/summary")
    assert rows_of(written.collect()) == rows_of(jobs.daily_fraud_summary(spark, folder).collect())


def test_backfill_reports_failed_dates(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    landing = f"{scratch}/landing"
    jobs.land_feed_envelopes(spark, folder, landing).count()
    code = main(
        ["backfill", "--landing", landing, "--raw", f"{scratch}/raw", "--first", "2024-03-18", "--last", "2024-03-31",
         "--progress", f"{scratch}/progress"]
    )
    assert code == 1
    assert spark.read.parquet(f"{scratch}/raw/raw_transactions").count() > 0

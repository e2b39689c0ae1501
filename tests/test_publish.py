"""Publishing layers: every table is swapped in only after all builds succeed."""

import os
import subprocess
import sys

import pytest

from ledgerlake import jobs
from tests.compare import rows_of


def _copy_raw(spark, folder, target):
    for name in ("raw_customers", "raw_accounts", "raw_transactions"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.partitionBy("partition_date").parquet(f"{target}/{name}")


@pytest.mark.parametrize("name", ["bronze_accounts", "silver_customers", "silver_transactions", "gold_account_summary"])
def test_each_model_publishes_itself(spark, data_dir, scratch, name):
    folder = f"{data_dir}/sf0.001"
    published = getattr(jobs, f"publish_{name}")(spark, folder, scratch)
    rows = rows_of(getattr(jobs, name)(spark, folder).collect())
    assert rows_of(published.collect()) == rows_of(spark.table(f"{name.split('_')[0]}.{name}").collect()) == rows


def test_staging_works_without_a_checkpoint_setting(scratch):
    """In a session of its own, since this one's settings are fixed."""
    code = (
        "from pyspark.sql import SparkSession\n"
        "from ledgerlake.session import cut_lineage, shared_root\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert not spark.conf.get('spark.checkpoint.dir', None)\n"
        "assert cut_lineage(spark.range(3)).count() == 3 and shared_root(spark)\n"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, env=os.environ | {"SPARK_CONF_DIR": scratch})

"""Current-state tables: the latest snapshot per key, merged run date by run date.

A key's latest row is the one with the latest ``partition_date``; ties are
broken by the newest ``ingested_at`` and then by the row's content, so the
choice never depends on the order in which run dates are merged, and merging a
date twice changes nothing. Selection is ``row_number() = 1`` per key, which
Spark executes with a per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.gold import account_metrics, attach_account_metrics, attach_customer_metrics, customer_metrics
from ledgerlake.sources.versions import next_version, read_latest, read_parts, write_parts, write_version


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``: the latest snapshot, ties broken deterministically."""
    order = [F.col("partition_date").desc_nulls_last(), F.col("ingested_at").desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in rows.columns if c not in (key, "partition_date", "ingested_at")]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into ``current``: an older run date never replaces a newer one."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, key)


def upsert_table(spark: SparkSession, path: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into the current-state table at ``path`` and return the new state.

    Each merge writes a new version folder ``path/v=<n>``; readers use the
    newest committed version, so a failed merge leaves the previous state whole.
    """
    current = read_latest(spark, path)
    merged = merge_latest(current, batch, key)
    return spark.read.parquet(write_version(merged, path, next_version(spark, path)))


def upsert_dated(spark: SparkSession, path: str, batch: DataFrame, key: str) -> DataFrame:
    """``upsert_table`` for a large table kept in one part for each ``partition_date``.

    Only the run dates of the batch, and those that hold earlier copies of its keys, are read whole and written anew;
    the files of all other dates stay as they are.
    """
    current = read_parts(spark, path)
    if current is None:
        return write_parts(latest_per_key(batch, key), path, "partition_date")
    held = current.select(key, "partition_date").join(batch.select(key), key, "left_semi").select("partition_date")
    # One row for each run date at most.
    dates = [row[0] for row in held.union(batch.select("partition_date")).distinct().collect()]
    touched = current.where(F.col("partition_date").isin(dates))
    return write_parts(merge_latest(touched, batch, key), path, "partition_date", dates)


def account_summary_current(latest_accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Account summary over current snapshots: each silver transaction counts once."""
    return attach_account_metrics(latest_accounts, account_metrics(txns, latest_accounts))


def customer_risk_current(latest_customers: DataFrame, current_summary: DataFrame) -> DataFrame:
    return attach_customer_metrics(latest_customers, customer_metrics(current_summary))

"""File and warehouse exports of finished tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def export_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write ``df`` under ``path`` partitioned by ``partition_col``, replacing only the partitions present.

    Dynamic partition overwrite stages the new files and swaps each written
    partition folder in at job commit; other partitions' files stay.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    # The schema is given because an export without rows leaves no file to take it from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_to_warehouse(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Replace each warehouse table's contents with a DataFrame, over JDBC in batches.

    ``tables`` maps target table names to DataFrames. Each write truncates the
    target (keeping its definition and grants) and inserts in batches of
    ``batchsize`` rows from at most ``num_partitions`` parallel connections.
    """
    props = dict(properties or {})
    for target, df in tables.items():
        writer = df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batchsize))
        if num_partitions:
            writer = writer.option("numPartitions", str(num_partitions))
        writer.jdbc(url, target, properties=props)


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def export_by_key(df: DataFrame, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Write ``df`` to a new folder where ``read_by_key`` finds the rows of one key without reading the others.

    Keys are dealt to ``buckets`` partition folders, and rows are sorted by key within a file, so that a reader skips
    all other folders, and most row groups of its own. Adaptive execution splits folders with a heavy key into several
    files. Returns the table as read back.
    """
    bucketed = df.withColumn("bucket", _bucket(F.col(key), buckets)).hint("rebalance", "bucket")
    bucketed.sortWithinPartitions("bucket", key).write.partitionBy("bucket").parquet(path)
    return df.sparkSession.read.schema(bucketed.schema).parquet(path).select(*df.columns)


def read_by_key(spark: SparkSession, path: str, key: str, value: str, buckets: int = 64) -> DataFrame:
    """The rows of one key in a folder that ``export_by_key`` wrote with as many ``buckets``."""
    # The folder's number is worked out here, since only a constant lets Spark skip folders while it plans.
    bucket = spark.range(1).select(_bucket(F.lit(value), buckets)).first()[0]
    return spark.read.parquet(path).where((F.col("bucket") == bucket) & (F.col(key) == value)).drop("bucket")

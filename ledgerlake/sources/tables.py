"""Access to the tables a job reads, by folder.

A table lives at ``<root>/<name>`` or, if that doesn't exist, at
``<root>/<name>.parquet`` (a file or a folder of part files, partitioned or
not). Loads write to the first, see ``loadable_path``. Spark prunes columns and pushes
filters into the scan, so readers select nothing here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import RAW_TABLES, raw_schema
from ledgerlake.sources.versions import exists, rename


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """The table's path, looked up in whatever file system ``root`` names."""
    plain = f"{root.rstrip('/')}/{name}"
    return f"{plain}.parquet" if not exists(spark, plain) and exists(spark, f"{plain}.parquet") else plain


def loadable_path(spark: SparkSession, root: str, entity: str) -> str:
    """The folder, partitioned by run date, that loads of ``entity`` replace slices of and readers then see.

    Where the table so far is only a given ``.parquet``, its rows are copied to that folder first. The copy takes its
    place in one step, so a failed copy changes nothing.
    """
    name = RAW_TABLES[entity]
    plain = f"{root.rstrip('/')}/{name}"
    given = table_path(spark, root, name)
    if given != plain:
        copy = f"{root.rstrip('/')}/.{name}-{uuid.uuid4().hex[:12]}"
        read_raw_path(spark, given, entity).write.partitionBy("partition_date").parquet(copy)
        rename(spark, copy, plain)
    return plain


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, root, name))


def read_raw(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """An entity's raw table, all run dates, read with its declared schema."""
    return read_raw_path(spark, table_path(spark, root, RAW_TABLES[entity]), entity)


def read_raw_path(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """A raw table at ``path`` (a file, or a folder partitioned by run date), with its declared schema."""
    return spark.read.schema(raw_schema(entity)).parquet(path)

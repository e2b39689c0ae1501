"""Versioned table folders: write a new version, then read the newest committed one.

A version folder is ``<path>/v=<n>`` (or ``v=<n>-<suffix>`` when an earlier
attempt at the same number left a folder behind). It counts as committed once
Spark's ``_SUCCESS`` marker exists, which the Parquet writer creates only after
every task has committed. Readers therefore never see a partly written
version, and a failed write leaves the previous version in place. Nothing is
ever deleted.

A table in parts (``write_parts``) goes further: a version holds only the
partitions that changed, and a list of the folders that make up the table. All
other partitions stay in the files of earlier versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hpath = _fs(spark, source)
    if not fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot move {source} to {target}")


def _folders(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """(version, folder name, committed) for every version folder under ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            try:
                number = int(name[2:].split("-")[0])
            except ValueError:
                continue
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((number, name, committed))
    return sorted(out)


def committed_path(spark: SparkSession, path: str, version: int) -> str | None:
    """The committed folder of ``version``, if any."""
    for number, name, committed in _folders(spark, path):
        if number == version and committed:
            return f"{path.rstrip('/')}/{name}"
    return None


def labels(spark: SparkSession, path: str) -> set[str]:
    """The labels under which committed versions were written."""
    return {name.split("-")[1] for _, name, committed in _folders(spark, path) if committed and "-" in name}


def latest_version(spark: SparkSession, path: str) -> int | None:
    committed = [n for n, _, ok in _folders(spark, path) if ok]
    return committed[-1] if committed else None


def next_version(spark: SparkSession, path: str) -> int:
    folders = _folders(spark, path)
    return (folders[-1][0] + 1) if folders else 1


def write_version(df: DataFrame, path: str, version: int, partition_by: list[str] | None = None, label: str | None = None) -> str:
    """Write ``df`` as ``version``; a folder left by an earlier attempt is never reused.

    ``label`` (without hyphens) tells later what the version came from, see ``labels``.
    """
    spark = df.sparkSession
    out = f"{path.rstrip('/')}/v={version}" + (f"-{label}" if label else "")
    if exists(spark, out):
        out = f"{out}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return out


def latest_path(spark: SparkSession, path: str) -> str | None:
    version = latest_version(spark, path)
    return None if version is None else committed_path(spark, path, version)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    folder = latest_path(spark, path)
    return None if folder is None else spark.read.parquet(folder)


def _parts(spark: SparkSession, path: str) -> DataFrame | None:
    """(value, folder) of each partition of a table in parts."""
    return read_latest(spark, f"{path.rstrip('/')}/parts")


def read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed state of a table written by ``write_parts``."""
    parts = _parts(spark, path)
    if parts is None:
        return None
    # One row for each partition value.
    folders = [row["folder"] for row in parts.select("folder").collect()]
    schema = spark.read.parquet(f"{path.rstrip('/')}/schema").schema
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path.rstrip('/')}/data").parquet(*folders).select(*schema.names)


def part_labels(spark: SparkSession, path: str) -> set[str]:
    """The labels under which states of a table in parts were written."""
    return labels(spark, f"{path.rstrip('/')}/parts")


def write_parts(df: DataFrame, path: str, column: str, replaced: list | None = None, label: str | None = None) -> DataFrame:
    """Replace partitions of the table at ``path`` with the rows of ``df``, and return the table.

    ``df`` has all rows of the ``replaced`` values of ``column`` (dates or whole numbers), by default of the whole
    table. Files of other
    partitions are neither read nor written. The new state shows only when everything is written. Its ``label`` is
    found again by ``part_labels``.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    before = _parts(spark, path)
    if before is None:
        df.limit(0).write.mode("overwrite").parquet(f"{path}/schema")
    data = f"{path}/data/__version={uuid.uuid4().hex[:12]}"
    df.withColumn("__part", F.col(column).cast("string")).write.partitionBy("__part").parquet(data)
    fs, hpath = _fs(spark, data)
    written = {}
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            folder = f"{data}/{status.getPath().getName()}"
            written[folder.rsplit("__part=", 1)[1]] = folder
    gone = None if replaced is None else {str(value) for value in replaced}
    kept = {} if before is None or gone is None else {r["value"]: r["folder"] for r in before.collect() if r["value"] not in gone}
    parts = spark.createDataFrame(list((kept | written).items()), "value string, folder string")
    write_version(parts.coalesce(1), f"{path}/parts", next_version(spark, f"{path}/parts"), label=label)
    return read_parts(spark, path)

"""Incremental loading of newly landed envelopes, as a stream of files.

The landing folder is read as a stream of whole files, oldest first. A
micro-batch takes every file that waits, unless ``files_per_trigger`` limits it:
each date is then reloaded once, however many objects it has, and not again for
every few of them. For each
micro-batch the set of (entity, run date) pairs it touches is small (at most
three entities times the dates in the batch), so it is read on the driver;
each touched date is then reloaded whole from *all* of its landed objects,
with the same partition-replacing load a daily run uses. A date whose objects
arrive over several micro-batches is simply reloaded again, so a slice never
mixes two attempts and no object is loaded twice. Statuses are appended to a
status table tagged with the micro-batch id; after a restart Spark's checkpoint
resumes with the first unfinished micro-batch, and replaying it reloads the
same dates to the same result.

A file stream sees each file name once: an object rewritten in place under
the same key is not picked up again. Reload such a run date directly with
``sources.loader.load_days``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.daily import slice_counts
from ledgerlake.schemas import ENTITIES
from ledgerlake.sources.landing import read_landed
from ledgerlake.sources.loader import as_date, load_days, results_frame
from ledgerlake.sources.tables import loadable_path

_KEY = r"bronze/([^/]+)/([^/]+)/[^/]+$"


def landed_file_stream(spark: SparkSession, landing_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """(entity, ds) of each newly landed file, oldest first."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.option("pathGlobFilter", "*.json").load(f"{landing_root.rstrip('/')}/bronze/*/*")
    path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(path, _KEY, 1).alias("entity"), F.regexp_extract(path, _KEY, 2).cast("date").alias("ds")
    )


def reload_touched_days(spark: SparkSession, landing_root: str, raw_root: str, status_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("entity", "ds").distinct().collect()
        results = []
        for entity in ENTITIES:
            days = sorted({as_date(r["ds"]) for r in touched if r["entity"] == entity})
            if not days:
                continue
            # Only the touched dates' folders are listed, however long the landing's history is.
            folders = ",".join(day.isoformat() for day in days)
            objects = read_landed(spark, landing_root, f"bronze/{entity}/{{{folders}}}")
            results.extend(load_days(spark, objects, entity, days, loadable_path(spark, raw_root, entity)))
        if results:
            frame = results_frame(spark, results).withColumns(
                {"batch_id": F.lit(batch_id).cast("bigint"), "recorded_at": F.current_timestamp()}
            )
            frame.write.mode("append").parquet(status_path)

    return run


def start_incremental_load(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    status_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        landed_file_stream(spark, landing_root, files_per_trigger)
        .writeStream.foreachBatch(reload_touched_days(spark, landing_root, raw_root, status_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def load_status(spark: SparkSession, status_path: str, raw_root: str) -> DataFrame:
    """(entity, ds, status, rows): each touched date's latest status and the rows its slice holds."""
    status = spark.read.parquet(status_path)
    latest = Window.partitionBy("entity", "ds").orderBy(F.col("batch_id").desc(), F.col("recorded_at").desc())
    last = status.withColumn("__rn", F.row_number().over(latest)).where(F.col("__rn") == 1)
    first, final = last.agg(F.min("ds"), F.max("ds")).first()
    counts = slice_counts(spark, raw_root, first, final)
    return last.join(counts, ["entity", "ds"], "left").select(
        "entity", "ds", "status", F.coalesce(F.col("slice_rows"), F.lit(0)).cast("bigint").alias("rows")
    )

"""Per event day transaction and fraud counts, kept current as transactions stream in.

A streaming aggregation keeps one state row per event day in Spark's state
store, so a transaction arriving weeks late still updates its day. Each
micro-batch emits the days it changed (update mode) and merges them into a
versioned result table. Versions are labelled with the stream and micro-batch, so
a micro-batch replayed after a restart finds its version committed and changes
nothing, while a stream with a new checkpoint counts its days anew over old results.
The state is bounded by the number of calendar days, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import total_money
from ledgerlake.operators.scoring import fraud_signal_count
from ledgerlake.operators.silver import silver_transactions
from ledgerlake.sources.versions import labels, next_version, read_latest, write_version
from ledgerlake.streaming.batches import batch_label, stream_name


def daily_counts(raw: DataFrame) -> DataFrame:
    """(event_date, transactions, flagged, volume) over cleaned transactions with a timestamp."""
    txns = silver_transactions(raw).where(F.col("transaction_timestamp").isNotNull())
    return txns.groupBy(F.to_date("transaction_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud_signal_count() >= 2).alias("flagged"),
        total_money(F.sum("amount")).alias("volume"),
    )


def merge_days(result_path: str, checkpoint: str):
    def merge(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        label = batch_label(stream_name(spark, checkpoint), batch_id)
        if label in labels(spark, result_path):
            return
        current = read_latest(spark, result_path)
        merged = updated
        if current is not None:
            merged = current.join(updated.select("event_date"), "event_date", "left_anti").unionByName(updated)
        write_version(merged, result_path, next_version(spark, result_path), label=label)

    return merge


def start_daily_counts(
    spark: SparkSession, raw_stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        daily_counts(raw_stream)
        .writeStream.outputMode("update")
        .foreachBatch(merge_days(result_path, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_counts(spark: SparkSession, result_path: str) -> DataFrame | None:
    return read_latest(spark, result_path)

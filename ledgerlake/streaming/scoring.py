"""Score raw transactions as they arrive.

The stream is cleaned exactly as the silver layer cleans a batch and scored as
the gold layer scores it, joined to the static accounts table (a stream-static
left join: every micro-batch sees the current accounts). Results go to
Spark's Parquet file sink, whose commit log makes the output exactly-once:
after a restart no row is lost or written twice. Each micro-batch is bounded
by ``files_per_trigger``, which also bounds what a hot account sends to one
task per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.gold import FLAGGED_COLUMNS, score_transactions
from ledgerlake.operators.silver import silver_transactions
from ledgerlake.schemas import raw_schema


def read_raw_stream(spark: SparkSession, source: str, entity: str = "transactions", files_per_trigger: int = 1) -> DataFrame:
    """A raw table folder (partitioned by run date) read as a stream of new files, oldest first."""
    return (
        spark.readStream.schema(raw_schema(entity))
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def scored_stream(raw_stream: DataFrame, accounts: DataFrame) -> DataFrame:
    """Streaming gold_transactions_flagged: one row per transaction and matching account row."""
    scored = score_transactions(silver_transactions(raw_stream))
    acct = accounts.select("account_id", "account_type", "account_status")
    return scored.join(acct, "account_id", "left").select(*FLAGGED_COLUMNS)


def start_fraud_scoring(
    spark: SparkSession,
    source: str,
    accounts: DataFrame,
    output: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    stream = scored_stream(read_raw_stream(spark, source, files_per_trigger=files_per_trigger), accounts)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)

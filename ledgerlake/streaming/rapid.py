"""The history-based rapid-succession signal, maintained as transactions stream in.

Each micro-batch can contain transactions from far in the past. A new row
changes only rows of its own account that come after it. The signal table is
therefore kept in parts, one for each week of event time. Per micro-batch:

1. find the week of the earliest new transaction;
2. take the stored rows from that week on (they may get a new predecessor) and,
   as context only, each account's last stored row before it;
3. recompute the signal over these and the new rows with the same scan that the
   batch job uses;
4. replace the parts from that week on. Earlier parts stay in their files.

The result after the whole stream equals the batch computation over all rows.
Versions are labelled with the stream and micro-batch, so a replayed micro-batch
is a no-op. A stream with a new checkpoint may read rows again that an earlier
one stored; those are not added twice. Work per micro-batch is bounded by how
late rows arrive, not by the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.history import hot_accounts, with_history
from ledgerlake.operators.signals import rapid_columns
from ledgerlake.operators.silver import silver_transactions
from ledgerlake.sources.versions import part_labels, read_parts, write_parts
from ledgerlake.streaming.batches import batch_label, stream_name

BASE = ["transaction_id", "account_id", "transaction_timestamp", "partition_date"]
OUTPUT = BASE + ["seconds_since_previous", "signal_rapid_succession"]


def _week() -> F.Column:
    """The Monday of the event's week; null without a time."""
    return F.date_trunc("week", F.col("transaction_timestamp")).cast("date")


def recompute(stored: DataFrame | None, new: DataFrame, seconds: int = 300) -> DataFrame:
    """All rows of the weeks that ``new`` rows (columns ``BASE``) change, with their signal and ``week``.

    ``stored`` has the rows so far (columns ``OUTPUT`` and ``week``). Rows without a time make up a week of their own.
    """
    rows = new.select(*BASE)
    context = None
    if stored is not None:
        since = new.agg(F.min(_week())).first()[0]
        changed = F.col("week").isNull() | F.coalesce(F.col("week") >= F.lit(since).cast("date"), F.lit(False))
        rows = rows.unionByName(stored.where(changed).select(*BASE))
        last = F.max(F.struct("transaction_timestamp", "transaction_id")).alias("last")
        context = stored.where(F.col("week") < F.lit(since).cast("date")).groupBy("account_id").agg(last).select(
            "last.transaction_id", "account_id", "last.transaction_timestamp", F.lit(None).cast("date").alias("partition_date")
        )
    pool = rows.withColumn("context", F.lit(False))
    if context is not None:
        pool = pool.unionByName(context.withColumn("context", F.lit(True)))
    history = with_history(pool.withColumn("amount", F.lit(0).cast("decimal(15,2)")), hot=hot_accounts(rows))
    gap, signal = rapid_columns(seconds)
    return history.where(~F.col("context")).select(
        *BASE, gap.alias("seconds_since_previous"), signal.alias("signal_rapid_succession"), _week().alias("week")
    )


def apply_batches(state_path: str, checkpoint: str, seconds: int = 300):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = stream_name(spark, checkpoint)
        label, done = batch_label(stream, batch_id), part_labels(spark, state_path)
        if label in done:
            return
        stored, new = read_parts(spark, state_path), batch.select(*BASE)
        if any(not other.startswith(f"{stream}.") for other in done):
            new = new.exceptAll(stored.select(*BASE))
        # A changed week keeps all its rows, so each has a new part that takes the place of the old one.
        write_parts(recompute(stored, new, seconds), state_path, "week", replaced=[], label=label)

    return run


def start_rapid_succession(
    spark: SparkSession,
    raw_stream: DataFrame,
    state_path: str,
    checkpoint: str,
    seconds: int = 300,
    available_now: bool = True,
) -> StreamingQuery:
    cleaned = silver_transactions(raw_stream).select(*BASE)
    writer = cleaned.writeStream.foreachBatch(apply_batches(state_path, checkpoint, seconds)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_signal(spark: SparkSession, state_path: str) -> DataFrame | None:
    stored = read_parts(spark, state_path)
    return None if stored is None else stored.select(*OUTPUT)

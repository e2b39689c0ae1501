"""Fraud signals recomputed from transaction history instead of trusted from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.gold import FLAGGED_COLUMNS, gold_transactions_flagged
from ledgerlake.operators.history import home_countries, hot_accounts, with_history
from ledgerlake.operators.scoring import signal_high_value
from ledgerlake.operators.skew import salted_join
from ledgerlake.schemas import MONEY


def _average(df: DataFrame) -> F.Column:
    n = F.col("earlier_count")
    mean = F.round(F.col("earlier_amount").cast("decimal(25,2)") / n.cast("decimal(20,0)"), 2).cast(MONEY)
    return F.when(n > 0, mean)


def with_recomputed_signals(
    txns: DataFrame, seconds: int = 300, factor: float | int = 3, hot: DataFrame | None = None
) -> DataFrame:
    """Silver transactions plus the history-based average, rapid, high-value and foreign signals.

    ``hot`` are the heavy account ids (``history.hot_accounts``); by default they are
    sampled from ``txns`` itself, not from the derived history.
    """
    hot = hot_accounts(txns) if hot is None else hot
    hist = with_history(txns, hot=hot)
    gap, signal = rapid_columns(seconds)
    hist = hist.withColumns(
        {
            "account_average": _average(hist),
            "seconds_since_previous": gap,
            "recomputed_rapid_succession": signal,
        }
    )
    hist = hist.withColumn(
        "recomputed_high_value", signal_high_value(F.col("amount"), F.col("account_average"), factor)
    )
    homed = salted_join(hist, home_countries(txns), "account_id", "left", hot=hot)
    foreign = (
        F.col("location_country").isNotNull()
        & F.col("home_country").isNotNull()
        & (F.col("location_country") != F.col("home_country"))
    )
    return homed.withColumn("recomputed_foreign", F.coalesce(foreign, F.lit(False)))


def account_running_average(txns: DataFrame) -> DataFrame:
    hist = with_history(txns)
    return hist.select(
        "transaction_id", "account_id", "transaction_timestamp", "amount", "partition_date",
        _average(hist).alias("account_average"),
    )


def rapid_columns(seconds: int = 300) -> tuple[F.Column, F.Column]:
    """(seconds_since_previous, signal) over the columns ``with_history`` adds."""
    prev = F.col("prev_timestamp")
    ts = F.col("transaction_timestamp")
    within = F.timestamp_diff("MICROSECOND", prev, ts) <= F.lit(seconds * 1_000_000)
    gap = F.timestamp_diff("SECOND", prev, ts).cast("bigint")
    signal = F.when(ts.isNull(), F.lit(None).cast("boolean")).when(prev.isNull(), F.lit(False)).otherwise(within)
    return gap, signal


def rapid_succession_signal(txns: DataFrame, seconds: int = 300) -> DataFrame:
    hist = with_history(txns)
    gap, signal = rapid_columns(seconds)
    return hist.select(
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "partition_date",
        gap.alias("seconds_since_previous"),
        signal.alias("signal_rapid_succession"),
    )


def foreign_country_signal(txns: DataFrame) -> DataFrame:
    homed = salted_join(txns, home_countries(txns), "account_id", "left")
    foreign = F.coalesce(
        F.col("location_country").isNotNull()
        & F.col("home_country").isNotNull()
        & (F.col("location_country") != F.col("home_country")),
        F.lit(False),
    )
    return homed.select(
        "transaction_id",
        "account_id",
        "location_country",
        "home_country",
        foreign.alias("is_foreign_transaction"),
        foreign.alias("signal_foreign_transaction"),
        "partition_date",
    )


def high_value_signal_recompute(txns: DataFrame, factor: float | int = 3) -> DataFrame:
    hist = with_history(txns)
    avg = _average(hist)
    return hist.select(
        "transaction_id",
        "account_id",
        "amount",
        avg.alias("account_average"),
        signal_high_value(F.col("amount"), avg, factor).alias("signal_high_value"),
        F.col("signal_high_value").alias("feed_signal_high_value"),
        "partition_date",
    )


def rescored_transactions_flagged(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """``gold_transactions_flagged`` with the three signals recomputed from history."""
    hot = hot_accounts(txns)
    sig = with_recomputed_signals(txns, hot=hot)
    rescored = sig.withColumns(
        {
            "signal_high_value": F.col("recomputed_high_value"),
            "signal_rapid_succession": F.col("recomputed_rapid_succession"),
            "signal_foreign_transaction": F.col("recomputed_foreign"),
        }
    ).select(*txns.columns)
    return gold_transactions_flagged(rescored, accounts, hot=hot).select(*FLAGGED_COLUMNS)


def signal_agreement_report(txns: DataFrame) -> DataFrame:
    """Per run date and signal: rows, feed positives, recomputed positives and disagreements."""
    sig = with_recomputed_signals(txns)
    pairs = [
        ("high_value", "signal_high_value", "recomputed_high_value"),
        ("rapid_succession", "signal_rapid_succession", "recomputed_rapid_succession"),
        ("foreign", "signal_foreign_transaction", "recomputed_foreign"),
    ]
    stacked = sig.select(
        "partition_date",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("signal"),
                        F.coalesce(F.col(feed), F.lit(False)).alias("feed"),
                        F.coalesce(F.col(rec), F.lit(False)).alias("rec"),
                    )
                    for name, feed, rec in pairs
                ]
            )
        ).alias("s"),
    )
    return stacked.groupBy("partition_date", F.col("s.signal").alias("signal")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("s.feed")).alias("feed_true"),
        F.count_if(F.col("s.rec")).alias("recomputed_true"),
        F.count_if(F.col("s.feed") != F.col("s.rec")).alias("disagree"),
    )

"""Per-account transaction history, computed without putting an account in one task.

For every transaction row this adds the account's previous transaction and
the count and sum of its earlier amounts, in ``(transaction_timestamp,
transaction_id)`` order. Repeated rows with equal time and id are peers: they
never precede each other and share one result. Rows with no time get nulls
and are never anyone's predecessor.

A plain window partitioned by account would send a settlement account that
holds a third of all transactions to a single task. Heavy accounts (estimated
from a sample, see ``hot_accounts``) therefore get a segmented scan: their rows
are split by time segment, each segment is scanned by a window on its own, and
a small per-segment summary carries each segment's totals and last transaction
forward to the later segments of the same account. Their segments are at most a
day long and shrink in proportion to the account's share, so that no segment
outgrows a task. All other accounts are scanned whole, with nothing to carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.skew import hot_keys

ACCOUNT = "account_id"
TS = "transaction_timestamp"
ID = "transaction_id"
_SEG = "__segment"
DAY_SECONDS = 86_400
#: Accounts with more transactions than this are scanned in segments.
SCANNED_WHOLE = 100_000


def hot_accounts(txns: DataFrame) -> DataFrame:
    """(account_id, fanout) of the accounts that are scanned in segments."""
    return hot_keys(txns, ACCOUNT, rows_per_task=SCANNED_WHOLE)


def _epoch():
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def segments(txns: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``txns`` with ``__segment``: the row's time segment within a heavy account, null in all others.

    A segment is ``DAY_SECONDS / fanout`` seconds of wall time. Segment
    numbers grow with time within an account, and rows with equal time always
    share a segment. Times are counted from the epoch without any time zone.
    """
    hot = hot_accounts(txns) if hot is None else hot
    length = F.greatest(F.lit(1), F.lit(DAY_SECONDS) / F.col("__fanout")).cast("long")
    seconds = F.timestamp_diff("SECOND", _epoch(), F.col(TS))
    return (
        txns.join(F.broadcast(hot), ACCOUNT, "left")
        .withColumn(_SEG, F.when(F.col("__fanout").isNotNull(), F.floor(seconds / length)))
        .drop("__fanout")
    )


def with_history(
    txns: DataFrame, amount: str = "amount", extra: tuple[str, ...] = (), hot: DataFrame | None = None
) -> DataFrame:
    """``txns`` plus ``prev_timestamp``, ``prev_transaction_id``, ``earlier_count``, ``earlier_amount``.

    Each numeric column named in ``extra`` also gets ``earlier_sum_<name>``,
    the sum of that column over the same earlier rows.

    Plan: one shuffle of the rows by (account, segment) and one sort by
    (account, segment, time, id). Every window below shares that partitioning and
    order (a window over peers, partitioned by account, segment, time and id,
    is satisfied by the same layout), so they run as consecutive window
    operators without further exchanges. Only the small summary of the heavy
    accounts' segments is shuffled again, to carry totals across segments.
    """
    with_hist = timed_history(txns.where(F.col(TS).isNotNull()), amount, extra, hot)
    added = with_hist.columns[len(txns.columns) :]
    untimed = txns.where(F.col(TS).isNull()).select(
        *txns.columns,
        *[F.lit(None).cast(with_hist.schema[c].dataType).alias(c) for c in added],
    )
    return with_hist.unionByName(untimed)


def timed_history(
    txns: DataFrame, amount: str = "amount", extra: tuple[str, ...] = (), hot: DataFrame | None = None
) -> DataFrame:
    """``with_history`` for transactions that all have a time."""
    sums = {"amount": amount, **{f"sum_{c}": c for c in extra}}
    timed = segments(txns, hot)
    key = F.struct(F.col(TS), F.col(ID))

    seg = Window.partitionBy(ACCOUNT, _SEG)
    ordered = seg.orderBy(TS, ID)
    upto_peers = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = ordered.rowsBetween(Window.unboundedPreceding, -1)
    peers = Window.partitionBy(ACCOUNT, _SEG, TS, ID)

    # Predecessor inside the segment: the largest key strictly below this row's key.
    # Row-wise "max before me" is the predecessor for the first of a group of
    # peers and the peer itself otherwise; keeping only strictly smaller keys
    # and taking the group's max gives every peer the same predecessor.
    below = F.max(key).over(before_row)
    rows = timed.withColumn("__below", F.when(below < key, below))
    rows = rows.withColumns(
        {
            "__prev_in": F.max("__below").over(peers),
            "__cn": F.count(F.lit(1)).over(upto_peers) - F.count(F.lit(1)).over(peers),
            **{
                f"__c_{name}": F.coalesce(F.sum(col).over(upto_peers), F.lit(0))
                - F.coalesce(F.sum(col).over(peers), F.lit(0))
                for name, col in sums.items()
            },
        }
    )

    # Whole-segment totals and last key, for the segments that follow; aggregated before they are shuffled.
    summary = timed.where(F.col(_SEG).isNotNull()).groupBy(ACCOUNT, _SEG).agg(
        F.count(F.lit(1)).alias("__dn"), F.max(key).alias("__dlast"), *[F.sum(col).alias(f"__d_{name}") for name, col in sums.items()]
    )
    by_segment = Window.partitionBy(ACCOUNT).orderBy(_SEG)
    before_segment = by_segment.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        ACCOUNT,
        _SEG,
        F.coalesce(F.sum("__dn").over(before_segment), F.lit(0)).alias("__pn"),
        F.lag("__dlast").over(by_segment).alias("__plast"),
        *[F.sum(f"__d_{n}").over(before_segment).alias(f"__p_{n}") for n in sums],
    )

    prev = F.coalesce(F.col("__prev_in"), F.col("__plast"))
    resolved = rows.join(carried, [ACCOUNT, _SEG], "left").withColumns(
        {
            "prev_timestamp": prev[TS],
            "prev_transaction_id": prev[ID],
            "earlier_count": F.coalesce(F.col("__pn"), F.lit(0)) + F.col("__cn"),
            **{
                f"earlier_{name}": F.coalesce(F.col(f"__p_{name}"), F.lit(0)) + F.col(f"__c_{name}")
                for name in sums
            },
        }
    )
    added = ["prev_timestamp", "prev_transaction_id", "earlier_count", *[f"earlier_{n}" for n in sums]]
    return resolved.select(*txns.columns, *added)


def home_countries(txns: DataFrame) -> DataFrame:
    """(account_id, home_country): the account's most frequent country, ties to the smallest code."""
    counts = txns.where(F.col("location_country").isNotNull()).groupBy(ACCOUNT, "location_country").agg(
        F.count(F.lit(1)).alias("__c")
    )
    best = counts.groupBy(ACCOUNT).agg(F.min(F.struct((-F.col("__c")).alias("neg"), F.col("location_country"))).alias("__m"))
    return best.select(ACCOUNT, F.col("__m")["location_country"].alias("home_country"))

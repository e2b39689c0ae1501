"""Customer history: periods of unchanged details, kept in a stored table.

A customer's details on a run date are those of its row of that date; of rows that differ, the one that sorts last
counts. A period is a longest run of successive run dates with equal details, where run dates without a row for the
customer don't matter.

The stored table has one row for each period, with the run dates that confirm it. That is what lets run dates arrive
late or again: a merged date first leaves the periods that it was part of, which splits them there, and its new
details then join, extend or part their neighbours. So the order of merges makes no difference, and a merge handles
periods rather than days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.versions import next_version, read_latest, write_version

DETAILS = (
    "full_name", "email", "phone", "date_of_birth", "address", "risk_level", "customer_segment", "created_at", "is_active",
)


def daily_details(customers: DataFrame) -> DataFrame:
    """(customer_id, details, days): one row for each customer and run date, ``days`` holding that date."""
    details = F.max(F.struct(*DETAILS)).alias("details")
    return customers.groupBy("customer_id", "partition_date").agg(details).select("customer_id", "details", F.array("partition_date").alias("days"))


def without_dates(periods: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``periods`` (customer_id, details, days) without the given run dates, split where these lay within a period."""
    if not dates:
        return periods
    dates = sorted(dates)
    cuts = F.array(*[F.lit(d) for d in dates])
    # Days with equally many cuts before them stay together.
    before = F.transform("days", lambda day: F.size(F.filter(cuts, lambda cut: cut < day)))
    pieces = F.transform(
        F.array_distinct(before),
        lambda n: F.filter("days", lambda day: (F.size(F.filter(cuts, lambda cut: cut < day)) == n) & ~F.array_contains(cuts, day)),
    )
    touched = (F.element_at("days", -1) >= dates[0]) & (F.element_at("days", 1) <= dates[-1])
    split = F.when(touched, F.filter(pieces, lambda piece: F.size(piece) > 0)).otherwise(F.array("days"))
    return periods.select("customer_id", "details", F.explode(split).alias("days"))


def joined_periods(pieces: DataFrame) -> DataFrame:
    """Neighbouring pieces with equal details as one period; pieces of a customer must not overlap in time."""
    in_order = Window.partitionBy("customer_id").orderBy(F.element_at("days", 1))
    before = F.lag(F.struct("details")).over(in_order)
    changed = (before.isNull() | ~before["details"].eqNullSafe(F.col("details"))).cast("int")
    numbered = pieces.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_order))
    return numbered.groupBy("customer_id", "period").agg(
        F.first("details").alias("details"), F.array_sort(F.flatten(F.collect_list("days"))).alias("days")
    ).drop("period")


def history(periods: DataFrame) -> DataFrame:
    """The periods as readers see them, each valid until the day before the customer's next one."""
    starts = F.element_at("days", 1)
    following = F.lead(starts).over(Window.partitionBy("customer_id").orderBy(starts))
    dated = periods.select("customer_id", "details.*", starts.alias("valid_from"), F.date_sub(following, 1).alias("valid_to"))
    return dated.withColumn("is_current", F.col("valid_to").isNull())


def merge_history(spark: SparkSession, path: str, customers: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Merge run dates of silver customers into the history stored at ``path``; returns the whole history.

    ``dates`` are the run dates that ``customers`` replaces, by default those that occur in it. Name a date without
    rows to take back what it gave before. A failed merge leaves the stored history as it was.
    """
    if dates is None:
        dates = [row[0] for row in customers.select("partition_date").distinct().collect()]
    new = daily_details(customers.where(F.col("partition_date").isin(dates)))
    stored = read_latest(spark, path)
    pieces = new if stored is None else without_dates(stored, dates).unionByName(new)
    return history(spark.read.parquet(write_version(joined_periods(pieces), path, next_version(spark, path))))

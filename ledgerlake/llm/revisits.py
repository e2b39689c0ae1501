"""Resolving web archive revisits that say "not modified".

A crawler that gets the answer 304 stores a revisit record without a body. Its page is the one in the
latest full response for the same address before it. The as-of join finds that response by canonical
address, checks that the validators (ETag, Last-Modified) agree, and merges the headers that a 304 may
update into the stored ones.

The records of a busy address are not gathered in one task: all records are sorted by address and time
over many tasks, each looks back among its own, and what the latest response was where a task begins is
carried over from the tasks before it.

Records: ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``, ``at`` (timestamp), ``status``
(int), ``headers`` (map from name to value) and any others. A record without an address or time
resolves to nothing. Record ids name one record each: a repeated response counts once, and each row of a repeated
revisit gets its own result. Of responses at one time, the last by record id counts; a response at the same
time as a revisit counts as earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

#: Headers that describe the stored body or the connection, which a 304 must not change.
KEPT_HEADERS = (
    "content-length", "content-encoding", "content-type", "content-range", "transfer-encoding", "connection",
    "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "upgrade",
)
#: Query parameters that only tell where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)"


def canonical_url(url) -> Column:
    """An address without scheme, ``www.``, default port, fragment, tracking parameters and final slash."""
    text = F.regexp_replace(F.trim(url), r"#.*$", "")
    text = F.regexp_replace(text, r"^(?i:[a-z][a-z0-9+.-]*:)?//(?i:www\d*\.)?", "")
    host = F.lower(F.regexp_extract(text, r"^([^/?]*)", 1))
    rest = F.regexp_replace(text, r"^[^/?]*", "")
    rest = F.regexp_replace(rest, rf"(?<=[?&]){TRACKING}=[^&]*(?:&|$)", "")
    return F.concat(F.regexp_replace(host, r":(?:80|443)$", ""), F.regexp_replace(rest, r"[?&/]+$", ""))


def _lower_names(headers) -> Column:
    """Headers with lower-case names; of repeated names, the last one."""
    pairs = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(pairs, lambda e, k: ~F.exists(F.slice(pairs, k + 2, F.size(pairs)), lambda o: o["key"] == e["key"]))
    return F.map_from_entries(last)


def _latest_before(records: DataFrame) -> DataFrame:
    """``records`` (revisits only) with ``response_id``, the latest response for their address so far."""
    order = ["at", "full_last", "record_id"]
    spread = cut_lineage(records.repartitionByRange("address", *order).withColumn("part", F.spark_partition_id()))
    response = F.when(F.col("full"), F.col("record_id"))
    so_far = Window.partitionBy("address", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    near = spread.withColumn("near", F.last(response, ignorenulls=True).over(so_far)).where("not full")
    when = F.struct(*order)
    ends = spread.groupBy("address", "part").agg(F.max_by(response, F.when(F.col("full"), when)).alias("end"))
    before = Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("carried", F.last("end", ignorenulls=True).over(before)).where("carried is not null")
    joined = near.join(carried.select("address", "part", "carried"), ["address", "part"], "left")
    return joined.select("record_id", F.coalesce("near", "carried").alias("response_id"))


def resolve(records: DataFrame) -> DataFrame:
    """One row per revisit: the response it stands for, its merged headers, and the response's columns.

    ``outcome``: ``resolved``, ``changed`` (a validator of the revisit differs from the response's, so the
    page isn't known) or ``missing`` (no earlier full response). Only resolved revisits have the struct
    ``response``, which holds all columns of the response's record.
    """
    slim = records.where("record_id is not null and url is not null and at is not null").where(
        "kind = 'response' and status = 200 or kind = 'revisit'"
    ).select(
        "record_id", "at", canonical_url(F.col("url")).alias("address"),
        (F.col("kind") == "response").alias("full"), (F.col("kind") != "response").alias("full_last"),
    ).dropDuplicates(["record_id"])
    found = _latest_before(slim)
    revisits = records.where("kind = 'revisit'").select("record_id", "url", "at", _lower_names(F.col("headers")).alias("sent"))
    full = records.where("kind = 'response' and record_id is not null").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("response_id"), _lower_names(F.col("headers")).alias("stored"), F.struct(*records.columns).alias("response")
    )
    both = revisits.join(found, "record_id", "left").join(full, "response_id", "left")
    differs = F.lit(False)
    for name in ("etag", "last-modified"):
        old, new = (F.regexp_replace(F.col(side)[name], "^W/", "") for side in ("stored", "sent"))
        differs = differs | F.coalesce(old != new, F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    updates = F.map_filter("sent", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "url", "at", "outcome", F.when(resolved, F.col("response_id")).alias("response_id"),
        F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("response")).alias("response"),
    )

"""K-d tree partitioning of documents into shards of near equal size.

The space has one dimension for each metadata column and one for the size of the text. Starting from
one node with all texts, each node is split at the weighted median of its widest dimension, weights
being bytes, until the leaves have the target size. So a shard holds documents that are alike.

Medians come from counting bytes in bins: first over the dimension's values, then, inside the bin with
the median, over a hash that orders equal values. Each step aggregates to a bounded number of rows.
Copies of a text are one point and stay in one shard. A point of more than a small part of a shard would
upset the medians, so such groups are placed first, the heaviest first, each in the shard that is least filled, and
the tree then divides the other documents around them. Only where no shard has room for a group is each of its
copies a point of its own.

A null text has size 1 and the checksum of an empty text. Null metadata is a value like any other.
Repeated rows each get a slot.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

BINS = 4096
#: Copies that together weigh more than this part of a shard are placed before the tree is built.
LARGEST_POINT = 1 / 64
#: Rows that one task numbers when slots are given.
RUN_ROWS = 100_000


def text_size(text) -> Column:
    """UTF-8 bytes of a text column plus 1."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _bin(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BINS)).cast("int")


def _rows(docs: DataFrame, dimensions: tuple[str, ...], key: str, text: str) -> list[Column]:
    named = [F.coalesce(docs[c].cast("string"), F.lit("\0")).alias(f"dim{k}") for k, c in enumerate(dimensions)]
    return [docs[key].alias("key"), text_size(docs[text]).alias("size"), F.xxhash64(docs[text]).alias("print"), *named]


def _heavy(rows: DataFrame, shards: int, total: int) -> tuple[DataFrame, list[int]]:
    """(heavy, heavy_size, home): texts with heavy copies and their shard, null if none has room; and the bytes so placed.

    There are fewer of them than ``shards / LARGEST_POINT``, whatever the number of documents.
    """
    copies = rows.groupBy("print", "size").agg(F.sum("size").alias("all"), F.count("*").alias("n"))
    groups = copies.where((F.col("all") > total / shards * LARGEST_POINT) & (F.col("n") > 1)).collect()
    filled = [(0, shard) for shard in range(shards)]
    placed = []
    for group in sorted(groups, key=lambda g: (-g["all"], g["print"])):
        held, shard = filled[0]
        fits = held + group["all"] <= total / shards
        placed.append((group["print"], group["size"], shard if fits else None))
        if fits:
            heapq.heapreplace(filled, (held + group["all"], shard))
    table = rows.sparkSession.createDataFrame(placed, "heavy long, heavy_size long, home int")
    return table, [held for held, _ in sorted(filled, key=lambda f: f[1])]


def _with_point(rows: DataFrame, heavy: DataFrame) -> DataFrame:
    same = (F.col("print") == F.col("heavy")) & (F.col("size") == F.col("heavy_size"))
    apart = F.col("heavy").isNotNull() & F.col("home").isNull()
    copy = F.when(apart, F.xxhash64("print", "size", "key")).otherwise(F.xxhash64("print", "size"))
    return rows.join(F.broadcast(heavy), same, "left").withColumn("point", copy).drop("heavy", "heavy_size")


def _points(rows: DataFrame, dimensions: int) -> DataFrame:
    """One row per point: its bytes, its place in each dimension, and its order among equal values."""
    # Values of metadata are placed by hash; sizes on a logarithmic scale up to 2^40 bytes.
    places = [_bin(F.xxhash64(F.min(f"dim{k}"))).alias(f"at{k}") for k in range(dimensions)]
    sizes = F.least(F.lit(BINS - 1), F.floor(F.log2(F.max("size").cast("double")) * (BINS / 40))).cast("int")
    points = rows.groupBy("point").agg(F.sum("size").alias("bytes"), F.min("home").alias("home"), *places, sizes.alias(f"at{dimensions}"))
    return points.withColumn("order", _bin(F.xxhash64(F.lit(1), "point")))


def _median(counted: DataFrame, at: str) -> DataFrame:
    """Per node, the bin in which the running sum of bytes passes ``goal``, and what is left of the goal."""
    running = Window.partitionBy("node").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    summed = counted.withColumn("upto", F.sum("bytes").over(running))
    first = summed.where(F.col("upto") >= F.col("goal")).groupBy("node").agg(F.min(F.struct(at, "upto", "bytes", "goal")).alias("m"))
    return first.select("node", F.col(f"m.{at}").alias("cut"), (F.col("m.goal") - F.col("m.upto") + F.col("m.bytes")).alias("left"), F.col("m.bytes").alias("held"))


def _split(points: DataFrame, shards_in: dict[int, int], scale: list[float], filled: list[int]) -> DataFrame:
    """The points, with those right of their node's median moved to the node of the later shards.

    ``shards_in``: by node, named after its first shard, how many shards it will make. ``filled``: bytes that each
    shard already has.
    """
    spark, dims = points.sparkSession, range(len(scale))
    open_nodes = {node: n for node, n in shards_in.items() if n > 1}
    spread = points.where(F.col("node").isin(list(open_nodes))).groupBy("node").agg(
        F.sum("bytes").alias("bytes"),
        *[F.sum(F.col("bytes") * F.col(f"at{k}")).alias(f"sum{k}") for k in dims],
        *[F.sum(F.col("bytes") * F.pow(f"at{k}", F.lit(2))).alias(f"square{k}") for k in dims],
    )
    nodes = []
    for r in spread.collect():  # one row per node
        width = [(r[f"square{k}"] / r["bytes"] - (r[f"sum{k}"] / r["bytes"]) ** 2) / scale[k] for k in dims]
        n = open_nodes[r["node"]]
        low, high = sum(filled[r["node"] : r["node"] + n // 2]), sum(filled[r["node"] + n // 2 : r["node"] + n])
        goal = max(0.0, float(r["bytes"] + low + high) * (n // 2) / n - low)
        nodes.append((r["node"], max(dims, key=lambda k: width[k]), goal, n // 2))
    if not nodes:
        return points
    plan = F.broadcast(spark.createDataFrame(nodes, "node int, dim int, goal double, low_shards int"))
    placed = points.join(plan, "node", "left").withColumn("at", F.element_at(F.array(*[f"at{k}" for k in dims]), F.coalesce("dim", F.lit(0)) + 1))
    within = placed.where("dim is not null")
    by_value = _median(within.groupBy("node", "goal", "at").agg(F.sum("bytes").alias("bytes")), "at").withColumnRenamed("cut", "value")
    tied = within.join(F.broadcast(by_value.select("node", "value", "left")), "node").where("at = value")
    by_hash = _median(tied.groupBy("node", F.col("left").alias("goal"), "order").agg(F.sum("bytes").alias("bytes")), "order")
    # The bin with the median goes to the side that it leaves nearer to its goal.
    last = F.when(F.col("left") * 2 >= F.col("held"), F.col("cut")).otherwise(F.col("cut") - 1)
    cuts = by_value.select("node", "value").join(by_hash.select("node", last.alias("last")), "node").collect()
    table = F.broadcast(spark.createDataFrame([tuple(r) for r in cuts], "node int, value int, last int"))
    right = (F.col("at") > F.col("value")) | ((F.col("at") == F.col("value")) & (F.col("order") > F.col("last")))
    moved = F.when(right, F.col("node") + F.col("low_shards")).otherwise(F.col("node"))
    return placed.join(table, "node", "left").withColumn("node", moved).select(points.columns)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 in each shard, counted in runs of bounded size."""
    runs = max(1, math.ceil(rows.count() / RUN_ROWS))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("key", "print"), F.lit(runs)).cast("int"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "run").count().withColumn("begin", F.coalesce(F.sum("count").over(before), F.lit(0)))
    nth = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key", "print"))
    placed = rows.withColumn("nth", nth).join(starts.drop("count"), ["shard", "run"])
    return placed.withColumn("slot", (F.col("begin") + F.col("nth") - 1).cast("long")).drop("run", "begin", "nth")


def _tree(rows: DataFrame, dimensions: int, target_bytes: float | None, shards: int | None) -> tuple[DataFrame, DataFrame]:
    """The heavy texts, and the shard of each point."""
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    heavy, filled = _heavy(rows, shards, total)
    # Each level reads the table that the level before wrote, so that plans stay short.
    every = cut_lineage(_points(_with_point(rows, heavy), dimensions).withColumn("node", F.lit(0)))
    points = every.where("home is null")
    spread = points.agg(*[F.coalesce(F.var_pop(f"at{k}"), F.lit(0.0)) for k in range(dimensions + 1)]).first()
    shards_in = {0: shards}
    while max(shards_in.values()) > 1:
        points = cut_lineage(_split(points, shards_in, [v or 1.0 for v in spread], filled))
        halves = [((node, n // 2), (node + n // 2, n - n // 2)) if n > 1 else ((node, n),) for node, n in shards_in.items()]
        shards_in = dict(part for parts in halves for part in parts)
    placed = every.where("home is not null").select("point", F.col("home").alias("shard"))
    return heavy, points.select("point", F.col("node").alias("shard")).union(placed)


def shard(
    docs: DataFrame, target_bytes: float | None = None, shards: int | None = None,
    dimensions: tuple[str, ...] = ("lang", "source"), key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Shard and slot of each row: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    The tree stops at leaves of about ``target_bytes``, or at ``shards`` leaves if that is given.
    """
    check = F.crc32(F.coalesce(docs[text].cast("binary"), F.lit(b""))).alias("text_crc32")
    rows = cut_lineage(docs.select(*_rows(docs, dimensions, key, text), check))
    heavy, points = _tree(rows, len(dimensions), target_bytes, shards)
    placed = _with_point(rows, heavy).join(points, "point")
    slots = _numbered(cut_lineage(placed.select("key", "size", "print", "text_crc32", "shard")))
    return slots.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")


def sharded_documents(
    docs: DataFrame, target_bytes: float | None = None, shards: int | None = None,
    dimensions: tuple[str, ...] = ("lang", "source"), key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``docs`` with the column ``shard`` (replaced if present), to write with ``partitionBy("shard")``."""
    slim = _rows(docs, dimensions, key, text)
    heavy, points = _tree(cut_lineage(docs.select(*slim)), len(dimensions), target_bytes, shards)
    whole = _with_point(docs.select(*slim, F.struct(*[docs[c] for c in docs.columns]).alias("row")), heavy)
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "shard"]
    return whole.join(points, "point").select(*columns, "shard")

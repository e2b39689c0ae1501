"""Mixing sources to target weights with Sainte-Laguë apportionment.

The words of each source, its documents in a seeded order, form a ring that is cut into blocks of
equal size. Every output shard holds the same number of blocks. The Sainte-Laguë method gives each
next block to the source with the highest quotient weight / (2 * blocks so far + 1), so each source
has an integer quota in each shard, and the quotas of the first shards never change when more follow.
A source then gives consecutive blocks from a seeded place in its ring, first those of the first shard, then
those of the next; a source that needs more than it has goes round again. Only documents at the ends of a shard's
blocks are taken in part.

Documents with a null or empty text have size 0 and are never taken. Null is a source of its own, the
last one. Equal rows each count. Reruns over the same rows take the same words.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import WORD
from ledgerlake.session import cut_lineage

BLOCK_WORDS = 16
#: Documents of a source whose places in the ring one task works out.
RUN_ROWS = 100_000


def words_in(text):
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what is cut goes to the others."""
    targets, free = [0.0] * len(sizes), {k for k, n in enumerate(sizes) if n > 0 and weights[k] > 0}
    rest = min(total, most * sum(sizes[k] for k in free))
    while free:
        unit = rest / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * unit >= most * sizes[k]}
        for k in full or free:
            targets[k] = float(most * sizes[k]) if full else weights[k] * unit
            rest -= targets[k]
        if not full:
            break
        free -= full
    return targets


def sainte_lague(weights: list[float], seats: int) -> list[int]:
    """Seats by highest quotients weight / (2 * seats held + 1); ties go to the earlier source.

    All but the last few seats are given at once: a source surely gets those whose quotient exceeds a
    level that too few quotients exceed to use up the seats.
    """
    total = sum(weights)
    if total <= 0 or seats <= 0:
        return [0] * len(weights)
    share = [Fraction(w) * max(0, seats - len(weights)) / Fraction(total) for w in weights]
    held = [math.floor(s + Fraction(1, 2)) if s else 0 for s in share]
    for _ in range(seats - sum(held)):
        best = max(range(len(weights)), key=lambda k: (Fraction(weights[k]) / (2 * held[k] + 1), -k))
        held[best] += 1
    return held


def shard_quotas(targets: list[float], shards: int, block_words: int = BLOCK_WORDS) -> list[list[int]]:
    """Blocks of each source in each shard, one list per shard."""
    blocks = round(sum(targets) / block_words)
    upto = [sainte_lague(targets, blocks * (k + 1) // shards) for k in range(shards)]
    return [[a - b for a, b in zip(now, old, strict=True)] for now, old in zip(upto, [[0] * len(targets), *upto], strict=False)]


def _places(sized: DataFrame, slim: DataFrame, seed: int) -> DataFrame:
    """Each document's first word in its source's ring, counted in runs so that no source is one task.

    ``slim`` has the rows of ``sized`` without their texts.
    """
    runs = max(1, math.ceil(slim.count() / RUN_ROWS))

    def ordered(rows: DataFrame) -> DataFrame:
        order = F.xxhash64(F.lit(seed), "key", "print")
        return rows.withColumn("order", order).withColumn("run", F.pmod(F.shiftrightunsigned("order", 20), F.lit(runs)))

    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ordered(slim).groupBy("source", "run").agg(F.sum("size").alias("run_size"))
        .withColumn("run_begin", F.coalesce(F.sum("run_size").over(before), F.lit(0)))
        .select(F.col("source").alias("s"), F.col("run").alias("r"), "run_begin")
    )
    within = Window.partitionBy("source", "run").orderBy("order", "key", "print").rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered(sized).withColumn("upto", F.sum("size").over(within))
    joined = placed.join(totals, placed["source"].eqNullSafe(totals["s"]) & (placed["run"] == totals["r"]))
    return joined.withColumn("begin", F.col("run_begin") + F.col("upto") - F.col("size")).drop("s", "r", "run", "upto", "run_begin", "order")


def mix(
    docs: DataFrame, weights, share: float, most: float = 2.0, shards: int = 8, seed: int = 17,
    key: str = "doc_id", source: str = "source", text: str = "text", block_words: int = BLOCK_WORDS,
    carry: bool = False,
) -> DataFrame:
    """What a mix of ``share`` times all words takes from each document.

    ``weights``: a function of the list of sources, by code point with null last, giving their weights.
    One number per source passes through the driver; a mix names its sources, so they are few. No source
    is taken more than ``most`` times.

    Returns ``key``, ``source``, ``size``, ``source_size``, ``target`` (of the source), ``taken`` (words
    taken, repeats counted), ``pieces`` (what is taken: the mix's shard and the range of words), and with
    ``carry`` the whole row as the struct ``row``.
    """
    columns = [docs[key].alias("key"), docs[source].alias("source"), words_in(docs[text]).alias("size"), F.xxhash64(docs[text]).alias("print")]
    if carry:
        columns.append(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    sized = docs.select(*columns)
    slim = cut_lineage(sized.drop("row"))
    found = {r["source"]: r["n"] for r in slim.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted((s for s in found if s is not None), key=lambda s: s) + [None] * (None in found)
    sizes = [found[s] for s in names]
    targets = capped_targets(sizes, list(weights(names)), share * sum(sizes), most)
    quotas = np.array(shard_quotas(targets, shards, block_words), dtype=object).reshape(shards, len(names))
    plan = []
    for name, size, target, upto in zip(names, sizes, targets, quotas.cumsum(axis=0).T, strict=True):
        # Where the words of each shard end, counted along the ring from the source's first block.
        ends = [min(int(n) * block_words, int(most * size)) for n in upto]
        if target >= most * size:
            ends[-1] = int(most * size)  # all of it: the last block of the ring may be a short one
        place = int.from_bytes(hashlib.sha256(f"{seed}:{name}".encode()).digest()[:8])
        plan.append((name, size, target, place % max(1, math.ceil(size / block_words)) * block_words, ends))
    table = docs.sparkSession.createDataFrame(plan, "s string, source_size long, target double, first long, ends array<long>")
    placed = _places(sized if carry else slim, slim, seed).join(F.broadcast(table), F.col("source").eqNullSafe(F.col("s")))
    # Words from the source's first block to the document, which comes again each time round. One that lies
    # across that place also holds the first words, hence the round before.
    ahead = F.when(F.col("source_size") > 0, F.pmod(F.col("begin") - F.col("first"), F.col("source_size"))).otherwise(F.lit(0))
    comes = F.transform(F.sequence(F.lit(-1), F.lit(math.ceil(most))), lambda n: F.col("ahead") + n * F.col("source_size"))

    def of_shard(end: Column, k: Column) -> Column:
        start = F.when(k > 0, F.get("ends", k - 1)).otherwise(F.lit(0))
        return F.transform("comes", lambda at: F.struct(
            k.alias("shard"), F.greatest(F.lit(0), start - at).alias("begin"), F.least(F.col("size"), end - at).alias("end")
        ))

    pieces = F.filter(F.flatten(F.transform("ends", of_shard)), lambda p: p["end"] > p["begin"])
    out = placed.withColumn("ahead", ahead).withColumn("comes", comes).withColumn("pieces", pieces)
    return out.select(
        F.col("key").alias(key), "source", "size", "source_size", "target",
        F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["begin"]).alias("taken"), "pieces", *(["row"] if carry else []),
    )


def mixed_documents(docs: DataFrame, weights, share: float, text: str = "text", shard: str | None = None, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, one for each time a document is taken, with the columns of ``docs``.

    A document at an end of the part that a shard gets has only the words taken in that row. ``shard`` names a column
    for the mix's shard, each of which has the sources in the same proportions; it replaces one of that name.
    """
    taken = mix(docs, weights, share, text=text, carry=True, **options)
    rows = taken.select("row", "size", F.explode("pieces").alias("piece"))
    part, n = F.col(f"row.`{text}`"), F.col("piece.end") - F.col("piece.begin")
    found = F.regexp_extract_all(part, F.lit(f"({WORD})"), F.lit(1))
    cut = F.when(n == F.col("size"), part).otherwise(F.array_join(F.slice(found, (F.col("piece.begin") + 1).cast("int"), n.cast("int")), " "))
    columns = [cut.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != shard]
    return rows.select(*columns, *([F.col("piece.shard").alias(shard)] if shard else []))

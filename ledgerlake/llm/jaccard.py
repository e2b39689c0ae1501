"""Exact n-gram Jaccard join in metric space.

Documents are sets of word shingles; the share of shingles that two sets don't have in common is a
metric. Pivots divide the space into regions, and each document joins only within its regions.

1. The pivots are single shingles, rare ones weighing more. With such weights a document is nearest to
   the rarest shingle it holds, next to its second rarest, and so on, so its regions are known without
   a comparison. Distances to whole documents as pivots would not help: unrelated texts are all equally
   far from them, and every document would lie on every border.
2. A document with n shingles can lack at most a tenth of them (at a similarity of 0.9) in a similar one.
   It is copied into that many regions and one more, which is as far as the triangle inequality lets a
   similar document lie beyond a border. So two similar documents always share a region.
3. In a region, the document nearest to the pivot becomes a pivot itself and is compared with the others.
   The number of shingles that come before the region's in each document is a distance from the pivot;
   where the two distances add up to too much, the triangle inequality rules the pair out unseen.
4. Documents similar to the pivot are connected and need no comparison with each other. Regions where
   some remain unconnected are joined again, between unconnected documents only. There, sketches give a
   second lower bound of the distance, so that hardly any pair but the similar ones leaves the join.

Equal sets are one point throughout. Only (region, point, place) rows are shuffled, not the texts,
except those of documents that have a likely partner, if these are many.

Null and empty texts have no shingles and are linked with nothing. A text with fewer words than a
shingle is one shingle. Repeated rows belong to one component. Documents with a null key are only matched
with equal sets, and never name a component that has other keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.words import shingles
from ledgerlake.session import cut_lineage

#: Shingles are counted by this many leading bits of their hash. More bits tell rare ones apart better.
COUNT_BITS = 22
_PART = 4096
#: Length in 64-bit words of the sketches that rule out most pairs of unlike sets.
SKETCH_WORDS = 16
#: Documents whose keys (a megabyte or two) may go to all tasks; more are joined by shuffling the texts.
BROADCAST_KEYS = 100_000


def _point(shingle_set: np.ndarray) -> int:
    """A signed 64-bit name for a set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingle_set.tobytes())).astype(np.int64))


def _sketch(found: np.ndarray) -> list[int]:
    """Bits that tell whether an odd number of shingles fall on them.

    Two sketches differ in no more bits than their sets differ in shingles.
    """
    odd = np.bincount((found >> np.uint64(8)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _read_sets(texts: DataFrame, width: int) -> DataFrame:
    """One pass over the texts: rows with key, point, size and sketch, and rows with counts of shingles."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNT_BITS, np.uint8)
        for batch in batches:
            points, sizes, sketches = [], [], []
            for text in batch["text"]:
                found = shingles(text, width)
                buckets = found >> np.uint64(64 - COUNT_BITS)
                counts[buckets] += counts[buckets] < 255
                points.append(_point(found))
                sizes.append(len(found))
                sketches.append(_sketch(found))
            yield pd.DataFrame({
                "key": batch["key"], "point": points, "size": sizes, "sketch": sketches, "part": None, "counts": None,
            })
        full = [k for k in range(0, len(counts), _PART) if counts[k : k + _PART].any()]
        for start in range(0, len(full), 256):
            rows = full[start : start + 256]
            yield pd.DataFrame({
                "key": None, "point": None, "size": None, "sketch": None, "part": [k // _PART for k in rows],
                "counts": [counts[k : k + _PART].tobytes() for k in rows],
            })

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInPandas(read, f"key {kind}, point long, size int, sketch array<long>, part int, counts binary")


def _rarity(counted: DataFrame) -> np.ndarray:
    """For each bucket of shingles, how common it is on a logarithmic scale: 4 MB at any size of corpus."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                more = np.frombuffer(counts, np.uint8)
                sums[part] = sums[part] + more if part in sums else more.astype(np.int64)
        if sums:
            levels = [np.minimum(255, 8 * np.log2(1 + s)).astype(np.uint8).tobytes() for s in sums.values()]
            yield pd.DataFrame({"part": list(sums), "levels": levels})

    table = np.zeros(1 << COUNT_BITS, np.uint8)
    for part, levels in counted.repartition("part").mapInPandas(add, "part int, levels binary").toLocalIterator():
        table[part * _PART : (part + 1) * _PART] = np.frombuffer(levels, np.uint8)
    return table


def _regions(texts: DataFrame, width: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """(region, point, size, place): the regions of each set, place being the number of nearer ones."""
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # a task enters equal sets once
        for batch in batches:
            rows: list[tuple[np.ndarray, int, int]] = []
            for text in batch["text"]:
                found = shingles(text, width)
                size = len(found)
                if size * (100 - percent) < percent or (point := _point(found)) in seen:
                    continue  # so small that only an equal set is similar
                seen.add(point)
                copies = size - -(-percent * size // 100) + 1
                order = np.argsort(shared.value[found >> np.uint64(64 - COUNT_BITS)], kind="stable")
                rows.append((found[order[:copies]], point, size))
            lengths = [len(r) for r, _, _ in rows]
            yield pd.DataFrame({
                "region": np.concatenate([r for r, _, _ in rows] or [np.zeros(0, np.uint64)]).view(np.int64),
                "point": np.repeat(np.array([p for _, p, _ in rows], np.int64), lengths),
                "size": np.repeat(np.array([s for _, _, s in rows], np.int32), lengths),
                "place": np.concatenate([np.arange(n, dtype=np.int32) for n in lengths] or [np.zeros(0, np.int32)]),
            })

    return texts.select("text").mapInPandas(enter, "region long, point long, size int, place int")


def _in_reach(a: str, b: str, percent: int) -> Column:
    """Whether two sets in a region can be similar, by their sizes and distances from the region's pivot."""
    sizes = (F.col(f"{a}size") + F.col(f"{b}size")).cast("long")
    apart = F.col(f"{a}place") + F.col(f"{b}place")
    return ((sizes - apart) * (100 + percent) >= 2 * percent * sizes) & (
        F.least(f"{a}size", f"{b}size") * 100 >= percent * F.greatest(f"{a}size", f"{b}size")
    )


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sketches don't rule out: first sketches folded to a quarter, then whole ones."""
    for words in (SKETCH_WORDS // 4, SKETCH_WORDS):
        for side in ("a", "b"):
            bits = []
            for k in range(words):
                folded = F.col("sketch")[k]
                for more in range(k + words, SKETCH_WORDS, words):
                    folded = folded.bitwiseXOR(F.col("sketch")[more])
                bits.append(folded.alias(f"{side}{k}"))
            pairs = pairs.join(sketches.select(F.col("point").alias(side), F.col("size").alias(f"{side}_size"), *bits), side)
        sizes = F.col("a_size") + F.col("b_size")
        pairs = pairs.where(_few_bits_apart("a", "b", sizes, percent, words)).select("a", "b")
    return pairs


def _few_bits_apart(a: str, b: str, sizes: Column, percent: int, words: int = SKETCH_WORDS) -> Column:
    apart = sum((F.bit_count(F.col(f"{a}{k}").bitwiseXOR(F.col(f"{b}{k}"))) for k in range(words)), F.lit(0))
    return apart * (100 + percent) <= (100 - percent) * sizes.cast("long")


def _similar(pairs: DataFrame, texts: DataFrame, points: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar. Only the texts of these documents are read into sets again."""

    @F.pandas_udf("point long, shingles array<long>")
    def read(values: pd.Series) -> pd.DataFrame:
        found = [shingles(text, width) for text in values]
        return pd.DataFrame({"point": [_point(f) for f in found], "shingles": [f.view(np.int64) for f in found]})

    pairs = cut_lineage(pairs)
    used = pairs.select(F.col("a").alias("point")).union(pairs.select("b")).distinct()
    keys = cut_lineage(points.join(used, "point").groupBy("point").agg(F.min("key").alias("key")).select("key").distinct())
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    # Both joins read the one shuffle that drops repeated points.
    sets = cut_lineage(texts.join(keys, "key").select(read("text").alias("r")).select("r.*")).dropDuplicates(["point"])
    first = pairs.join(sets.select(F.col("point").alias("a"), F.col("shingles").alias("s")), "a")
    both = first.join(sets.select(F.col("point").alias("b"), F.col("shingles").alias("t")), "b")
    common = F.size(F.array_intersect("s", "t"))
    return cut_lineage(both.where(100 * common >= percent * (F.size("s") + F.size("t") - common)).select("a", "b"))


def link(docs: DataFrame, width: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of similar documents: ``key``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` in 100. ``component_id`` is the smallest key that links lead to.
    """
    texts = docs.select(docs[key].alias("key"), docs[text].cast("binary").alias("text"))
    read = cut_lineage(_read_sets(texts, width))
    points = read.where("point is not null")
    edges = _links(texts, points, _rarity(read.where("part is not null")), width, percent)
    joined = components(edges)
    named = points.join(joined, points["point"] == joined["node"], "left")
    named = named.withColumn("group", F.coalesce("component", "point")).select("key", "size", "group")
    names = named.groupBy("group").agg(F.min("key").alias("component_id"))
    own = named.join(names, "group")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key"))
    return own.select(F.col("key").alias(key), F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"))


def _links(texts: DataFrame, points: DataFrame, rarity: np.ndarray, width: int, percent: int) -> DataFrame:
    """Links that connect all similar points, directly or by way of others."""
    # One shuffle serves both the choice of each region's pivot and its meeting with the members.
    regions = _regions(texts, width, percent, rarity).repartition("region")
    nearest = F.min(F.struct(F.col("place").alias("p_place"), F.col("point").alias("p_point"), F.col("size").alias("p_size")))
    shared = regions.groupBy("region").agg(nearest.alias("pivot"), F.min("point").alias("low"), F.max("point").alias("high"))
    shared = shared.where("low < high").select("region", "pivot.*")
    members = cut_lineage(regions.join(shared, "region").distinct()).where("point <> p_point")
    near = members.where(_in_reach("", "p_", percent)).select(F.col("point").alias("a"), F.col("p_point").alias("b")).distinct()
    used = members.select("point").union(members.select("p_point")).distinct()
    members = members.drop("p_place", "p_point", "p_size")
    sketches = cut_lineage(points.join(used, "point").dropDuplicates(["point"]).select("point", "size", "sketch"))
    links = _similar(_close(near, sketches, percent), texts, points, width, percent)

    # The pivots are done with. Regions whose other members aren't all connected by now join again.
    groups = components(links)
    placed = members.join(groups, members["point"] == groups["node"], "left")
    placed = placed.withColumn("component", F.coalesce("component", "point")).drop("node")
    split = placed.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    bits = [F.col("sketch")[k].alias(f"bits{k}") for k in range(SKETCH_WORDS)]
    rest = cut_lineage(placed.join(split.select("region"), "region").join(sketches.select("point", *bits), "point"))
    other = rest.select("region", *[F.col(c).alias(f"p_{c}") for c in rest.columns if c != "region"])
    close = rest.join(
        other,
        (rest["region"] == other["region"]) & (F.col("point") < F.col("p_point")) & (F.col("component") != F.col("p_component"))
        & _in_reach("", "p_", percent) & _few_bits_apart("bits", "p_bits", F.col("size") + F.col("p_size"), percent),
    )
    pairs = close.select(F.col("point").alias("a"), F.col("p_point").alias("b")).distinct()
    return links.union(_similar(pairs, texts, points, width, percent))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest key.

    Of repeated rows one stays. Rows with a null key lose only copies among themselves.
    """
    linked = link(docs, width, percent, key, text)
    kept = linked.where(linked[key] == linked["component_id"]).select(linked[key].alias("kept")).distinct()
    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("print"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    named = rows.join(kept, rows["key"] == kept["kept"], "left_semi").dropDuplicates(["key", "print"])
    return named.union(rows.where("key is null").dropDuplicates(["print"])).select("row.*")

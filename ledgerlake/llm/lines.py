"""Near-duplicate lines by a segment-partition edit join.

Lines within ``edits`` edits of each other share at least one of ``edits`` + 1 segments, because each
edit can spoil only one. Every distinct line is split into that many segments, which enter an index by
length of the line, number and content of the segment. It then probes the index for lines of its own
length and up to ``edits`` shorter, with just those substrings that can match a segment if the rest of
the line matches too. Pairs that meet are verified with a banded bit-parallel edit distance.

Variants of one long text share most segments though few are within reach of each other. Where more than
``CROWD`` lines have a segment in common, they aren't compared by it. Such lines are split finer instead, and
two of them meet if they agree in all but ``edits`` of the short segments, which close lines always do.

Two edits turn one short word into another, so pairs whose shorter line has under eight characters may
differ by one edit only. Lines are compared without white space at their ends. Lines of fewer than ``least``
characters (by default those of one or two, where an edit changes half or all) match only equal lines, and
blank lines nothing. Null and empty texts have no lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.tables import stored
from ledgerlake.session import cut_lineage

EDITS = 2
LEAST = 3
#: Characters that a line needs for each edit, though one edit is always allowed.
PER_EDIT = 4
#: Lines that may be compared because of one common segment, and the short segments of lines that have more company.
CROWD = 32
SHORT_SEGMENTS = 8


def allowed(length: int, edits: int) -> int:
    """Edits by which a line may differ from one of ``length`` characters that isn't longer."""
    return min(edits, max(1, length // PER_EDIT))


def within(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most ``edits`` edits apart.

    Only diagonals at most ``edits`` off the main one matter. Each is a bit vector of matching characters,
    along which a path runs on for free as far as there are ones.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    x, y = (np.frombuffer(s.encode("utf-32-le", "replace"), np.uint32) for s in (a, b))
    diagonals = {}
    for k in range(-edits, edits + 1):
        low, high = max(0, -k), min(len(x), len(y) - k)
        same = np.zeros(len(x), np.uint8)
        if high > low:
            same[low:high] = x[low:high] == y[low + k : high + k]
        diagonals[k] = ~int.from_bytes(np.packbits(same, bitorder="little").tobytes(), "little")

    def run(k: int, at: int) -> int:
        rest = diagonals[k] >> at
        return at + (rest & -rest).bit_length() - 1

    reached = {0: run(0, 0)}
    for _ in range(edits):
        if reached.get(len(y) - len(x), -1) >= len(x):
            return True
        further = {}
        for k in diagonals:
            ways = [reached[k] + 1] if k in reached else []
            ways += [reached[k - 1]] if k - 1 in reached else []  # a character of b more
            ways += [reached[k + 1] + 1] if k + 1 in reached else []  # a character of a more
            if ways:
                at = min(max(ways), len(x), len(y) - k)
                if at >= max(0, -k):
                    further[k] = run(k, at)
        reached = further
    return reached.get(len(y) - len(x), -1) >= len(x)


def _split_evenly(length: int, parts: int) -> list[tuple[int, int]]:
    """(start, end) of the parts of a line, the longer ones last."""
    short, longer = divmod(length, parts)
    ends = np.cumsum([short] * (parts - longer) + [short + 1] * longer).tolist()
    return list(zip([0, *ends], ends, strict=False))


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    return _split_evenly(length, allowed(length, edits) + 1)


def _probes(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """(length of the other line, segment, start, end) of the substrings that a line looks for."""
    found = []
    for other in range(max(1, length - edits), length + 1):
        more, most = length - other, allowed(other, edits)
        if more > most:
            continue
        for k, (start, end) in enumerate(_segments(other, edits)):
            # k edits at most lie to the left of the first matching segment, the others to its right.
            low = max(0, start - k, start + more - (most - k))
            high = min(length - end + start, start + k, start + more + (most - k))
            found += [(other, k, at, at + end - start) for at in range(low, high + 1)]
    return found


def _remainders(length: int, edits: int, least: int) -> list[tuple[int, int, bool, list[tuple[int, int]]]]:
    """(length of the other line, choice, own, stretches): what is left of a line without the segments that edits may hit.

    The segments are those of the other line, which isn't longer, and every choice of them is left out once. The edits
    in them shift what follows. ``own`` marks the stretches of the line's own segments.
    """
    found = []
    for other in range(max(1, least, length - edits), length + 1):
        more, most = length - other, allowed(other, edits)
        segments = _split_evenly(other, min(other, max(SHORT_SEGMENTS, most + 1)))
        for choice, left_out in enumerate(combinations(segments, most)):
            for moves in product(range(-most, most + 1), repeat=most):
                fits = all(end - start + move >= 0 for (start, end), move in zip(left_out, moves, strict=True))
                if sum(moves) != more or sum(map(abs, moves)) > most or not fits:
                    continue
                stretches, low, shift = [], 0, 0
                for (start, end), move in zip(left_out, moves, strict=True):
                    stretches.append((low + shift, start + shift))
                    low, shift = end, shift + move
                found.append((other, choice, not any(moves), [*stretches, (low + shift, length)]))
    return found


def _bits(lines: list[str]) -> np.ndarray:
    """For each line 64 parities of its pairs of letters; an edit changes four at most."""
    letters = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    pairs = ((letters[:-1] * np.uint64(0x9E3779B1) + letters[1:]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)
    owner = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    inside = owner[1:] == owner[:-1]
    odd = np.bincount((owner[1:] * 64 + pairs.astype(np.int64))[inside], minlength=64 * len(lines)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _name(line: str) -> int:
    name = xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace"))
    return name - (1 << 64) if name >> 63 else name


def _split(text: str | None) -> list[str]:
    return [line.strip() for line in (text or "").split("\n")]


def _index(docs: DataFrame, least: int, places: Callable[[int], list[tuple[int, int, int, int]]]) -> DataFrame:
    """(cell, line, bits): each line in the cells of its ``places``, which follow from its length."""

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        known: dict[int, list] = {}
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            cells: list[int] = []
            lines, bits, counts = [], [], []
            for text in batch["text"]:
                fresh = []
                for line in _split(text):
                    n = len(line)
                    if n < least or (name := _name(line)) in seen:
                        continue
                    seen.add(name)
                    if n not in known:
                        known[n] = [(m * 8 + k, s, e) for m, k, s, e in places(n) if m >= least]
                    cells += [digest(line[s:e].encode("utf-8", "replace"), seed) for seed, s, e in known[n]]
                    lines.append(name)
                    fresh.append(line)
                    counts.append(len(known[n]))
                if fresh:
                    bits.append(_bits(fresh))
                if len(cells) > 500_000:
                    yield _frame(cells, lines, bits, counts)
                    cells, lines, bits, counts = [], [], [], []
            if lines:
                yield _frame(cells, lines, bits, counts)

    return docs.select("text").mapInPandas(enter, "cell long, line long, bits long")


def _frame(cells: list[int], lines: list[int], bits: list[np.ndarray], counts: list[int]) -> pd.DataFrame:
    return pd.DataFrame({
        "cell": np.array(cells, np.uint64).view(np.int64), "line": np.repeat(np.array(lines, np.int64), counts),
        "bits": np.repeat(np.concatenate(bits), counts),
    })


def _meet(held: DataFrame, asked: DataFrame, edits: int, crowd: int) -> DataFrame:
    """Distinct pairs (a, b) of lines that share a cell and may be close, and (null, b) for each line in a crowded cell.

    The number of rows grows with the lines and not with the square of those in a cell.
    """
    order = Window.partitionBy("cell").orderBy("a")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    crowded = (F.count("*").over(whole) > crowd) & (F.min("a").over(whole) != F.max("a").over(whole))
    held = held.withColumns({"before": F.lag("a").over(order), "crowded": crowded})
    # Of a crowded cell one row stays, of others one for each line.
    held = held.where("before is null or (not crowded and before <> a)")
    close = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 4 * edits
    met = held.join(asked, (held["cell"] == asked["cell"]) & (F.col("crowded") | ((F.col("a") != F.col("b")) & close)))
    pair = F.when(~F.col("crowded"), F.least("a", "b")).alias("a"), F.when(F.col("crowded"), F.col("b")).otherwise(F.greatest("a", "b")).alias("b")
    return met.select(*pair).distinct()


def _meet_in_crowds(lines: DataFrame, edits: int, least: int) -> DataFrame:
    """Distinct pairs (a, b) of ``lines`` (line, content) that agree in all but ``edits`` short segments."""

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, list] = {}
        for batch in batches:
            for name, line in batch[["line", "content"]].itertuples(index=False):
                if len(line) not in known:
                    known[len(line)] = _remainders(len(line), edits, least)
                places = known[len(line)]
                cells = [
                    xxhash.xxh3_64_intdigest("".join([line[s:e] for s, e in stretches]).encode("utf-8", "replace"), other << 16 | choice)
                    for other, choice, _, stretches in places
                ]
                frame = _frame(cells, [name], [_bits([line])], [len(cells)])
                yield frame.assign(own=[own for _, _, own, _ in places])

    cells = stored(lines.mapInPandas(enter, "cell long, line long, bits long, own boolean"), "crowded_lines")
    held = cells.where("own").select("cell", F.col("line").alias("a"), F.col("bits").alias("a_bits"))
    asked = cells.select(F.col("cell").alias("at"), F.col("line").alias("b"), F.col("bits").alias("b_bits"))
    close = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 4 * edits
    met = held.join(asked, (F.col("cell") == F.col("at")) & (F.col("a") != F.col("b")) & close)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def links(docs: DataFrame, edits: int = EDITS, least: int = LEAST, crowd: int = CROWD) -> DataFrame:
    """Pairs (a, b) of names of different lines within the ``allowed`` edits; ``docs`` has key and text."""
    held = _index(docs, least, lambda n: [(n, k, s, e) for k, (s, e) in enumerate(_segments(n, edits))]).toDF("cell", "a", "a_bits")
    asked = _index(docs, least, lambda n: _probes(n, edits)).toDF("cell", "b", "b_bits")
    met = cut_lineage(_meet(held, asked, edits, crowd))
    pairs, crowded = met.where("a is not null"), met.where("a is null").select(F.col("b").alias("line"))

    @F.pandas_udf("array<struct<line:long,content:string>>")
    def contents(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"line": _name(x), "content": x} for x in set(_split(t)) if len(x) >= least])

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within(x, y, allowed(min(len(x), len(y)), edits)) for x, y in zip(a, b, strict=True)], dtype=bool)

    # Stored, so that the join sees how few they are and need not shuffle the text of every line.
    wanted = stored(pairs.select(F.col("a").alias("line")).union(met.select("b")).distinct(), "lines_with_partners")
    lines = docs.select(F.explode(contents("text")).alias("x")).select("x.*").join(wanted, "line").dropDuplicates(["line"])
    lines = cut_lineage(lines)
    if not crowded.isEmpty():
        pairs = cut_lineage(pairs.union(_meet_in_crowds(lines.join(crowded, "line", "left_semi"), edits, least)).distinct())
    first = pairs.join(lines.select(F.col("line").alias("a"), F.col("content").alias("x")), "a")
    both = first.join(lines.select(F.col("line").alias("b"), F.col("content").alias("y")), "b")
    return both.where(near("x", "y")).select("a", "b")


def classify_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, least: int = LEAST) -> DataFrame:
    """One row per line that isn't blank: ``key``, ``line_no`` from 0, and its class of near-duplicates.

    ``class_doc`` and ``class_line`` name the class after its first line, by key (null last) and number;
    ``n_links`` counts the other texts within reach, and ``first`` marks the line to keep.
    """
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    found = cut_lineage(links(texts, edits, least))
    groups = components(found)
    degree = found.union(found.select("b", "a")).groupBy("a").agg(F.count("*").alias("n_links"))
    of = groups.join(degree, groups["node"] == degree["a"]).select("node", "component", "n_links")

    @F.pandas_udf("array<struct<line_no:int,line:long>>")
    def names(values: pd.Series) -> pd.Series:
        return values.map(lambda t: [{"line_no": k, "line": _name(x)} for k, x in enumerate(_split(t)) if x])

    rows = texts.select("key", F.explode(names("text")).alias("x")).select("key", "x.*")
    rows = rows.join(of, rows["line"] == of["node"], "left").withColumn("class", F.coalesce("component", "line"))
    rows = cut_lineage(rows.select("key", "line_no", "class", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    place = F.struct(F.col("key").isNull().alias("none"), "key", "line_no")
    firsts = rows.groupBy("class").agg(F.min(place).alias("f"))
    named = rows.join(firsts, "class").withColumn("first", (F.col("f.key").eqNullSafe(F.col("key"))) & (F.col("f.line_no") == F.col("line_no")))
    return named.select(
        F.col("key").alias(key), "line_no", F.col("f.key").alias("class_doc"), F.col("f.line_no").alias("class_line"), "n_links", "first"
    )

"""Short codes for vectors: product quantization with Lloyd's method on active entries.

Vectors are cut into equal parts, and each part position has a codebook. A vector's code holds, for each part, the
index of the nearest entry. Training alternates between assigning all parts to their nearest entries and moving each
entry to the mean of its parts.

An assignment is kept with its exact distance. Next time, a part whose entry stayed where it was compares only the
entries that moved with that distance, since all others were no nearer before and are no nearer now. Parts whose own
entry moved compare all entries. Of equally near entries the lowest counts.

Components become whole numbers, ``floor(scale * x)``, so that sums and distances are exact and do not depend on how
rows are spread. The codebooks hold ``entries`` vectors in all and travel with the tasks; vectors never leave them.

Left out are vectors that are null or empty, hold null or non-finite components, have another length than the vector
with the lowest id, or have components beyond ``LARGEST``, whose squared distances no long could hold. Repeated rows
and ids are coded one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: The largest whole-number component.
LARGEST = 1 << 24
#: Vectors that are compared at a time.
BLOCK = 4096


@dataclass(frozen=True)
class Codebooks:
    """Entries as an array (part, entry, component), and which of them moved when they were last changed."""

    entries: np.ndarray
    moved: np.ndarray


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances (row, entry)."""
    largest = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    if 4 * largest * largest * parts.shape[1] < 1 << 53:
        # Doubles hold all these numbers exactly.
        x, y = parts.astype(np.float64), entries.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)
    return np.stack([((parts - entry) ** 2).sum(1) for entry in entries], 1)


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = _distances(parts, entries)
    best = distances.argmin(1)
    return best, distances[np.arange(len(parts)), best]


def assign(vectors: np.ndarray, books: Codebooks, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` (row, part) up to date after the entries moved; -1 is no code yet."""
    for part, (entries, moved) in enumerate(zip(books.entries, books.moved, strict=True)):
        mine, code, distance = vectors[:, part], codes[:, part], distances[:, part]
        again = (code < 0) | moved[code]
        if again.any():
            code[again], distance[again] = _nearest(mine[again], entries)
        active = np.flatnonzero(moved)
        rest = np.flatnonzero(~again)
        if len(active) and len(rest):
            other, near = _nearest(mine[rest], entries[active])
            other = active[other]
            nearer = (near < distance[rest]) | ((near == distance[rest]) & (other < code[rest]))
            code[rest[nearer]], distance[rest[nearer]] = other[nearer], near[nearer]


def _blocks(batches: Iterator[pd.DataFrame], shape: tuple[int, int]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows with their vectors, codes and distances as arrays."""
    for batch in batches:
        for low in range(0, len(batch), BLOCK):
            rows = batch.iloc[low : low + BLOCK]
            codes = np.frombuffer(bytearray(b"".join(rows["codes"])), np.int16).reshape(-1, shape[0])
            distances = np.frombuffer(bytearray(b"".join(rows["distances"])), np.int64).reshape(-1, shape[0])
            yield rows, np.stack(rows["vector"].to_numpy()).astype(np.int64).reshape(-1, *shape), codes, distances


def whole_numbers(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The usable rows of ``vectors``, with ``vector`` replaced by ``floor(scale * x)`` of its components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) <= LARGEST))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where((F.size(vector) > 0) & usable).withColumn(vector, whole)


def _assigned(coded: DataFrame, books: Codebooks) -> DataFrame:
    parts, _, width = books.entries.shape

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, vectors, codes, distances in _blocks(batches, (parts, width)):
            assign(vectors, books, codes, distances)
            yield rows.assign(codes=[c.tobytes() for c in codes], distances=[d.tobytes() for d in distances])

    return coded.mapInPandas(update, coded.schema)


def _moved(coded: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry moved to the floor of the mean of its parts; entries without parts stay."""
    parts, entries, width = books.entries.shape

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for _, vectors, codes, _ in _blocks(batches, (parts, width)):
            cells = (codes + np.arange(parts) * entries).ravel()
            np.add.at(sums, cells, vectors.reshape(-1, width))
            counts += np.bincount(cells, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": used, "n": counts[used], "sums": list(sums[used])})

    totals = coded.select("vector", "codes", "distances").mapInPandas(total, "cell int, n long, sums array<long>")
    sums = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)]
    new = books.entries.reshape(-1, width).copy()
    # One row for each entry, however many vectors there are.
    for cell, n, *sums in totals.groupBy("cell").agg(F.sum("n"), *sums).collect():
        new[cell] = [s // n for s in sums]
    new = new.reshape(books.entries.shape)
    return Codebooks(new, (new != books.entries).any(2))


def encode(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", carried: tuple[str, ...] = (),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all usable vectors and code them.

    The codebooks start as the parts of the ``entries`` vectors with the lowest keys (fewer if there are fewer), and
    then move ``rounds`` times. The vectors' length must be a multiple of ``parts``. Returns (key, the ``carried``
    columns, codes, error) and the codebooks: ``codes`` lists the indexes in order of the parts, ``error`` is the
    squared distance between the whole numbers and their entries.
    """
    empty = [F.lit(np.full(parts, -1, np.int16).tobytes()).alias("codes"), F.lit(bytes(8 * parts)).alias("distances")]
    kept = [F.col(c).alias(f"carried_{k}") for k, c in enumerate((key, *carried))]
    usable = whole_numbers(vectors, vector, scale).select(*kept, F.col(vector).alias("vector"), *empty)
    first = [row["vector"] for row in usable.orderBy("carried_0", "vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    first = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, parts, length // parts)
    books = Codebooks(first.transpose(1, 0, 2), np.ones((parts, len(first)), bool))

    coded = _assigned(usable.where(F.size("vector") == length), books)
    for _ in range(rounds if len(first) else 0):
        coded = stored(coded, "vector_codes")
        books = _moved(coded, books)
        coded = _assigned(coded, books)

    @F.pandas_udf("codes array<int>, error long")
    def result(codes: pd.Series, distances: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "codes": codes.map(lambda c: np.frombuffer(c, np.int16)), "error": distances.map(lambda d: int(np.frombuffer(d, np.int64).sum()))
        })

    named = [F.col(f"carried_{k}").alias(c) for k, c in enumerate((key, *carried))]
    return coded.withColumn("result", result("codes", "distances")).select(*named, "result.codes", "result.error"), books

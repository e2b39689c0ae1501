"""Benchmark decontamination with a distributed positional inverted index.

Each task indexes the documents it holds: for every term of the benchmark, a posting list of the
positions at which it occurs. Phrases are then looked up in the index. The search starts from the
posting list of the phrase's rarest term, shifts it by the term's place in the phrase, and intersects
it with the other terms' lists, rarest first. With a slack, the phrase is found wherever a start exists
from which every term, the rarest one too, is no more than that many words off its place. So words may be
inserted, left out or moved, and the result does not depend on which term is the rarest.

The index is split by document, so no posting is shuffled and no term, however common, gathers in one
task. Benchmark items are the query set; they go to the tasks in blocks of bounded size.

Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. Null texts have no
words; an item without words matches nothing; an item shorter than the window is one phrase.
An item without an id is looked for like any other, but can't be listed among the items found.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20
#: Words that a task indexes at once.
INDEX_WORDS = 2_000_000

_FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLDED).split()


class Phrases:
    """The distinct phrases of a block of benchmark items, and the items that hold each."""

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        owners: dict[tuple[bytes, ...], set[int]] = {}
        for item_id, text in items:
            words = terms(text)
            for k in range(max(1, len(words) - window + 1) if words else 0):
                found_in = owners.setdefault(tuple(words[k : k + window]), set())
                if item_id is not None:
                    found_in.add(item_id)
        self.owners = [sorted(ids) for ids in owners.values()]
        self.term_ids: dict[bytes, int] = {}
        rows = [[self.term_ids.setdefault(w, len(self.term_ids)) for w in phrase] for phrase in owners]
        self.lengths = np.array([len(row) for row in rows], np.int64)
        self.terms = np.full((len(rows), max(self.lengths, default=1)), -1, np.int64)
        for k, row in enumerate(rows):
            self.terms[k, : len(row)] = row


class Index:
    """Posting lists of the benchmark's terms over one run of words."""

    def __init__(self, term_at: np.ndarray, n_terms: int):
        self.span = len(term_at) + 1
        held = np.flatnonzero(term_at >= 0)
        self.position = held[np.argsort(term_at[held], kind="stable")]
        self.frequency = np.bincount(term_at[held], minlength=n_terms)
        self.begin = np.concatenate(([0], np.cumsum(self.frequency)))
        # All lists in one ascending array, so that many lookups are one binary search.
        self.postings = term_at[self.position] * self.span + self.position

    def has(self, term: np.ndarray, position: np.ndarray, slack: int) -> np.ndarray:
        """Whether each term occurs within ``slack`` words of the given position."""
        low = term * self.span + np.maximum(position - slack, 0)
        found = np.searchsorted(self.postings, low)
        high = term * self.span + np.minimum(position + slack, self.span - 1)
        return (found < len(self.postings)) & (
            self.postings[np.minimum(found, len(self.postings) - 1)] <= high
        )

    def find(self, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of every match."""
        none = np.empty(0, np.int64)
        used = phrases.terms >= 0
        frequency = np.where(used, self.frequency[np.where(used, phrases.terms, 0)], np.iinfo(np.int64).max)
        there = np.flatnonzero(frequency.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
        if not len(there):
            return none, none
        order = np.argsort(frequency[there], axis=1, kind="stable")  # the rarest term first
        first = phrases.terms[there, order[:, 0]]
        counts = self.frequency[first]
        row = np.repeat(np.arange(len(there)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = self.position[self.begin[first][row] + nth] - order[row, 0]
        if slack:
            off = np.arange(-slack, slack + 1)
            row, start = np.repeat(row, len(off)), (start[:, None] + off).ravel()
            row, start = np.unique(np.stack([row, start]), axis=1)
        for k in range(1, order.shape[1]):
            place = order[row, k]
            term = phrases.terms[there[row], place]
            keep = (term < 0) | self.has(np.maximum(term, 0), start + place, slack)
            row, start = row[keep], start[keep]
        keep = start >= 0
        return there[row[keep]], start[keep]


def _search(texts: list[bytes], phrases: Phrases, slack: int) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
    """For each text: number of words, matched (start, end) word ranges, and the items matched."""
    gap = int(phrases.lengths.max(initial=0)) + slack + 1
    lookup = phrases.term_ids.get
    at = 0
    while at < len(texts):
        parts, bounds, size = [], [], 0
        while at < len(texts) and (not bounds or size < INDEX_WORDS):
            words = terms(texts[at])
            ids = np.fromiter((lookup(w, -1) for w in words), np.int64, len(words))
            parts += [ids, np.full(gap, -1, np.int64)]  # no match reaches into the next text
            bounds.append((size, len(words)))
            size += len(words) + gap
            at += 1
        phrase, start = Index(np.concatenate(parts), len(phrases.term_ids)).find(phrases, slack)
        begins = np.array([b for b, _ in bounds])
        text = np.searchsorted(begins, start, side="right") - 1
        found: dict[int, tuple[list[tuple[int, int]], set[int]]] = {}
        for p, s, t in zip(phrase.tolist(), start.tolist(), text.tolist(), strict=True):
            s -= bounds[t][0]
            if s >= bounds[t][1]:
                continue  # between two texts
            ranges, owners = found.setdefault(t, ([], set()))
            ranges.append((s, min(s + int(phrases.lengths[p]), bounds[t][1])))
            owners.update(phrases.owners[p])
        for k, (_, n) in enumerate(bounds):
            yield n, *found.get(k, ([], set()))


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for key, value in benchmark.select(item_id, F.col(text).cast("binary")).toLocalIterator():
        if value is not None:
            block.append((key, bytes(value)))
            size += len(value)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, slack: int = 0,
) -> DataFrame:
    """``docs`` with the column ``matches`` (replaced if present).

    ``matches``: the number of words of the text, the word ranges [start, end) covered by benchmark
    phrases, merged and ascending, and the distinct items they come from, ascending. ``slack`` 0 finds
    exact phrases, a larger one also proximity matches.
    """
    spark = docs.sparkSession
    matches = f"n_words long, starts array<long>, ends array<long>, items array<{benchmark.schema[item_id].dataType.simpleString()}>"
    found = None
    for items in _blocks(benchmark, item_id, item_text):
        shared = spark.sparkContext.broadcast(Phrases(items, window))

        def search(texts, before, shared=shared) -> pd.DataFrame:
            rows = []
            for k, (n, ranges, owners) in enumerate(_search(list(texts), shared.value, slack)):
                if before is not None:
                    old = before.iloc[k]
                    ranges += zip(old["starts"], old["ends"], strict=True)
                    owners.update(old["items"])
                ranges = _merged(ranges)
                rows.append((n, [s for s, _ in ranges], [e for _, e in ranges], sorted(owners)))
            return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

        if found is None:

            @F.pandas_udf(matches)
            def first(texts: pd.Series) -> pd.DataFrame:
                return search(texts, None)

            found = first(docs[text].cast("binary"))
        else:

            @F.pandas_udf(matches)
            def more(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
                return search(texts, before)

            found = more(docs[text].cast("binary"), found)
    return docs.withColumn("matches", found)


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: words, words hit, items found, a digest of their ids, and the verdict."""

    @F.pandas_udf("string")
    def digest(items: pd.Series) -> pd.Series:
        return items.map(lambda ids: hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest())

    row = docs.select(docs[key].alias("doc_id"), docs["text"].alias("text"))
    found = find_matches(row, benchmark).select("doc_id", "matches.*")
    n_hit = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        digest("items").alias("items_sha256"), (n_hit > 0).alias("contaminated"), "items", "starts", "ends",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark phrase, with the columns of ``docs``."""
    row = docs.select(F.struct("*").alias("row"), docs[text].alias("text"))
    return find_matches(row, benchmark).where(F.size("matches.starts") == 0).select("row.*")

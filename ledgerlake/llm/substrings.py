"""Removal of long strings that occur more than once in a corpus.

Every string of ``length`` bytes is looked for at every byte of every text, so the result is exact. Three steps
bring the strings that can be equal together, so that no task holds more than a small part of the corpus:

1. Each string has a site: the least hash among its stretches of ``GRAM`` bytes. Equal strings have equal sites.
   Strings that start at successive bytes mostly share theirs, so a text falls into pieces of successive strings
   with one site. Only hashes and places of the pieces are shuffled.
2. Pieces whose site occurs once in the corpus hold nothing repeated. Of the others, one copy of each is fetched from its text
   unless step 3 can do without.
3. Pieces with the same site meet in a bucket, where ``transform.repeats`` finds the repeated strings. Equal
   pieces enter once, with their number. Where all pieces of a site are equal, as inside copies, all their strings
   are repeated and nothing is left to find, so their bytes are not fetched.

A passage in very many texts makes a site with very many unlike pieces at the passage's ends. Where these exceed
``SITE_BYTES``, their strings are dealt out by a 128-bit hash and counted instead, so that no bucket outgrows a task.

Texts are told apart by two 64-bit hashes, so no key column is needed, and repeated rows count as copies. Null
texts count as empty. Texts shorter than ``length`` bytes stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm.transform import repeats

LENGTH = 200
GRAM = 24
#: Bytes that are hashed at a time, and strings that a piece may hold.
SPAN, MOST = 1 << 20, 4096
#: Bytes of pieces that a task searches at a time, and those of one site at most; both together sort fastest below 2 MiB.
BUCKET_BYTES = 1 << 18
SITE_BYTES = 3 << 19

#: No byte of UTF-8 text has this value, so strings that hold it match nothing.
_END = b"\xff"
_TEXT = ["__text1", "__text2"]
#: A number for each byte, and powers of an odd number and of its inverse, for hashes that wrap at 64 bits.
_BYTES = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)
_ODD = 0x9E3779B97F4A7C15


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    done, least = 1, values
    while done < width:
        step = min(done, width - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    return least


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _pieces(span: np.ndarray, length: int, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, strings, site, piece, twice) of the pieces of a text, each an array.

    ``piece`` is a hash of the bytes that the strings cover, and ``twice`` tells whether the text holds the site more
    than once, as a repeated string within a piece needs.
    """
    values = _BYTES[span]
    before = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(span)])])
    gram = min(GRAM, length)
    hashes = (before[gram:] - before[:-gram]) * down[: len(span) - gram + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_ODD)
    hashes ^= hashes >> np.uint64(29)
    sites = _least(hashes, length - gram + 1)
    new = np.flatnonzero(sites[1:] != sites[:-1]) + 1
    starts = np.concatenate([[0], new])
    if len(sites) > MOST:
        starts = np.union1d(starts, np.arange(0, len(sites), MOST))
    sizes = np.diff(np.append(starts, len(sites)))
    site = sites[starts]
    hashes.sort()
    twice = hashes[np.minimum(np.searchsorted(hashes, site) + 1, len(hashes) - 1)] == site
    if len(hashes) == 1:
        twice[:] = False
    piece = (before[starts + sizes + length - 1] - before[starts]) * down[starts]
    return starts, sizes, site.view(np.int64), piece.view(np.int64), twice


def _find_pieces(texts: DataFrame, length: int) -> DataFrame:
    """The pieces of every text."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        up, down = (_powers(base, SPAN + length) for base in (_ODD, pow(_ODD, -1, 1 << 64)))
        for batch in batches:
            found = []
            for one, two, text in batch.itertuples(index=False):
                for low in range(0, len(text) - length + 1, SPAN):
                    span = np.frombuffer(text, np.uint8, min(SPAN + length - 1, len(text) - low), low)
                    start, *rest = _pieces(span, length, up, down)
                    found.append((np.full(len(start), one), np.full(len(start), two), start + low, *rest))
            if found:
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pd.DataFrame(dict(zip([*_TEXT, "start", "strings", "site", "piece", "twice"], columns, strict=True)))

    return texts.mapInPandas(find, f"{_TEXT[0]} long, {_TEXT[1]} long, start int, strings int, site long, piece long, twice boolean")


def _fetch(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(site, piece, copies, heavy, content): the bytes of the ``wanted`` pieces, each read from one text."""
    places = wanted.groupBy(*_TEXT).agg(F.collect_list(F.struct("site", "piece", "copies", "heavy", "start", "strings")).alias("places"))
    rows = texts.dropDuplicates(_TEXT).join(places, _TEXT).select("text", F.explode("places").alias("x"))
    content = F.expr(f"substring(text, x.start + 1, x.strings + {length - 1})")
    return rows.select("x.site", "x.piece", "x.copies", "x.heavy", content.alias("content"))


def _runs(flags: np.ndarray) -> list[int]:
    """Start and end of each run of true values, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).tolist()


def _search_buckets(found: DataFrame, buckets: int, length: int) -> DataFrame:
    """(site, piece, runs): the runs of strings in each piece that occur elsewhere too."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["content"].map(len).to_numpy() + 1
        text = _END.join([*group["content"], _END * length])
        copies = np.append(np.repeat(group["copies"].to_numpy(), sizes), np.ones(length, np.int64))
        repeated = repeats(np.frombuffer(text, np.uint8), length, copies)
        ends = np.cumsum(sizes)
        # Strings that would reach beyond their piece are none of it.
        repeated[ends[-1] :] = False
        repeated[(ends[:, None] - np.arange(1, length + 1)).ravel()] = False
        bounds = np.array(_runs(repeated), np.int64)
        piece = np.searchsorted(ends, bounds, side="right")
        found, first = np.unique(piece, return_index=True)
        runs = np.split((bounds - (ends - sizes)[piece]).astype(np.int32), first[1:])
        return group[["site", "piece"]].iloc[found].assign(runs=runs if len(found) else [])

    bucket = F.pmod(F.xxhash64("site"), F.lit(buckets))
    return found.groupBy(bucket.alias("bucket")).applyInPandas(search, "site long, piece long, runs array<int>")


def _search_heavy(found: DataFrame, length: int) -> DataFrame:
    """The same for pieces whose site has too many for one task, by counting the hashes of their strings."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for site, piece, copies, content in batch.itertuples(index=False):
                n = len(content) - length + 1
                hashes = b"".join(xxhash.xxh3_128_digest(content[k : k + length]) for k in range(n))
                one, two = np.frombuffer(hashes, np.int64).reshape(n, 2).T
                yield pd.DataFrame({"site": site, "piece": piece, "copies": copies, "at": np.arange(n), "one": one, "two": two})

    strings = found.select("site", "piece", "copies", "content").mapInPandas(
        split, "site long, piece long, copies long, at int, one long, two long"
    )
    strings = stored(strings, "strings")
    repeated = stored(strings.groupBy("one", "two").agg(F.sum("copies").alias("n")).where("n > 1").select("one", "two"), "repeated_strings")
    at = F.sort_array(F.collect_list("at"))
    found = strings.join(repeated, ["one", "two"]).groupBy("site", "piece").agg(at.alias("at"))
    return found.select("site", "piece", F.flatten(F.transform("at", lambda k: F.array(k, k + 1))).alias("runs"))


def find_repeats(texts: DataFrame, length: int = LENGTH, site_bytes: int = SITE_BYTES) -> DataFrame:
    """For each text that holds repeated strings, the places (start, runs) of its pieces that hold them.

    ``texts`` has the bytes of each text and its two hashes. The runs give, relative to ``start``, the first string
    of each run and the one behind its last.
    """
    every = stored(_find_pieces(texts, length), "pieces")
    shared = every.groupBy("site").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice").select("site")
    # Stored, so that the join sees its size and can split a frequent site.
    shared = stored(shared, "shared_sites")
    held = every.join(shared, "site", "left_semi").groupBy(*_TEXT, "start", "strings", "site", "piece").agg(F.count("*").alias("copies"))
    held = stored(held, "shared_pieces")

    unlike = held.groupBy("site", "piece").agg(
        F.sum("copies").alias("copies"), F.min(F.struct(*_TEXT, "start", "strings")).alias("from")
    ).select("site", "piece", "copies", "from.*")
    sites = unlike.groupBy("site").agg(
        F.sum(F.col("strings") + length).alias("bytes"), ((F.count("*") == 1) & (F.min("copies") > 1)).alias("copied"),
        F.min("piece").alias("piece"), F.min("strings").alias("strings"),
    )
    sites = stored(sites, "sites")
    copied = sites.where("copied").select("site", "piece", F.array(F.lit(0), "strings").alias("runs"))
    open_sites = sites.where("not copied").select("site", "bytes", (F.col("bytes") > site_bytes).alias("heavy"))
    total, most = open_sites.agg(F.sum("bytes"), F.max("bytes")).first()
    if total is None:
        return held.join(copied, ["site", "piece"]).select(*_TEXT, "start", "runs")

    found = _fetch(texts, unlike.join(open_sites.drop("bytes"), "site"), length)
    if most > site_bytes:
        found = stored(found, "piece_contents")
    runs = _search_buckets(found.where("not heavy"), total // BUCKET_BYTES + 1, length)
    if most > site_bytes:
        runs = runs.union(_search_heavy(found.where("heavy"), length))
    return held.join(stored(runs.union(copied), "repeats"), ["site", "piece"]).select(*_TEXT, "start", "runs")


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, site_bytes: int = SITE_BYTES) -> DataFrame:
    """``docs`` without the bytes that lie in repeated strings of ``length`` bytes.

    Adds the column ``removal`` (replacing one of that name) with the bytes that are ``kept``, the number of bytes
    ``n_removed`` and the number ``n_spans`` of runs that they formed. All occurrences go, the first one included.
    """
    content = F.coalesce(docs[text].cast("binary"), F.lit(b""))
    names = {_TEXT[0]: F.xxhash64(content), _TEXT[1]: F.xxhash64(F.lit(1), content)}
    texts = docs.select(*[c.alias(name) for name, c in names.items()], content.alias("text")).where(F.octet_length("text") >= length)
    found = find_repeats(texts, length, site_bytes).groupBy(*_TEXT).agg(F.collect_list(F.struct("start", "runs")).alias("__runs"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, places in zip(texts, found, strict=True):
            if whole is None:
                rows.append((None, 0, 0))
                continue
            change = np.zeros(len(whole) + 1, np.int32)
            for place in places:
                runs = np.asarray(place["runs"]) + place["start"]
                np.add.at(change, runs[::2], 1)
                np.add.at(change, runs[1::2] + length - 1, -1)
            covered = np.cumsum(change[:-1]) > 0
            rows.append((np.frombuffer(whole, np.uint8)[~covered].tobytes(), int(covered.sum()), len(_runs(covered)) // 2))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    # Texts without repeated strings don't travel to Python and back.
    done = docs.withColumns(names).join(found, _TEXT, "left").withColumn("__cut", cut(F.when(F.col("__runs").isNotNull(), content), "__runs"))
    removal = F.struct(F.coalesce("__cut.kept", content).alias("kept"), "__cut.n_removed", "__cut.n_spans")
    return done.withColumn("removal", removal).drop(*_TEXT, "__runs", "__cut")

"""Quality rules with compression bands.

Text that repeats itself compresses far better than prose, and noise (encoded data, random strings)
hardly compresses at all. How well prose compresses depends on its length, so each length has its
own band of allowed ratios. Whole documents are compressed once, and again in fixed chunks, which
finds a repetitive or random stretch that a long document would otherwise hide. The last chunk ends
with the text and may overlap the one before it. Texts shorter than a chunk have none.

A text that is null or has no words has zero in every count and ratio and is rejected.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import window_hashes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Bands:
    """Allowed zstandard ratios (bytes before / bytes after).

    ``limits`` has rows of (bytes from, lowest ratio, highest ratio), ascending. The values leave room
    around what prose in European languages reaches at each length: about 1.0 to 1.5 for a few hundred
    bytes, 2.0 for some kilobytes and 2.6 for long texts.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 2.2),
        (128, 0.9, 2.2),
        (512, 1.2, 2.2),
        (1024, 1.4, 2.3),
        (2048, 1.5, 2.5),
        (8192, 1.5, 2.8),
        (65536, 1.5, 3.3),
    )
    chunk_bytes: int = 4096
    chunk_low: float = 1.4
    chunk_high: float = 3.0
    #: A document goes if more than this share of its chunks lies outside the chunk limits.
    chunk_share: float = 0.2
    level: int = 3


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_bad_chunks long, in_band boolean"
)


def _repeat_words(words: list[bytes]) -> int:
    """Words inside a five-word window that occurs twice or more."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = window_hashes(hashes, REPEAT_WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(starts)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: bytes, bands: Bands, packer: zstandard.ZstdCompressor) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratio, chunks, bad = 0.0, 0, 0
    if text:
        ratio = len(text) / len(packer.compress(text))
        starts = list(range(0, len(text) - bands.chunk_bytes + 1, bands.chunk_bytes))
        if starts and len(text) % bands.chunk_bytes:
            starts.append(len(text) - bands.chunk_bytes)
        for start in starts:
            part = bands.chunk_bytes / len(packer.compress(text[start : start + bands.chunk_bytes]))
            chunks += 1
            bad += not bands.chunk_low <= part <= bands.chunk_high
    _, low, high = bands.limits[bisect.bisect_right(bands.limits, (len(text), np.inf, np.inf)) - 1]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeat_words(words),
        ratio,
        chunks,
        bad,
        low <= ratio <= high and bad <= bands.chunk_share * chunks,
    )


def measure(text, bands: Bands = Bands()):
    """Column of the quality measures of a text column, as a struct."""

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=bands.level)
        rows = [_measure(t or b"", bands, packer) for t in texts]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in MEASURES.split(", ")])

    return measures(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def base_failed(measures):
    """Too short to judge, or more than a fifth of the words repeat."""
    few = measures["n_words"] < 10
    return few | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])


def judge(docs: DataFrame, text: str = "text", bands: Bands = Bands()) -> DataFrame:
    """``docs`` with two more columns: ``quality`` (the measures, a struct) and ``kept``.

    Columns of those names in ``docs`` are replaced; all others stay as they are.
    """
    scored = docs.withColumn("quality", measure(docs[text], bands))
    return scored.withColumn("kept", ~base_failed(F.col("quality")) & F.col("quality.in_band"))


def keep_good(docs: DataFrame, text: str = "text", bands: Bands = Bands()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with the columns of ``docs``."""
    row = docs.select(F.struct("*").alias("row"), docs[text].alias("text"))
    return judge(row, "text", bands).where("kept").select("row.*")

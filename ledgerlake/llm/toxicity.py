"""Toxicity scoring with a subsequence string kernel and a support vector machine.

Insults are inflected, misspelt and disguised: letters are inserted, left out or set apart. The kernel
compares two words by the three-letter subsequences they share. A subsequence may have gaps, each
skipped letter lowering its weight, so a disguised word stays close to the plain one.

Training takes labelled texts. The words most typical of toxic texts become landmarks (the Nyström
method): a sentence is described by how close its words come to each landmark, a text by the closest of
its sentences, and a linear machine with squared hinge loss separates toxic from other texts. Its
margin is turned into a probability. Scoring needs only the text and the fitted model.

A null or empty text, or one without words of two letters, has no similarity to any landmark and gets
the score of such a text. Without both classes among the labels, every score is the share of toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

CODES = 32  # letters a-z, five classes of other letters, and the edge of a word
EDGE = CODES - 1
#: Distances from the first to the second and from the second to the third letter, and their weight.
GAPS = ((1, 1, 1.0), (1, 2, 0.6), (2, 1, 0.6), (1, 3, 0.36), (3, 1, 0.36), (2, 2, 0.36))
#: The kernel is raised to this power, which sets close words apart from faintly similar ones.
POWER = 2
#: Similarities below this count as none; unrelated words often reach them.
FAINT = 0.5
LANDMARKS = 64
#: Labelled texts used for training at most, give or take chance; chosen by a hash of the key.
TRAINING_ROWS = 12_000
#: Words a task remembers before it starts afresh, words compared and texts described at once.
REMEMBERED, COMPARED, DESCRIBED = 1_000_000, 5_000, 1_000

_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def words_of(text: str | None) -> set[bytes]:
    """Distinct words without ASCII signs and digits; letters that stand alone in a row are one word."""
    words = (text or "").lower().encode("utf-8", "replace").translate(None, _SIGNS).split()
    found = set(words)
    alone = [k for k, w in enumerate(words) if len(w) == 1]
    start = 0
    for k in range(1, len(alone) + 1):
        if k == len(alone) or alone[k] != alone[k - 1] + 1:
            if k - start > 2:
                found.add(b"".join(words[alone[start] : alone[k - 1] + 1]))
            start = k
    return found


def _subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence, weight), one row per distinct pair, weights of each word of length 1."""
    letters = np.frombuffer((b"\x7f" + b"\x7f\0\0\0\x7f".join(words) + b"\x7f\0\0\0").decode().encode("utf-32-le"), np.uint32)
    codes = np.where((letters >= 97) & (letters <= 122), letters - 97, 26 + letters % 5).astype(np.int64)
    codes[letters == 127] = EDGE
    codes[letters == 0] = -1
    word = np.cumsum(letters == 0) // 3
    rows, weights = [], []
    for first, second, weight in GAPS:
        n = len(codes) - first - second
        if n <= 0:
            continue
        a, b, c = codes[:n], codes[first : n + first], codes[first + second :]
        ok = (a >= 0) & (b >= 0) & (c >= 0) & (word[:n] == word[first + second :])
        rows.append(((word[:n] * CODES + a) * CODES + b)[ok] * CODES + c[ok])
        weights.append(np.full(len(rows[-1]), weight))
    keys, place = np.unique(np.concatenate(rows), return_inverse=True)
    weight = np.bincount(place, np.concatenate(weights), len(keys))
    word = keys // CODES**3
    norm = np.sqrt(np.bincount(word, weight**2, len(words)))
    return word, keys % CODES**3, weight / norm[word]


def _table(landmarks: list[bytes]) -> np.ndarray:
    """The landmarks as columns over all subsequences."""
    table = np.zeros((CODES**3, len(landmarks)), np.float32)
    word, feature, weight = _subsequences(landmarks)
    table[feature, word] = weight
    return table


def similarities(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark, 0 to 1."""
    out = np.zeros((len(words), table.shape[1]), np.float32)
    used = table.any(axis=1)
    for start in range(0, len(words), COMPARED):
        word, feature, weight = _subsequences(words[start : start + COMPARED])
        # No similarity exceeds the length of the part of a word that any landmark shares.
        weight = weight * used[feature]
        near = (np.bincount(word, weight**2, len(words)) >= FAINT**2)[word] & (weight > 0)
        word, feature, weight = word[near], feature[near], weight[near]
        if len(word):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            sums = np.add.reduceat(table[feature] * weight[:, None].astype(np.float32), begins, axis=0)
            out[start + word[begins]] = sums
    out[out < FAINT] = 0
    return out**POWER


class Describer:
    """Describes texts by their closeness to the landmarks, remembering words it has seen."""

    def __init__(self, landmarks: list[bytes]):
        self.table = _table(landmarks)
        self.seen: set[bytes] = set()
        self.close: dict[bytes, np.ndarray] = {}

    def __call__(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), self.table.shape[1]), np.float32)
        for start in range(0, len(texts), DESCRIBED):
            bags = [words_of(t) for t in texts[start : start + DESCRIBED]]
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
                self.close.clear()
            new = list(set().union(*bags) - self.seen)
            self.seen.update(new)
            for k in range(0, len(new), COMPARED):
                part = new[k : k + COMPARED]
                rows = similarities(part, self.table)
                self.close.update((part[j], rows[j].copy()) for j in np.flatnonzero(rows.any(axis=1)))
            for k, bag in enumerate(bags, start):
                if near := bag & self.close.keys():
                    out[k] = np.max([self.close[w] for w in near], axis=0)
        return out


@dataclass(frozen=True)
class Model:
    landmarks: list[bytes]
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _choose_landmarks(counts: pd.DataFrame, most: int) -> list[str]:
    """Words typical of toxic texts, each unlike those before it."""
    chosen: list[bytes] = []
    for word in map(str.encode, counts["word"]):
        if len(chosen) == most:
            break
        if not chosen or similarities([word], _table(chosen)).max() < 0.7**POWER:
            chosen.append(word)
    return chosen


def _svm(x: np.ndarray, y: np.ndarray, strength: float = 1.0, steps: int = 50) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss by Newton steps; y is -1 or 1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1]) / strength
    ridge[-1, -1] = 1e-6
    w, before = np.zeros(x.shape[1]), None
    for _ in range(steps):
        inside = y * (x @ w) < 1
        if before is not None and (inside == before).all():
            break
        w = np.linalg.solve(ridge + x[inside].T @ x[inside], x[inside].T @ y[inside])
        before = inside
    return w[:-1], float(w[-1])


def _calibrate(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from margins to probabilities."""
    x, w = np.stack([margin, np.ones_like(margin)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([1e-2, 1e-2])
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ (w - [1.0, 0.0]))
        w[0] = np.clip(w[0], 0.1, 20)
    return float(w[0]), float(w[1])


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
    rows: int = TRAINING_ROWS, landmarks: int = LANDMARKS,
) -> Model:
    """Learns from the texts of ``docs`` that ``labels`` marks as toxic (1) or not (0).

    A key labelled more than once counts as toxic if any label says so. Null keys and labels are left out.
    """
    marked = labels.select(labels[key].alias("key"), labels[toxic].cast("int").alias("toxic"))
    marked = marked.where("key is not null and toxic in (0, 1)").groupBy("key").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, marked.count()))
    sample = marked.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))  # about `rows` rows
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    chosen = cut_lineage(texts.join(F.broadcast(sample), "key").select("text", "toxic"))

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w.decode() for w in words_of(t) if 2 < len(w) < 40])

    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        share = bad / max(1, bad + good)
        return Model([], np.zeros(0), 0.0, 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    # Log-odds of a text with the word being toxic, weighed by how many toxic texts have it.
    odds = F.log((F.col("bad") + 0.1) / F.lit(bad)) - F.log((F.col("good") + 0.1) / F.lit(good))
    typical = (
        chosen.select("toxic", F.explode(words("text")).alias("word")).groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where("bad > 1 or bad = 1 and good = 0").orderBy((odds * F.sqrt("bad")).desc(), "word").limit(40 * landmarks)
    )
    marks = _choose_landmarks(typical.toPandas(), landmarks)
    if not marks:
        return Model([], np.zeros(0), 0.0, 1.0, float(np.log(bad / good)))
    described = chosen.select("toxic", describe(F.col("text"), marks).alias("x")).toPandas()
    x, y = np.stack(described["x"]).astype(float), described["toxic"].to_numpy()
    # Nyström: coordinates in which the landmarks' own kernel is the inner product.
    values, vectors = np.linalg.eigh(similarities(marks, _table(marks)).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    w, bias = _svm(x @ root, 2.0 * y - 1)
    slope, shift = _calibrate(x @ root @ w + bias, y)
    return Model(marks, root @ w, bias, slope, shift)


def describe(text: Column, landmarks: list[bytes]) -> Column:
    """Closeness of a text column to each landmark."""

    @F.pandas_udf("array<float>")
    def closeness(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        describer = Describer(landmarks)
        for texts in batches:
            yield pd.Series(list(describer(texts)))

    return closeness(text)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic; a column of that name is replaced."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        describer = Describer(model.landmarks) if model.landmarks else None
        for texts in batches:
            features = describer(texts) if describer else np.zeros((len(texts), 0))
            yield pd.Series(model.probability(features))

    return docs.withColumn("score", scores(docs[text]))

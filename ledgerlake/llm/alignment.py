"""Alignment of the tokens of two tokenizers, byte by byte.

Both tokenizers cut the same bytes: a space and the text. For each batch of texts, ``pandas.merge_asof`` finds the
token of the other side that covers the start of each token, document by document and in both directions. The union
of both is every overlap of an A token with a B token. Where both end at the same byte, the pair is linked, and a
group of tokens that cover the same bytes ends.

How often a pair is linked in the whole corpus tells which A token usually stands for the end of a B token. These
counts come back to the documents in blocks of ``PAIRS`` pairs, so that no task holds more of them at a time. There
are at most as many pairs as the vocabularies allow, however many documents there are.

A is a byte-level BPE file of the ``tokenizers`` library and B a BPE model of ``sentencepiece`` that adds a space.
Neither joins characters before a space with the space, so both encode each distinct word once and remember it.

Texts that are null or empty, or that a tokenizer doesn't give back byte for byte (as when it takes some character
for a space), have no tokens here. Special tokens are never added, and their names within a text are plain text.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

#: Characters that are aligned at a time (a longer text goes alone), characters of the words that are remembered,
#: and pairs whose counts a task holds at a time.
CHARACTERS, REMEMBERED, PAIRS = 1 << 18, 1 << 23, 1 << 20
#: White space, and what follows up to the next space behind a character that is no white space.
WORD = re.compile(r"\s++(?:\S++[^\S ]\s*+)*+\S*+")


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


class _Grown:
    """An array that grows at its end without being copied each time."""

    def __init__(self, kind: type) -> None:
        self._held, self._n = np.empty(1024, kind), 0

    def add(self, values: np.ndarray) -> None:
        if self._n + len(values) > len(self._held):
            held = np.empty(2 * (self._n + len(values)), self._held.dtype)
            held[: self._n] = self.all
            self._held = held
        self._held[self._n : self._n + len(values)] = values
        self._n += len(values)

    @property
    def all(self) -> np.ndarray:
        return self._held[: self._n]


class _Side:
    """The words that one tokenizer has encoded: their tokens, one word after the other."""

    def __init__(self) -> None:
        self.tokens, self.starts, self.sizes = _Grown(np.int32), _Grown(np.int64), _Grown(np.int32)

    def add(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        self.starts.add(len(self.tokens.all) + np.cumsum(sizes) - sizes)
        self.tokens.add(tokens)
        self.sizes.add(sizes)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of some words, and the number of the word that each comes from."""
        sizes = self.sizes.all[words]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts.all[words] - ends + sizes, sizes)
        return self.tokens.all[places], np.repeat(np.arange(len(words)), sizes)


class Tokenizers:
    """Both tokenizers with the words that they have seen."""

    def __init__(self, a_path: str, b_path: str) -> None:
        # Spark has a worker for each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_path)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        names = self._a.get_vocab(with_added_tokens=True)
        # A byte-level token has one character for each of its bytes.
        self.a_bytes = np.zeros(max(names.values()) + 1, np.int64)
        self.a_bytes[list(names.values())] = [len(name) for name in names]
        ids = range(self._b.get_piece_size())
        self._pieces = [
            bytes([int(self._b.id_to_piece(k)[1:-1], 16)]) if self._b.is_byte(k) else self._b.id_to_piece(k).replace("\u2581", " ").encode()
            for k in ids
        ]
        self.b_bytes = np.array([len(p) for p in self._pieces])
        self._lone = [self._b.piece_to_id("\u2581")]
        #: Each token as it is written in a group, and at the end of one.
        self.a_names, self.b_names = (
            np.array([[f"{k}{sign}" for k in range(n)] for sign in signs], object)
            for n, signs in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
        )
        # A piece with a space behind another character would span words.
        self._by_word = not any(re.search(b"[^ ] ", piece) for piece in self._pieces)
        self._forget()

    def _forget(self) -> None:
        # A new word gets the next number.
        self._numbers: defaultdict[str, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__
        self._held = 0
        self.a, self.b, self.whole = _Side(), _Side(), _Grown(bool)

    def words(self, texts: list[str]) -> list[np.ndarray]:
        """Numbers of the words of each text, valid until the next call; ``whole`` says which are given back unchanged."""
        if self._held > REMEMBERED:
            self._forget()
        numbers, known = self._numbers, len(self._numbers)
        split = [WORD.findall(f" {text}") if self._by_word else [f" {text}"] for text in texts]
        found = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
        new = list(itertools.islice(numbers, known, None))
        if new:
            sizes = np.array([len(word.encode()) for word in new])
            self._held += int(sizes.sum())
            self.a.add(*self._encode_a(new, sizes))
            # It adds no space where nothing follows.
            self.b.add(*_flat([b or self._lone for b in self._b.encode([word[1:] for word in new], num_threads=1)]))
            self.whole.add(self._unchanged(new, sizes, known))
        return found

    def _encode_a(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words, read in one go, since white space behind a word is the only thing that changes them."""
        if any(word[-1].isspace() for word in words) or not self._by_word:
            return _flat([e.ids for e in self._a.encode_batch(words, add_special_tokens=False)])
        tokens = np.array(self._a.encode("".join(words), add_special_tokens=False).ids)
        ends = np.searchsorted(np.cumsum(self.a_bytes[tokens]), np.cumsum(sizes)) + 1
        return tokens, np.diff(ends, prepend=0)

    def _unchanged(self, words: list[str], sizes: np.ndarray, first: int) -> np.ndarray:
        """Whether the tokens of both sides give back each word."""
        places = np.arange(first, first + len(words))
        a, word = self.a.of(places)
        same = np.bincount(word, self.a_bytes[a], len(words)) == sizes
        b, word = self.b.of(places)
        if b"".join([self._pieces[k] for k in b.tolist()]) == "".join(words).encode():
            return same
        given = np.split(b, np.flatnonzero(np.diff(word)) + 1) if len(np.unique(word)) == len(words) else [self.b.of(p)[0] for p in places[:, None]]
        return same & [b"".join([self._pieces[k] for k in x.tolist()]) == w.encode() for x, w in zip(given, words, strict=True)]


@functools.cache
def _tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """One pair for each worker process."""
    return Tokenizers(a_path, b_path)
def _tokens(side: _Side, words: np.ndarray, documents: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
    """(document, start, end, token) of the tokens of one side; bytes are counted through all documents."""
    tokens, word = side.of(words)
    ends = np.cumsum(lengths[tokens])
    return pd.DataFrame({"document": documents[word], "start": ends - lengths[tokens], "end": ends, "token": tokens, "row": np.arange(len(tokens))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``a`` and in ``b`` of all pairs of tokens that share a byte of a document."""

    def covering(one: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
        return pd.merge_asof(one[["document", "start"]], other[["document", "start", "row"]], on="start", by="document")["row"].to_numpy()

    b_of_a, a_of_b = covering(a, b), covering(b, a)
    # Tokens that start together have been found from both sides.
    alone = np.flatnonzero(a["start"].to_numpy()[a_of_b] < b["start"].to_numpy())
    return np.concatenate([np.arange(len(a)), a_of_b[alone]]), np.concatenate([b_of_a, alone])


def _written(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> list[str]:
    """The written tokens ``a`` and ``b`` of all groups in order, each with its sign: ``a1,a2|b1;a3|b2,b3;``."""
    groups = np.concatenate([2 * (np.cumsum(ends_a) - ends_a), 2 * (np.cumsum(ends_b) - ends_b) + 1])
    return np.concatenate([a, b])[np.argsort(groups, kind="stable")].tolist()


def align(texts: list[str | None], tokenizers: Tokenizers) -> pd.DataFrame:
    """For each text the numbers of tokens, groups and links, a hash of the groups, and the linked pairs (a, b).

    ``n`` says how many links of the text each pair has.
    """
    found = tokenizers.words([text or "" for text in texts])
    usable = np.array([bool(text) and tokenizers.whole.all[words].all() for text, words in zip(texts, found, strict=True)], bool)
    words = np.concatenate([np.zeros(0, np.int64), *itertools.compress(found, usable)])
    documents = np.repeat(np.arange(len(texts)), [len(w) * u for w, u in zip(found, usable, strict=True)])
    a = _tokens(tokenizers.a, words, documents, tokenizers.a_bytes)
    b = _tokens(tokenizers.b, words, documents, tokenizers.b_bytes)
    row_a, row_b = overlaps(a, b)
    together = a["end"].to_numpy()[row_a] == b["end"].to_numpy()[row_b]
    row_a, row_b = row_a[together], row_b[together]
    ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    ends_a[row_a] = ends_b[row_b] = True
    linked = a["document"].to_numpy()[row_a]
    written = _written(
        tokenizers.a_names[ends_a.astype(int), a["token"]], tokenizers.b_names[ends_b.astype(int), b["token"]], ends_a, ends_b
    )

    def count(of: np.ndarray) -> np.ndarray:
        return np.bincount(of, minlength=len(texts))

    n_a, n_b, n_links = count(a["document"]), count(b["document"]), count(linked)
    last = np.cumsum(n_a + n_b)
    pairs = np.stack([linked, a["token"].to_numpy()[row_a], b["token"].to_numpy()[row_b]])
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    new = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(0))) if len(linked) else np.zeros(0, np.int64)
    n, pairs = np.diff(np.append(new, len(linked))), pairs[:, new].astype(np.int32)
    parts = np.cumsum(count(pairs[0]))[:-1]
    return pd.DataFrame({
        # Every token has a byte, so no two links end together, and each ends a group.
        "n_a": n_a, "n_b": n_b, "n_groups": n_links, "n_links": n_links,
        "groups_sha256": [
            hashlib.sha256("".join(written[end - n : end])[:-1].encode()).hexdigest() if n else ""
            for n, end in zip((n_a + n_b).tolist(), last.tolist(), strict=True)
        ],
        "a": np.split(pairs[1], parts), "b": np.split(pairs[2], parts), "n": np.split(n, parts),
    })


def _blocks(texts: pd.Series) -> Iterator[slice]:
    """Slices of a batch with about ``CHARACTERS`` characters each."""
    held = texts.map(lambda t: len(t or "")).cumsum() // CHARACTERS
    bounds = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(texts)]
    return (slice(low, high) for low, high in itertools.pairwise(bounds) if high > low)


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): links of each pair in the corpus, and whether no other A token is linked with b more often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b, n = (np.concatenate([np.zeros(0, np.int64), *batch[c]]).astype(np.int64) for c in "abn")
            pairs, place = np.unique((a << 32) | b, return_inverse=True)
            yield pd.DataFrame({"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": np.bincount(place, n, len(pairs)).astype(np.int64)})

    counts = aligned.select("a", "b", "n").mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    counts = stored(counts, "linked_pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _add_counts(aligned: DataFrame, block: pd.DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` raised by the links whose pairs are in the block."""
    pairs = (block["a"].to_numpy(np.int64) << 32) | block["b"].to_numpy(np.int64)
    order = np.argsort(pairs)
    # The last entry stands for pairs of other blocks.
    table = aligned.sparkSession.sparkContext.broadcast((
        np.append(pairs[order], np.int64(-1)), np.append(block["n"].to_numpy(np.int64)[order], 0), np.append(block["best"].to_numpy(bool)[order], False)
    ))

    @F.pandas_udf("n_best long, count_sum long")
    def add(a: pd.Series, b: pd.Series, links: pd.Series) -> pd.DataFrame:
        pairs, n, best = table.value
        of, sums = np.repeat(np.arange(len(a)), a.map(len)), np.zeros((2, len(a)), np.int64)
        a, b, links = (np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64) for c in (a, b, links))
        wanted = (a << 32) | b
        place = np.searchsorted(pairs[:-1], wanted)
        place[pairs[place] != wanted] = len(pairs) - 1
        np.add.at(sums[0], of, links * best[place])
        np.add.at(sums[1], of, links * n[place])
        return pd.DataFrame({"n_best": sums[0], "count_sum": sums[1]})

    added = aligned.withColumn("more", add("a", "b", "n"))
    return added.withColumns({c: F.col(c) + F.col(f"more.{c}") for c in ("n_best", "count_sum")}).drop("more")


def align_corpus(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text", pairs: int = PAIRS) -> DataFrame:
    """For each row of ``docs`` its key and how the two tokenizers' tokens of its text meet.

    ``n_best`` counts the links whose A token is the one (or one of those) linked most often with the B token in the
    corpus, and ``count_sum`` adds up how often the links' pairs occur in it. ``groups_sha256`` is the hash of the
    groups written as ``a1,a2|b1;a3|b2,b3``, and empty for texts without tokens.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = _tokenizers(a_path, b_path)
        for batch in batches:
            for part in _blocks(batch["text"]):
                rows = batch.iloc[part]
                yield align(rows["text"].tolist(), tokenizers).assign(key=rows["key"].to_numpy(), n_best=0, count_sum=0)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, a array<int>, b array<int>, n array<int>"
    aligned = stored(docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInPandas(encode, schema), "aligned")
    counts = stored(_count_pairs(aligned), "pair_counts")
    blocks = -(-counts.count() // pairs)
    for k in range(blocks):
        if k:
            aligned = stored(aligned, "aligned")
        aligned = _add_counts(aligned, counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(blocks)) == k).toPandas())
    return aligned.withColumnRenamed("key", key).drop("a", "b", "n")

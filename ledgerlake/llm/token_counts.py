"""Token counts by greedy longest match, in time linear in the length of a word.

The vocabulary is a trie over bytes. Each node has a failure link: the node to go on from when no
child matches, and the number of pieces that are complete by then. Counting a word follows each
character once, adds up those numbers, and never builds a piece.

The vocabulary file is a ``tokenizers`` JSON file with word ends (``</w>``), in which every byte is a
piece, so every word can be split. A null or empty text has 0.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</w>"
#: Letters together, digits one by one, other signs together, and English contractions.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Words a task remembers before it starts afresh.
REMEMBERED = 500_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Automaton:
    """Counts the pieces that greedy longest match splits a word into."""

    def __init__(self, pieces: list[str]):
        """``pieces``: strings over single symbols; the end of a word is the symbol ``"\\0"``."""
        self.child: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.child[node]:
                    self.child[node][symbol] = len(self.child)
                    self.child.append({})
                    whole.append(False)
                node = self.child[node][symbol]
            whole[node] = node > 0
        # fail[v]: where the rest of v's string leads once its longest pieces are popped; -1: nowhere.
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.child[parent].items():
                queue.append(node)
                if whole[node]:
                    # A last piece that has no form for the end of a word leaves the end over; it counts nothing.
                    self.fail[node], self.popped[node] = 0, int(parent > 0 or symbol != "\0")
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and symbol not in self.child[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.child[at][symbol], count

    def count(self, word: str) -> int:
        """Number of pieces; 1 (one unknown token) if the word can't be split."""
        node = total = 0
        for symbol in word:
            while symbol not in self.child[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.child[node][symbol]
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


def read_pieces(path: str) -> list[str]:
    """The pieces of a vocabulary file, with the word end as one symbol."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return ["\0", *(p[: -len(END)] + "\0" if p.endswith(END) else p for p in vocabulary if p != END)]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``n_tokens`` (long); a column of that name is replaced.

    ``vocabulary``: the path of the vocabulary file on the driver; Spark hands it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, letters = Automaton(read_pieces(SparkFiles.get(name))), byte_letters()
        known: dict[str, int] = {}

        def of(chunk: str) -> int:
            total = 0
            for word in PIECES.findall(chunk.lower()):
                total += automaton.count("".join(map(letters.__getitem__, word.encode())) + "\0")
            return total

        for texts in batches:
            counts = []
            for value in texts:
                total = 0
                for chunk in (value or "").split():
                    n = known.get(chunk)
                    if n is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        n = known[chunk] = of(chunk)
                    total += n
                counts.append(total)
            yield pd.Series(counts, dtype="int64")

    return docs.withColumn("n_tokens", tokens(docs[text]))

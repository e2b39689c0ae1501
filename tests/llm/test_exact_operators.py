"""Repeated passages, vector codes and token alignment against brute force. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import alignment, substrings, transform, vector_codes


@pytest.mark.parametrize("length", [1, 2, 5, 9, 20])
def test_transform_finds_repeated_strings(length):
    draw = np.random.default_rng(length)
    for turn in range(30):
        text = draw.integers(0, draw.integers(1, 5), draw.integers(length + 1, 300)).astype(np.uint8)
        if turn % 3 == 0:
            text = np.tile(text[: len(text) // 3 + 1], 4)
        circle = bytes(text) * (2 + length // len(text))
        strings = [circle[k : k + length] for k in range(len(text))]
        count = Counter(strings)
        assert transform.repeats(text, length).tolist() == [count[s] > 1 for s in strings]
        assert transform.repeats(text, length, np.full(len(text), 2)).all()


def _texts():
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeéß漢") for _ in range(draw.randint(1, 8))) for _ in range(300)]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n))

    shared = [prose(60) for _ in range(4)]
    texts = [None, "", "short", "a" * 3000, "ab" * 900, "x" * 199, "x" * 200, prose(100) + "x" * 200, "Z" * 201]
    for k in range(40):
        text = prose(draw.randint(0, 120))
        texts.append(text + shared[k % 4] + prose(draw.randint(0, 50)) if k % 3 == 0 else text[: len(text) // 2] + shared[1] if k % 7 == 0 else text)
    return texts + texts[10:20]


def _without_repeats(texts, length):
    found = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        covered = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if found[text[k : k + length]] > 1:
                covered[k : k + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~covered[:-1]])
        yield kept, int(covered.sum()), int((covered[:-1] & ~np.roll(covered, 1)[:-1]).sum())


def test_copies_alone_are_not_searched(spark, monkeypatch):
    draw = random.Random(8)
    text = "".join(draw.choice("abcdefghijklmnop ") for _ in range(3000))
    docs = spark.createDataFrame([(1, text), (2, text), (3, text[::-1])], "doc_id long, text string")
    monkeypatch.setattr(substrings, "_search_buckets", lambda *_: pytest.fail("bytes of plain copies were searched"))
    got = {r.doc_id: (r.removal.n_removed, r.removal.n_spans) for r in substrings.remove_repeats(docs).collect()}
    assert got == {1: (3000, 1), 2: (3000, 1), 3: (0, 0)}


# The last sizes send every site, or those with a few pieces, the way of sites that are too large for one task.
@pytest.mark.parametrize("length,site_bytes", [(200, 1 << 20), (40, 1 << 20), (200, 0), (200, 3000)])
def test_removal_equals_brute_force(spark, length, site_bytes):
    texts = _texts()
    docs = spark.createDataFrame([(k % 50, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, start string")
    got = Counter((r.doc_id, bytes(r.removal.kept), r.removal.n_removed, r.removal.n_spans) for r in substrings.remove_repeats(docs, length=length, site_bytes=site_bytes).collect())
    plain = _without_repeats([(t or "").encode() for t in texts], length)
    assert got == Counter((k % 50, *row) for k, row in enumerate(plain))


def test_long_texts_are_hashed_in_spans(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SPAN", 500)
    monkeypatch.setattr(substrings, "MOST", 30)
    text = np.random.default_rng(1).integers(97, 123, 4000).astype(np.uint8)
    up, down = (substrings._powers(base, 5000) for base in (substrings._ODD, pow(substrings._ODD, -1, 1 << 64)))
    start, strings, *_ = substrings._pieces(text, 200, up, down)
    assert start[0] == 0 and (start[1:] == start[:-1] + strings[:-1]).all() and strings.max() <= 30 and strings.sum() == 3801


def test_nothing_to_remove(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert [r.removal.n_removed for r in substrings.remove_repeats(docs).collect()] == [0]
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def _plain_codes(rows, parts, entries, rounds):
    kept = sorted((k, np.floor(np.array(v, np.float64) * 256).astype(np.int64).tolist()) for k, v in rows)
    x = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distances = ((x[:, :, None] - books[None]) ** 2).sum(3)
        code = distances.argmin(2)
        if left:
            for part in range(parts):
                for entry in set(code[:, part].tolist()):
                    mine = x[code[:, part] == entry, part]
                    books[part, entry] = [int(s) // len(mine) for s in mine.sum(0)]
    return Counter((k, tuple(c), int(d)) for (k, _), c, d in zip(kept, code.tolist(), distances.min(2).sum(1), strict=True)), books


# Components that are small, and so large that doubles can't hold their squares.
@pytest.mark.parametrize("scale", [1, 40_000])
def test_codes_equal_full_comparison(spark, scale):
    draw = np.random.default_rng(4)
    # Few different values, so that many entries are equally near.
    rows = [(k, (draw.integers(-3, 4, 8) * scale / 2).tolist()) for k in range(300)]
    rows += rows[:20]
    unusable = [(900, None), (901, [1.0] * 7 + [None]), (902, [1.0] * 7 + [float("nan")]), (903, [float("inf")] * 8), (904, [])]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows + unusable], "vec_id long, embedding array<float>, codes string")
    coded, books = vector_codes.encode(table, carried=("codes",), parts=4, entries=16, rounds=3)
    expected, plain = _plain_codes(rows, 4, 16, 3)
    got = Counter((r[0], tuple(r[2]), r.error) for r in coded.collect())
    assert got == expected and (books.entries == plain).all()


def test_no_vectors_have_no_codes(spark):
    coded, books = vector_codes.encode(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books.entries.size == 0


def _byte_of():
    """The byte that each character of a byte-level token stands for: itself if it can be printed, else the next from 256."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


def _plain_alignment(rows, a_path, b_path):
    """Tokens of whole texts, cut where both sides end."""
    import sentencepiece
    from tokenizers import Tokenizer

    one, two, byte = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path), _byte_of()
    one.encode_special_tokens = True
    found, pairs = [], Counter()
    for key, text in rows:
        whole = f" {text}".encode()
        a, b = one.encode(f" {text}", add_special_tokens=False), two.encode(text or "")
        a_bytes = [bytes(byte[c] for c in token) for token in a.tokens]
        b_bytes = [bytes([int(two.id_to_piece(k)[1:-1], 16)]) if two.is_byte(k) else two.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append((key, 0, 0, [], ""))
            continue
        ends = [{int(e): k + 1 for k, e in enumerate(np.cumsum([len(t) for t in side]))} for side in (a_bytes, b_bytes)]
        cuts = [(0, 0), *[(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]]
        groups = [",".join(map(str, a.ids[x:p])) + "|" + ",".join(map(str, b[y:q])) for (x, y), (p, q) in zip(cuts, cuts[1:])]
        links = [(a.ids[p - 1], b[q - 1]) for p, q in cuts[1:]]
        pairs.update(links)
        found.append((key, len(a.ids), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(n, best.get(b, 0))
    return Counter((key, n_a, n_b, len(links), len(links), sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links), sha) for key, n_a, n_b, links, sha in found)


@pytest.mark.parametrize("pairs", [1 << 20, 7])
def test_alignment_equals_tokens_of_whole_texts(spark, pairs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    odd = [
        None, "", " ", "  ", "\n", "a\n b", "a\n  b", "a  b ", "a \n", "x▁y", "　 a", "\x1c a", "it's  'll", "\xa0 b", "a" * 3000, "😀 漢字",
        "<|endoftext|> <s> </s><unk>", "a\r\n\r\n b\t c", " lead", "\x00 z", "é  é", "a  b \x85 c", "12 345  6", "12 345  6",
    ]
    rows = [(None if k == 20 else k, t) for k, t in enumerate(odd + [t for t in _texts() if t][:20])]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows], "doc_id long, text string, a string")
    found = alignment.align_corpus(docs, *files, pairs=pairs)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, found.select(columns).collect())) == _plain_alignment(rows, *files)
    assert alignment.align_corpus(docs.limit(0), *files).count() == 0

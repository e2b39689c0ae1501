"""Operators that judge, read or count single texts. All texts and pages are made up for the tests."""

import base64
import os
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, extraction, quality, token_counts, toxicity

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (None, "a null key")]


def _docs(spark, rows):
    return spark.createDataFrame([(k, t, "clash", "clash") for k, t in rows], "doc_id long, text string, matches string, kept string")


def _prose(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    return " ".join(rng.choice(words) for _ in range(n))


def test_quality_rules(spark):
    rows = [(10, _prose(1, 300)), (11, "again and again " * 200), (12, _prose(2, 9)), (13, os.urandom(4000).hex() + " x" * 12), *ODD]
    docs = _docs(spark, rows)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [10]
    q = {r.doc_id: r.quality for r in quality.judge(_docs(spark, [(1, "a b c d e x a b c d e\nyé $\n yé $\nyé $"), (2, None)])).collect()}
    assert (q[1].n_words, q[1].word_chars, q[1].n_symbols, q[1].n_dup_lines, q[1].n_repeat_words) == (17, 20, 3, 1, 10)
    assert q[2].n_words == 0 and q[2].ratio == 0


def test_noise_is_found_at_either_end():
    rng = random.Random(7)
    noise = base64.b64encode(rng.randbytes(2850)).decode()
    measure = lambda text: quality._measure(text.encode(), quality.Bands(), zstandard.ZstdCompressor(level=3))
    prose = "The river rose in spring, and the people of the valley moved their herds to the hills. " * 5
    for text in (f"{noise} {prose}", f"{prose} {noise}"):
        *_, chunks, bad, in_band = measure(text)
        assert chunks == 2 and bad > 0 and not in_band
    assert measure("x" * 4095)[6] == 0 and measure("x" * 4096)[6] == 1 and measure("x" * 8192)[6] == 2


def test_extraction_keeps_the_article_only():
    page = """<body class=has-menu><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><article><h1>Title</h1>
    <p>One &amp; <b>tw</b>o<br>three.<p>Short<div class="ad">Buy</div><script>"<p>no</p>"</script><form>Mail <input></form>
    <section id="comments"><p>Lovely article, I read it twice and then again.</p></section></article><footer>(c)</footer>"""
    assert extraction.main_text(page) == "Title One & two three. Short"
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<nav>x</nav>") == ""
    assert len(extraction.main_text("<article>" + "<p>Yes." * 5000)) == 5 * 5000 - 1


def test_names_alone_do_not_hide_the_text():
    prose = "The river rose in spring, and the people of the valley moved their herds to the hills. " * 4
    body = f"<h1>Title</h1><p>{prose}</p><p>Short.</p>"
    expected = f"Title {prose}Short."
    for page in (
        f"<div class='layout has-sidebar'><article>{body}</article><div class=sidebar>Links</div></div>",
        f"<main><article class='post category-legal'>{body}</article></main>",
        f"<div class=has-header><main>{body}</main></div>",
        f"<article class=comments-open>{body}</article><div id=comments><article class=comment-body><p>I liked it.</p></article></div>",
    ):
        assert extraction.main_text(page) == expected
    for page in (f"<article><div class=share-text><p>{prose}</p></div></article>", f"<div class=with-sidebar><p>{prose * 2}</p><p>{prose}</p></div>"):
        assert prose.strip() in extraction.main_text(page)
    assert extraction.main_text(f"<article>{body}<aside><p>{prose}</p></aside><p>Some <span class=ad>Buy</span></article>") == f"{expected} Some"


@pytest.mark.parametrize("length", [50, 183, 367, 700, 2000])
def test_comments_adverts_and_notices_stay_out_at_any_length(length):
    """Comments and adverts made up for this test, inside the article and after it."""
    prose = ("The river rose in spring, and the people of the valley moved their herds to the hills. " * 25)[:length].strip() + "."
    body = "<h1>Title</h1><p>The first part of the text.</p><p>" + "It goes on for a while here. " * 8 + "</p>"
    expected = extraction.main_text(f"<article>{body}</article>")
    assert expected.startswith("Title The first part")
    for box in ("div class='comment'", "section id=comments", "div class=advert", "div class='cookie-notice'", "div class='related-articles'", "li class='userComment'"):
        end = f"</{box.split()[0]}>"
        other = f"<{box}><p>{prose}</p><p>{prose}</p>{end}"
        assert extraction.main_text(f"<body><article>{body}{other}</article></body>") == expected, box
        assert extraction.main_text(f"<body><article>{body}</article>{other}</body>") == expected, box
        assert extraction.main_text(f"<body><div class=content>{body * 9}</div>{other}</body>") == " ".join([expected] * 9), box
    nested = f"<section id=comments><article class=comment><p>{prose}</p></article></section>"
    assert extraction.main_text(f"<body><div class=content>{body}</div>{nested}</body>") == expected


def test_a_form_around_the_page_does_not_hide_the_article():
    body = "<h1>Title</h1><p>" + "It goes on for a while here. " * 8 + "</p>"
    form = "<form><p>Please leave your name and tell us what you think of it.</p><input name=x></form>"
    text = extraction.main_text(f"<article>{body}</article>")
    assert text.startswith("Title It")
    assert extraction.main_text(f"<body><form id=page><nav>Home</nav><main>{body}</main><footer>Us</footer></form></body>") == text
    assert extraction.main_text(f"<body><form id=page><nav>Home</nav><div class=content>{body}</div></form></body>") == text
    assert extraction.main_text(f"<body><article>{body}{form}</article>{form}</body>") == text


def test_minimum_cut_matches_all_labellings():
    rng = random.Random(4)
    for _ in range(60):
        n = 7
        evidence = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.4]

        def cost(labels, evidence=evidence, edges=edges):
            cut = sum(w for a, b, w in edges if labels[a] != labels[b])
            return cut + sum(abs(e) for e, content in zip(evidence, labels, strict=True) if (e > 0) != content)

        best = min(cost([bool(k >> j & 1) for j in range(n)]) for k in range(1 << n))
        assert cost(extraction.minimum_cut(evidence, edges)) == pytest.approx(best)


@pytest.mark.parametrize("slack", [0, 1, 2])
def test_phrases_match_brute_force(spark, slack):
    rng = random.Random(slack)

    def text(n):
        return " ".join(rng.choice("abcd") for _ in range(n))

    items = [(1, text(5)), (2, text(3)), (3, ""), (4, None), (5, text(6)), (5, text(6)), (None, text(4))]
    docs = [(k, text(rng.randint(0, 60)).upper()) for k in range(40)] + ODD
    found = decontaminate.find_matches(
        _docs(spark, docs), spark.createDataFrame(items, "item_id long, text string"), window=4, slack=slack
    ).collect()
    for row, (_, doc) in zip(found, docs, strict=True):
        words, hit, owners = decontaminate.terms((doc or "").encode()), set(), set()
        for item, phrase in items:
            terms = decontaminate.terms((phrase or "").encode())
            for k in range(max(1, len(terms) - 3) if terms else 0):
                part = terms[k : k + 4]
                for start in range(len(words)):
                    if all(t in words[max(0, start + j - slack) : start + j + slack + 1] for j, t in enumerate(part)):
                        hit.update(range(start, min(start + len(part), len(words))))
                        owners.update([item] if item else [])
        got = {w for s, e in zip(row.matches.starts, row.matches.ends, strict=True) for w in range(s, e)}
        assert row.matches.n_words == len(words)
        assert (got, set(row.matches.items)) == (hit, owners)


def test_a_near_match_does_not_depend_on_other_texts(spark):
    items = spark.createDataFrame([("one", "a b c d")], "item_id string, text string")
    for other in ("a a a a a a", "b b b b", "d d d d"):
        docs = spark.createDataFrame([(1, "a x b c x d"), (2, other)], "doc_id long, text string").coalesce(1)
        found = {r.doc_id: r.matches["items"] for r in decontaminate.find_matches(docs, items, window=4, slack=1).collect()}
        assert found == {1: ["one"], 2: []}


def test_disguised_insults_are_found(spark):
    clean = [(k, _prose(k, 20) + " you " + _prose(k + 1, 20)) for k in range(60)]
    bad = [(100 + k, _prose(k, 20) + f" you {w} " + _prose(k + 1, 20)) for k, w in enumerate(["blockhead", "nincompoop", "dunderhead"] * 10)]
    docs = _docs(spark, clean + bad)
    labels = spark.createDataFrame([(k, int(k >= 100)) for k, _ in clean + bad] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    tried = [(1, _prose(900, 60)), (2, "what a block-head " + _prose(901, 40)), (3, _prose(902, 30) + " ninxcompoop"), (4, "n i n c o m p o o p"), *ODD]
    scores = [r.score for r in toxicity.score(_docs(spark, tried), model).collect()]
    assert all(s < 0.5 for s in [scores[0], *scores[4:]]) and all(s > 0.5 for s in scores[1:4]), scores
    one_class = toxicity.fit(docs, labels.where("toxic = 0"))
    assert toxicity.score(docs, one_class).where("score > 0.01").count() == 0


def test_token_counts_match_greedy_splitting(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    pieces, letters = set(token_counts.read_pieces(path)), token_counts.byte_letters()

    def greedy(word):
        rest, n = "".join(letters[b] for b in word.encode()) + "\0", 0
        while rest:
            rest = rest[max(k for k in range(1, len(rest) + 1) if rest[:k] in pieces) :]
            n += 1
            if rest == "\0":  # the last piece has no form for the end of a word
                break
        return n

    texts = ["Hello, wörld! It's 42.", _prose(5, 200), "naïve 東京 tokenizers", None, ""]
    rows = token_counts.count_tokens(_docs(spark, list(enumerate(texts))), path).collect()
    expected = [sum(greedy(w) for w in token_counts.PIECES.findall((t or "").lower())) for t in texts]
    assert [r.n_tokens for r in rows] == expected


def test_empty_tables(spark):
    none = _docs(spark, []).where(F.lit(False))
    assert quality.keep_good(none).count() == 0
    assert decontaminate.contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0

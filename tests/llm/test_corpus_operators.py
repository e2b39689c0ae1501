"""Operators that compare, mix or deal out documents. All texts are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jaccard, lines, mixing, revisits, sharding
from ledgerlake.llm.words import shingles

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def _corpus(seed=3):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows = []
    for k in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy), "en", f"s{k % 4}", "clash"))
    odd = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE two"), (904, "ONE two"), (None, rows[0][1])]
    return rows + [(k, t, None, None, "clash") for k, t in odd]


def test_jaccard_components_match_brute_force(spark):
    rows = _corpus()
    for width, percent in ((3, 90), (2, 80)):
        sets = {k: set(shingles((t or "").encode(), width).tolist()) for k, t, *_ in rows if k is not None}
        group = {k: k for k in sets}
        changed = True
        while changed:
            changed = False
            for a in sets:
                for b in sets:
                    both = len(sets[a] & sets[b])
                    if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[b] > group[a]:
                        group[b] = group[a]
                        changed = True
        found = jaccard.link(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
            k: (len(sets[k]), group[k]) for k in sets
        }


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(_corpus(), SCHEMA)
    kept = jaccard.keep_one(docs, 3, 90)
    expected = {r.component_id for r in jaccard.link(docs, 3, 90).collect() if r.doc_id is not None}
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect() if r.doc_id is not None) == Counter(expected)


def test_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(1500):
        a = [rng.choice("ab") for _ in range(rng.randint(0, 12))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice([[], ["a"], ["b"]])
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        for edits in (0, 1, 2, 3):
            assert lines.within("".join(a), "".join(b), edits) == (row[-1] <= edits), (a, b, edits)


def test_line_links_match_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcdef ") for _ in range(n)).strip().ljust(12, "x") for n in (12, 13, 20, 40) for _ in range(4)]
    texts = set(base)
    for line in base * 8:
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "z", "yy"]) + line[at + rng.randint(0, 1) :]
        texts.add(line.strip())
    texts = sorted(t for t in texts if len(t) >= 12)
    docs = spark.createDataFrame([(k, f" {t}\n\n{t}") for k, t in enumerate(texts)] + [(None, None), (99999, "")], "key long, text string")
    found = {(r.a, r.b) for r in lines.links(docs, 2, 12).collect()}
    names = {t: lines._name(t) for t in texts}
    expected = {tuple(sorted((names[a], names[b]))) for a in texts for b in texts if a < b and lines.within(a, b, 2)}
    assert found == expected and len(expected) > 20
    rows = lines.classify_lines(docs, key="key", edits=2, least=12).collect()
    assert len(rows) == 2 * len(texts)
    assert sum(r.first for r in rows) == len({(r.class_doc, r.class_line) for r in rows})


def test_short_lines_match_all_pairs(spark):
    rng = random.Random(4)
    texts = {"The thertion.", "The, thertion.", "Menu", "Menü", "Home | About", "Home / About", "ab", "ac"}
    texts |= {"".join(rng.choice("abcd") for _ in range(n)) for n in range(3, 32) for _ in range(12)}
    texts |= {t[:k] + rng.choice(["", "z", "yy"]) + t[k + 1 :] for t in sorted(texts) for k in (0, len(t) // 2)}
    texts = sorted(t for t in texts if t)
    found = {(r.a, r.b) for r in lines.links(spark.createDataFrame(enumerate(texts), "key long, text string")).collect()}
    names = {t: lines._name(t) for t in texts}
    near = [(a, b) for a in texts for b in texts if a < b and lines.within(a, b, 1 if min(len(a), len(b)) < 8 else 2)]
    assert found == {tuple(sorted((names[a], names[b]))) for a, b in near if min(len(a), len(b)) >= 3}
    assert {("Menu", "Menü"), ("The thertion.", "The, thertion."), ("Home / About", "Home | About")} <= set(near)


def test_variants_of_a_line_do_not_meet_pair_by_pair(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(40)]
    # Made-up variants: most differ in several words, some in one or two letters, in length too.
    texts = {" ".join(w if rng.random() > 0.12 else rng.choice(words) for w in words) for _ in range(400)}
    for line in sorted(texts)[:60]:
        for _ in range(rng.randint(1, 2)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "z", "zz"]) + line[at + rng.randint(0, 1) :]
        texts.add(line)
    texts = sorted(texts)
    docs = spark.createDataFrame(enumerate(texts), "key long, text string")
    names = {t: lines._name(t) for t in texts}
    near = {tuple(sorted((names[a], names[b]))) for a in texts for b in texts if a < b and lines.within(a, b, 2)}
    assert {(r.a, r.b) for r in lines.links(docs).collect()} == near and len(near) > 20
    held = lines._index(docs, 3, lambda n: [(n, k, s, e) for k, (s, e) in enumerate(lines._segments(n, 2))]).toDF("cell", "a", "a_bits")
    asked = lines._index(docs, 3, lambda n: lines._probes(n, 2)).toDF("cell", "b", "b_bits")
    # With bits that tell nothing apart, only the limit on common segments keeps lines from meeting.
    held, asked = held.withColumn("a_bits", F.lit(0).cast("long")), asked.withColumn("b_bits", F.lit(0).cast("long"))
    assert 5 * lines._meet(held, asked, 2, 8).count() < lines._meet(held, asked, 2, 10**6).count()


@pytest.mark.parametrize("crowd", [0, 1, 4])
def test_crowded_short_lines_match_all_pairs(spark, crowd):
    rng = random.Random(7)
    texts = {"".join(rng.choice("abc") for _ in range(n)) for n in range(3, 20) for _ in range(10)}
    texts |= {t[:k] + rng.choice(["", "z", "yy"]) + t[k + 1 :] for t in sorted(texts) for k in (0, len(t) // 2, len(t) - 1)}
    texts = sorted(texts)
    found = {(r.a, r.b) for r in lines.links(spark.createDataFrame(enumerate(texts), "key long, text string"), crowd=crowd).collect()}
    names = {t: lines._name(t) for t in texts if len(t) >= 3}
    near = {tuple(sorted((names[a], names[b]))) for a in names for b in names if a < b and lines.within(a, b, lines.allowed(min(len(a), len(b)), 2))}
    assert found == near


def test_apportionment_follows_the_highest_quotients():
    rng = random.Random(5)
    for _ in range(100):
        weights = [rng.choice([0, 1, 2, 5, 11]) for _ in range(5)] + [3]
        seats = rng.randint(0, 60)
        held = [0] * len(weights)
        for _ in range(seats):
            held[max(range(len(weights)), key=lambda k: (weights[k] / (2 * held[k] + 1), -k))] += 1
        assert mixing.sainte_lague(weights, seats) == held


def test_mix_takes_near_each_target(spark):
    docs = spark.createDataFrame(_corpus(), SCHEMA)
    weights = lambda names: [5, 2, 1, 5, 2][: len(names)]
    taken = mixing.mix(docs, weights, 1.5).collect()
    by_source = defaultdict(int)
    for r in taken:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source, r.target, r.source_size] += r.taken
    assert all(abs(n - target) <= mixing.BLOCK_WORDS and target <= 2 * size for (_, target, size), n in by_source.items())
    mixed = mixing.mixed_documents(docs, weights, 1.5)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id, r.source] += len(r.text.split())
    expected = Counter()
    for r in taken:
        expected[r.doc_id, r.source] += r.taken
    assert words == +expected


def test_each_mix_shard_has_the_target_mix(spark):
    docs = spark.createDataFrame([(k, " ".join(["w"] * (5 + k % 90)), "en", "ab"[k % 3 == 0]) for k in range(600)], "doc_id long, text string, lang string, source string")
    mixed = mixing.mixed_documents(docs, lambda names: [3, 1], 1.2, shards=4, shard="part")
    words = defaultdict(Counter)
    for r in mixed.collect():
        words[r.part][r.source] += len(r.text.split())
    quotas = mixing.shard_quotas([r.target for r in mixing.mix(docs, lambda names: [3, 1], 1.2, shards=4).select("source", "target").distinct().orderBy("source").collect()], 4)
    assert sorted(words) == [0, 1, 2, 3]
    for part, given in words.items():
        for source, blocks in zip("ab", quotas[part], strict=True):
            assert abs(given[source] - blocks * mixing.BLOCK_WORDS) <= mixing.BLOCK_WORDS, part


def test_shards_are_even_and_keep_copies_together(spark):
    rows = _corpus(7) * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = sharding.shard(docs, shards=5).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    largest = max(len((t or "").encode()) + 1 for _, t, *_ in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 3 * largest * 3
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded_documents(docs, shards=5).count() == len(rows)
    texts = dict(zip([r[0] for r in rows], [r[1] for r in rows], strict=True))
    homes = defaultdict(set)
    for r in placed:
        homes[texts[r.doc_id]].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.shard(docs.limit(0), shards=4).count() == 0


def test_only_copies_that_no_shard_can_hold_are_parted(spark):
    """Copies made up for this test: one text with half of all bytes, others with up to a fifth of a shard."""
    texts = ["big " * 100] * 60 + [f"group {k} " * 20 for k in range(12) for _ in range(6)] + [f"single {k} " * 10 for k in range(150)]
    placed = sharding.shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' lang", "'y' source"), shards=4).collect()
    homes, sizes = defaultdict(set), Counter()
    for r in placed:
        homes[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
    assert {t for t, h in homes.items() if len(h) > 1} == {texts[0]}
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_repeated_records_resolve_once_each(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("r", "response", "http://a.com", at, 200, {}, "page")] * 2 + [("v", "revisit", "http://a.com", at, 304, {}, None)] * 2
    records = spark.createDataFrame(rows, "record_id string, kind string, url string, at timestamp, status int, headers map<string,string>, body string")
    assert [(r.record_id, r.response_id) for r in revisits.resolve(records).collect()] == [("v", "r")] * 2


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    tag = lambda t: {"ETag": t, "Content-Length": "9", "Age": t}
    rows = [
        ("r1", "response", "http://www.a.com/x/?utm_source=q", at(1), 200, tag("1"), "one"),
        ("r2", "response", "https://a.com/x#top", at(3), 200, tag("2"), "two"),
        ("r3", "response", "https://a.com/x", at(4), 500, tag("3"), "error"),
        ("v1", "revisit", "http://a.com/x", at(2), 304, {"etag": "W/1", "content-length": "0", "age": "new"}, None),
        ("v2", "revisit", "http://a.com/x", at(5), 304, {"etag": "1"}, None),
        ("v3", "revisit", "http://a.com/x", at(0), 304, None, None),
        ("v4", "revisit", None, at(5), 304, None, None),
        ("v5", "revisit", "http://a.com/x", at(3), 304, {}, None),
    ]
    records = spark.createDataFrame(rows, "record_id string, kind string, url string, at timestamp, status int, headers map<string,string>, body string")
    found = {r.record_id: r for r in revisits.resolve(records).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        "v1": ("resolved", "r1"), "v2": ("changed", None), "v3": ("missing", None), "v4": ("missing", None), "v5": ("resolved", "r2"),
    }
    assert found["v1"].headers == {"etag": "W/1", "content-length": "9", "age": "new"} and found["v1"].response.body == "one"

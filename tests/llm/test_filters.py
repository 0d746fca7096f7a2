"""Toxicity, decontamination, secrets, quality and url filters on small invented rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from tillsight.llm import secrets, toxicity
from tillsight.llm.decontamination import contaminated
from tillsight.llm.quality_model import count_tables, quality
from tillsight.llm.url_filter import judge_urls


@pytest.fixture
def judged(spark, frame, prose):
    """Invented documents, a third of them with one sentence that holds an invented insult."""
    rows = []
    for k in range(150):
        parts = [prose(1000 + 10 * k + j, 9, 300) + "." for j in range(5)]
        if k % 3 == 0:
            parts[k % 5] = f"You are a {random.Random(k).choice(['zorgle', 'blatherskite'])} indeed."
        rows.append((k, " ".join(parts)))
    return frame(rows), spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)], "doc_id long, toxic int")


def test_toxicity_on_held_out_documents(judged):
    docs, labels = judged
    weights = toxicity.train(docs, labels)
    found = {r.doc_id: r for r in toxicity.score(docs, weights).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for k in range(90, 150):
        assert found[k].toxic == (k % 3 == 0)
        assert 0 <= found[k].score <= 1
        if k % 3 == 0:
            assert "You are a" in texts[k][found[k].sentence_start:found[k].sentence_end]
    left = toxicity.clean(docs, weights)
    assert left.columns == docs.columns
    assert left.where("doc_id % 3 = 0").count() == 0 and left.count() == 100


def test_toxicity_of_odd_texts(spark, frame):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = frame([(1, None), (2, ""), (3, " .!? "), (None, "word"), (4, "x" * 3_000_000)])
    found = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, none)).collect()}
    assert found[1] == found[2] == found[3] == 0 and found[4] < 0.3
    assert toxicity.clean(docs, toxicity.train(docs, none)).count() == 5


@pytest.mark.parametrize("clean_documents", [30, 10])
def test_toxicity_with_half_or_most_labels_toxic(judged, clean_documents):
    docs, labels = judged
    some = labels.where(f"toxic = 1 or doc_id % 3 = 1 and doc_id < {3 * clean_documents}")
    found = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, some)).where("doc_id >= 90").collect()}
    assert min(s for k, s in found.items() if k % 3 == 0) > max(s for k, s in found.items() if k % 3)


def test_length_alone_makes_no_text_toxic(spark, frame, judged):
    labelled, labels = judged
    docs = frame([(1, "Quite plain. " * 5000)])
    for weights in (toxicity.train(labelled, labels), toxicity.train(labelled, labels.limit(0)), toxicity.train(docs, labels.where("doc_id > 1"))):
        assert toxicity.score(docs, weights).first().score < 0.1
        assert toxicity.clean(docs, weights).count() == 1


def test_benchmark_passages_are_found_with_words_replaced(spark, frame, prose):
    items = [(k, prose(k, 30)) for k in range(5)] + [(8, None), (9, "too short")]
    changed = items[1][1].split()
    changed[7], changed[19] = "other", "words"
    docs = frame([(1, f"{prose(70, 50)} {items[0][1].upper()} {prose(71, 20)}"), (2, " ".join(changed)), (3, prose(72, 400)),
                  (4, None), (5, ""), (6, "too short"), (1, f"{prose(70, 50)} {items[0][1].upper()} {prose(71, 20)}")])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.matched_words for r in contaminated(docs, benchmark).collect()}
    assert found == {(1, 0): 30, (2, 1): 28}
    assert contaminated(frame([]), benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_are_found_wherever_a_fifth_of_the_words_is_replaced(spark, frame):
    items, rows, expected = [], [], set()
    for size in (10, 11, 12, 13, 15, 20):
        words = [f"item{size}word{k}" for k in range(size)]
        items.append((size, " ".join(words)))
        for places in itertools.combinations(range(size), size // 5):
            expected.add((len(rows), size, size - size // 5))
            rows.append((len(rows), " ".join("other" if k in places else w for k, w in enumerate(words))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(frame(rows), benchmark)
    assert {(r.doc_id, r.item_id, r.matched_words) for r in found.collect()} == expected
    # Without short items, documents have fewer seeds.
    assert contaminated(frame(rows), benchmark.where("item_id = 20")).count() == math.comb(20, 4)


def test_best_tags_are_those_of_all_ways():
    rng = np.random.default_rng(1)
    for _ in range(30):
        scores, moves = rng.normal(size=(7, 3)) * 3, rng.normal(size=(3, 3))
        opens = np.array([1, 0, 0, 0, 1, 0, 0], bool)

        def total(way, scores=scores, moves=moves, opens=opens):
            before = [0 if o else w for o, w in zip(opens, (0, *way[:-1]), strict=True)]
            return sum(scores[k, w] + moves[b, w] for k, (b, w) in enumerate(zip(before, way, strict=True)))
        best = max(itertools.product(range(3), repeat=7), key=total)
        assert tuple(secrets.best_tags(scores, opens, moves).tolist()) == best


def test_secrets(frame, prose):
    # All credentials here are made up for this test.
    rng = random.Random(5)
    value = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(200)]
    rows = [(k, f'{prose(k, 20)} é token = "{value[k]}" {prose(k + 500, 20)}') for k in range(199)]
    rows += [(300, None), (301, ""), (302, "password: short"), (303, "AKIA" + "B7" * 8), (304, prose(9, 2000))]
    docs = frame(rows)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs, secrets.train(docs)).collect()}
    assert found[300] == found[301] == found[302] == found[304] == []
    assert found[303] == [("access", 0, 20)]
    text = dict(rows)[0]
    at = text.index("token")
    assert found[0] == [("assign", at, at + 49), ("hex", at + 9, at + 49)]
    # An upper-case value fits no pattern after an unknown name, but stands where the known ones do.
    model = secrets.train(docs)
    new = frame([(1, f'{prose(1, 20)} token = "{value[199][:15]}-{value[199][15:30]}" {prose(2, 20)}')])
    assert secrets.find_secrets(new, model).first().secrets


def test_pair_model_sums_to_one(frame):
    docs = frame([(1, "a b a c a b d"), (2, "b a b c"), (3, "d a a b e f"), (4, "a b c d e g")])
    pairs, firsts, own, unknown = count_tables(docs.selectExpr("doc_id as doc", "text"))
    shares = {r.word: r.own for r in own.collect()}
    assert math.isclose(sum(shares.values()) + unknown, 1, rel_tol=1e-9)
    above = {}
    for r in pairs.collect():
        above[r.before] = above.get(r.before, 0) + r.above
    for r in firsts.collect():
        assert math.isclose(above[r.before] / r.uses + r.rest, 1, rel_tol=1e-9)


def test_quality_tells_noise_from_prose(spark, frame, prose):
    rng = random.Random(3)
    rows = [(k, prose(k, 80, 60)) for k in range(120)]
    rows += [(500 + k, " ".join(str(rng.random()) for _ in range(40))) for k in range(10)] + [(600, None), (601, ""), (None, "a b")]
    trusted = spark.range(100).selectExpr("id as doc_id")
    found = {r.doc_id: r for r in quality(frame(rows), trusted).collect()}
    assert len(found) == len(rows)
    assert not any(found[500 + k].kept for k in range(10))
    assert sum(found[k].kept for k in range(100, 120)) >= 18
    assert found[600].kept and found[601].kept and found[600].perplexity is None
    assert quality(frame([]), trusted).count() == 0


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "shop.org/bad/": "block", "shop.org/good/": "allow"}
    urls = ["http://A.net/x", "https://www.example.net/en/5?q=/de/", "http://a.net", "x.net/a", None, "", "http://planet/x",
            "http://shop.org/bad/1", "http://shop.org/good/1", "http://shop.org/other/1", "http://a.com/#/x", "http://e.com:80?x://y.net/z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "url as host", "url as rule")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.net", "/x", "net/", "block"), 1: ("www.example.net", "/en/5", "example.net/en/", "allow"), 2: ("a.net", "", None, "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("planet", "/x", None, "allow"),
        7: ("shop.org", "/bad/1", "shop.org/bad/", "block"), 8: ("shop.org", "/good/1", "shop.org/good/", "allow"),
        9: ("shop.org", "/other/1", None, "allow"), 10: ("a.com", "/", None, "allow"), 11: ("e.com:80", "", None, "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_templates_reject_urls_like_the_blocked_ones(spark):
    urls = [f"http://a.org/{x}/ad{k}" for k, x in enumerate("abcdefghij" * 3)] + ["http://a.org/z", "http://b.org/a/ad1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {f"a.org/{x}/ad{k}": "block" for k, x in enumerate("abcdefghij" * 3) if k < 20}
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert all(got[k] == "block" for k in range(30))
    assert got[30] == got[31] == "allow"

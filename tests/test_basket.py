"""Frequent itemsets and rules against brute-force enumeration; rule types and labels.

The baskets are made up for the test: a three-item bundle always bought
together (multi-item consequents with confidence 1), plus noise baskets.
"""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tillsight.operators import basket


def _baskets():
    out = []
    for i in range(12):
        out.append(("b%02d" % i, ["10", "20", "30"]))
    for i in range(10):
        out.append(("n%02d" % i, ["40", "50"] if i % 2 else ["10", "40"]))
    out.append(("x01", ["20", "60"]))
    return out


@pytest.fixture(scope="module")
def baskets_df(spark):
    rows = [(inv, sorted(items), len(items)) for inv, items in _baskets()]
    return spark.createDataFrame(rows, "invoice string, items array<string>, n_items int")


def _brute_rules(min_support, min_conf, min_lift):
    bs = [set(i) for _, i in _baskets()]
    n = len(bs)
    items = sorted(set().union(*bs))

    def sup(s):
        return sum(1 for b in bs if set(s) <= b)

    freq = [frozenset(c) for k in range(1, len(items) + 1) for c in combinations(items, k)
            if sup(c) >= min_support * n]
    rules = {}
    for s in freq:
        for k in range(1, len(s)):
            for a in combinations(sorted(s), k):
                b = tuple(sorted(set(s) - set(a)))
                conf = sup(s) / sup(a)
                lift = conf / (sup(b) / n)
                if conf >= min_conf and lift >= min_lift:
                    rules[(a, b)] = (sup(s) / n, conf, lift)
    return rules


def test_rules_match_enumeration(baskets_df):
    n = baskets_df.count()
    sets = basket.frequent_itemsets(baskets_df, 0.2, None, n)
    got = {(tuple(r.antecedents), tuple(r.consequents)): (r.support, r.confidence, r.lift, r.conviction)
           for r in basket.association_rules(sets, n, 0.3, 1.5).collect()}
    want = _brute_rules(0.2, 0.3, 1.5)
    assert set(got) == set(want)
    for k, (s, c, lift) in want.items():
        assert got[k][:3] == pytest.approx((s, c, lift))
    assert got[(("10", "20"), ("30",))][3] is None  # confidence 1: conviction undefined
    assert (("30",), ("10", "20")) in got  # multi-item consequent


def test_thresholds_are_not_rounded(spark):
    # 26 of 87 is just below 0.3, and 3 of 10 is exactly there.
    sides = {("a",): 87, ("b",): 100, ("a", "b"): 26, ("c",): 10, ("d",): 10, ("c", "d"): 3}
    sets = spark.createDataFrame([(list(k), v) for k, v in sides.items()], "items array<string>, count long")
    rules = {tuple(r.antecedents) for r in basket.association_rules(sets, 1000, 0.3, 1.5).collect()}
    assert rules == {("c",), ("d",)}


def test_itemsets_are_mined_once(spark):
    baskets = spark.createDataFrame([(["A", "B"],), (["A", "B", "C"],), (["B", "C"],)], "items array<string>")
    sets = basket.frequent_itemsets(baskets, 0.5)
    assert {(*r.items_, r["count"]) for r in sets.withColumnRenamed("items", "items_").collect()} == {
        ("A", 2), ("B", 3), ("C", 2), ("A", "B", 2), ("B", "C", 2)}
    # Reading the itemsets again, as rules do for both sides, must not lead back to the baskets.
    assert "FPGrowth" not in sets.rdd.toDebugString().decode()


def test_classify_and_label(spark):
    rules = spark.createDataFrame([(["A1"], ["B1"]), (["A1"], ["C1"])],
                                  "antecedents array<string>, consequents array<string>")
    # Made-up product descriptions: A1 and B1 share 'glass' and 'lantern'; 'with' is a stopword.
    desc = spark.createDataFrame([("A1", "blue glass LANTERN with  handle"), ("B1", "Red Glass lantern"),
                                  ("C1", "o'brien 3d TEA-towel set")], "stock_code string, description string")
    types = {tuple(r.consequents): (r.shared_words, r.rule_type) for r in basket.classify_rules(rules, desc).collect()}
    assert types[("B1",)] == (["glass", "lantern"], "Complete the Set")
    assert types[("C1",)][1] == "Often Bought With"
    labels = {tuple(r.consequents): r.rule_label for r in basket.label_rules(rules, desc).collect()}
    assert labels[("C1",)] == "Blue Glass Lantern With  Han → O'Brien 3D Tea-Towel Set"


def test_threshold_grid_counts(baskets_df):
    grid = basket.threshold_sensitivity(baskets_df, supports=[0.2, 0.3], confidences=[0.3, 0.9], lifts=[1.5],
                                        default=(0.2, 0.3, 1.5)).collect()
    for r in grid:
        want = len(_brute_rules(r.min_support, r.min_confidence, r.min_lift))
        assert r.n_rules == want


def test_resampled_rules_match_enumeration(spark):
    # A pair and a triple bought together often, among noise; 400 baskets.
    rng = random.Random(6)
    rows = []
    for i in range(400):
        items = set(rng.sample("ABCDEFGH", 2)) | set(rng.choice(["", "", "XY", "PQR", "PQ"]))
        rows.append((f"i{i}", sorted(items), len(items)))
    df = spark.createDataFrame(rows, "invoice string, items array<string>, n_items int")
    weights = {r.invoice: r.w for r in df.select("invoice", basket.resample_weights(4, 7).alias("w")).collect()}
    assert 0.8 < sum(map(sum, weights.values())) / 1600 < 1.2
    want = {}
    for rep in range(4):
        copies = [set(items) for invoice, items, _ in rows for _ in range(weights[invoice][rep])]
        n = len(copies)
        count = {s: sum(set(s) <= c for c in copies) for k in (1, 2, 3) for s in combinations("ABCDEFGHPQRXY", k)}
        for s, c_ab in count.items():
            for k in range(1, len(s)):
                for a in combinations(s, k):
                    b = tuple(x for x in s if x not in a)
                    if 20 * c_ab >= n and 10 * c_ab >= 3 * count[a] and 2 * c_ab * n >= 3 * count[a] * count[b]:
                        want[rep, a, b] = (c_ab / n, c_ab / count[a], c_ab * n / count[a] / count[b])
    found = basket.bootstrap_rules(df, 4, 7, 3, 0.05)
    got = {(r.rep, tuple(r.antecedents), tuple(r.consequents)): (r.support, r.confidence, r.lift) for r in found.collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)

    original = basket.association_rules(basket.frequent_itemsets(df, 0.05, 3), 400)
    stability = {(r.antecedents, r.consequents): r.replicates_present for r in basket.bootstrap_stability(original, found, 4).collect()}
    assert stability["P, Q", "R"] == 4 and set(stability.values()) <= set(range(5))
    kept = {(", ".join(a), ", ".join(b)) for _, a, b in want}
    new = basket.emergent_rules(original, found, 100, 4).collect()
    assert {(r.antecedents, r.consequents) for r in new} == kept - set(stability)


def test_no_basket_to_resample(spark):
    assert basket.bootstrap_rules(spark.createDataFrame([], "invoice string, items array<string>")).collect() == []


def test_equally_strong_rules_are_ordered_by_their_products(spark):
    # Both directions of a pair have the same lift, here torn apart in the last digits.
    rules = spark.createDataFrame([(["B"], ["A"], 3.0000000000000004, 0.5), (["A"], ["B"], 3.0, 0.6), (["A", "C"], ["B"], 4.0, 0.7), (["C"], ["B"], 1.9, 0.4)],
                                  "antecedents array<string>, consequents array<string>, lift double, confidence double")
    typed = rules.selectExpr("antecedents", "consequents", "'Often Bought With' AS rule_type")
    names = spark.createDataFrame([("A", "Apple")], "stock_code string, description string")
    explored = basket.explore_rules(rules, typed).collect()
    assert [(r["rank"], r.antecedents, r.n_rules) for r in explored] == [(1, ["A", "C"], 3), (2, ["A"], 3), (3, ["B"], 3)]
    looked_up = {(r.stock_code, r["rank"]): (r.antecedents, r.description) for r in basket.product_rules(rules, typed, names).collect()}
    assert looked_up == {("A", 1): (["A", "C"], "Apple"), ("A", 2): (["A"], "Apple"), ("B", 1): (["B"], None), ("C", 1): (["A", "C"], None), ("C", 2): (["C"], None)}
    edges = [(r.source, r.target) for r in basket.rule_edges(rules, typed, 2).collect()]
    assert sorted(edges) == [("A", "B"), ("A, C", "B")]
    nodes = {r.node: (r.in_degree, r.out_degree, r.degree) for r in basket.rule_network(rules, 2).collect()}
    assert nodes == {"A": (0, 1, 1), "A, C": (0, 1, 1), "B": (2, 0, 2)}

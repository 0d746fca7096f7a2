"""Curves, AUC, classification report and gains against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from tillsight.operators import evaluation as ev


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(11)
    s = np.round(rng.random(300), 1)  # coarse scores: many ties
    y = (rng.random(300) < s).astype(int)
    df = spark.createDataFrame([(i, float(a), int(b)) for i, (a, b) in enumerate(zip(s, y))],
                               "customer_id bigint, score double, label int")
    return df, s, y


def test_auc_is_pairwise_probability(scored):
    df, s, y = scored
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    row = ev.roc_auc(df).first()
    assert (row.n_pos, row.n_neg) == (len(pos), len(neg))
    assert row.auc == pytest.approx(brute, abs=1e-12)


def test_roc_points(scored):
    df, s, y = scored
    for r in ev.roc_curve(df).collect():
        assert r.tp == int(((s >= r.threshold) & (y == 1)).sum())
        assert r.fp == int(((s >= r.threshold) & (y == 0)).sum())


def test_gain_and_operating_points(scored):
    df, s, y = scored
    order = sorted(range(len(s)), key=lambda i: (-s[i], i))
    for r in ev.gain_lift(df).collect():
        k = int(np.floor(len(s) * r.pct))
        assert r.captured == int(y[order[:k]].sum())
    for r in ev.operating_points(df).collect():
        k = int(np.floor(len(s) * r.budget))
        assert r.threshold == pytest.approx(s[order[k - 1]])
        assert r.precision == pytest.approx(y[order[:k]].mean())


def test_classification_report(scored):
    df, s, y = scored
    pred = (s > 0.5).astype(int)
    rows = {r.row_label: r for r in ev.classification_report(df, 0.5).collect()}
    tp = ((pred == 1) & (y == 1)).sum()
    assert rows["1"].precision == pytest.approx(tp / (pred == 1).sum())
    assert rows["1"].recall == pytest.approx(tp / (y == 1).sum())
    assert rows["accuracy"].f1 == pytest.approx((pred == y).mean())
    assert rows["accuracy"].precision is None
    assert rows["weighted avg"].support == len(s)


def test_histogram_covers_all_rows(scored):
    df, s, _ = scored
    rows = ev.histogram(df, "score", 40).collect()
    assert len(rows) == 40
    assert sum(r["count"] for r in rows) == len(s)


def test_rank_deciles_top_bucket_only_unique_max(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 21)], "customer_id bigint, score double")
    rows = {r.decile: r.customers for r in ev.rank_deciles(df).collect()}
    assert rows[10] == 1
    assert rows[1] == 3


def test_probability_histograms_put_edge_values_into_the_upper_bin(spark):
    values = [("a", v / 10_000) for v in (0, 1000, 2000, 2999, 3000, 3000)] + [("b", 0.25)] * 2
    got = {}
    for r in ev.probability_histograms(spark.createDataFrame(values, "segment string, p double"), "segment", "p", 3).collect():
        got[r.segment, r.bin] = (r["count"], round(r.lower, 9), round(r.upper, 9), round(r.density, 9))
    assert got["a", 1] == (1, 0.0, 0.1, round(1 / 0.6, 9)) and got["a", 2][0] == 1 and got["a", 3][0] == 4
    assert [got["b", i][0] for i in (1, 2, 3)] == [0, 2, 0] and got["b", 1][1] == -0.25 and got["b", 3][2] == 0.75

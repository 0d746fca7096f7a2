"""Two-sample tests, chi-square and Kruskal-Wallis against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tillsight.operators import stats


def _midranks(x):
    order = np.argsort(x, kind="mergesort")
    ranks = np.empty(len(x))
    xs = x[order]
    i = 0
    while i < len(xs):
        j = i
        while j + 1 < len(xs) and xs[j + 1] == xs[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(10, 3, 60), 0)
    b = np.round(rng.normal(12, 4, 45), 0)
    rows = [(i, "UK", float(x)) for i, x in enumerate(a)] + [(100 + i, "Non-UK", float(x)) for i, x in enumerate(b)]
    df = spark.createDataFrame(rows, "customer_id bigint, region string, monetary double")
    return df, a, b


def test_cohens_d_band(groups):
    df, a, b = groups
    row = stats.cohens_d(df, "region", "UK", "Non-UK", ["monetary"]).first()
    pooled = math.sqrt(((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2))
    d = (a.mean() - b.mean()) / pooled
    assert row.d == pytest.approx(d, abs=1e-6)
    assert row.band == ("negligible" if abs(d) < 0.2 else "small" if abs(d) < 0.5 else "medium" if abs(d) < 0.8
                        else "large")


def test_kruskal_wallis(groups):
    df, a, b = groups
    row = stats.kruskal_wallis(df, "region", "monetary").first()
    pooled = np.concatenate([a, b])
    r = _midranks(pooled)
    n = len(pooled)
    h = 12 / (n * (n + 1)) * (r[:len(a)].sum() ** 2 / len(a) + r[len(a):].sum() ** 2 / len(b)) - 3 * (n + 1)
    _, counts = np.unique(pooled, return_counts=True)
    h /= 1 - (counts ** 3 - counts).sum() / (n ** 3 - n)
    assert row.statistic == pytest.approx(h, abs=1e-6)
    assert row.effect_size == pytest.approx((h - 2 + 1) / (n - 2), abs=1e-6)


def test_chi_square_yates_and_cramers_v(spark):
    # Churned / total per segment, as published: 341/420, 178/329, 56/128, 23/180 gives V 0.490.
    rows = []
    cid = 0
    for seg, churned, total in (("A", 341, 420), ("B", 178, 329), ("C", 56, 128), ("D", 23, 180)):
        for i in range(total):
            rows.append((cid, seg, 1 if i < churned else 0))
            cid += 1
    df = spark.createDataFrame(rows, "customer_id bigint, segment string, churned int")
    row = stats.chi_square(df, "segment", "churned").first()
    assert row.degrees_of_freedom == 3
    assert row.cramers_v == pytest.approx(0.490, abs=5e-4)
    two = df.filter("segment in ('A', 'B')")
    r2 = stats.chi_square(two, "segment", "churned").first()
    obs = np.array([[341, 79], [178, 151]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    yates = (((np.abs(obs - exp) - 0.5) ** 2) / exp).sum()
    assert r2.degrees_of_freedom == 1
    assert r2.statistic == pytest.approx(yates, abs=1e-6)


def test_chi_square_needs_two_by_two(spark):
    df = spark.createDataFrame([(1, "A", 1), (2, "A", 0)], "customer_id bigint, segment string, churned int")
    assert stats.chi_square(df, "segment", "churned").count() == 0

"""Distributed prefix sums, row numbers and exact quantiles against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.functions import ordering
from tillsight.functions.ordering import exact_quantiles, running_totals, with_previous, with_row_number


@pytest.fixture(autouse=True, params=["single_task", "range_partitioned"])
def path(request, monkeypatch):
    """Run every test through both the small-input path and the distributed path."""
    if request.param == "range_partitioned":
        monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", 0)
    return request.param


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    # Many ties (a third of rows share one value) to exercise hot keys.
    v = np.concatenate([np.full(300, 5.0), rng.integers(0, 50, 600).astype(float)])
    rows = [(i, float(x), i % 3) for i, x in enumerate(v)]
    return spark.createDataFrame(rows, "id bigint, v double, g int"), v


def test_row_numbers_follow_total_order(values):
    df, v = values
    got = with_row_number(df.repartition(5), [F.col("v"), F.col("id")], "rn").toPandas().sort_values("rn")
    expect = sorted(range(len(v)), key=lambda i: (v[i], i))
    assert list(got["id"]) == expect
    assert list(got["rn"]) == list(range(1, len(v) + 1))


def test_running_totals_descending(values):
    df, v = values
    got = running_totals(df, [F.col("v").desc(), F.col("id").asc()], {"s": F.col("v")}).toPandas()
    order = sorted(range(len(v)), key=lambda i: (-v[i], i))
    cum = np.cumsum([v[i] for i in order])
    by_id = dict(zip(order, cum))
    assert all(abs(r.s - by_id[r.id]) < 1e-6 for r in got.itertuples())


@pytest.mark.parametrize("p", [0.0, 0.25, 0.5, 0.95, 1.0])
def test_exact_quantile_matches_linear_interpolation(values, p):
    df, v = values
    got = exact_quantiles(df, "v", [p]).first()["quantile"]
    assert got == pytest.approx(float(np.quantile(v, p)))


def test_grouped_quantiles(values):
    df, v = values
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "v", [0.25, 0.75], ["g"]).collect()}
    for g in range(3):
        sub = v[np.arange(len(v)) % 3 == g]
        for p in (0.25, 0.75):
            assert got[(g, p)] == pytest.approx(float(np.quantile(sub, p)))


def test_previous_row_within_key(spark):
    rows = [(1, 10), (1, 20), (1, 30), (2, 5), (3, 7), (3, 8)]
    df = spark.createDataFrame(rows, "k bigint, t bigint")
    got = {(r.k, r.t): r.prev_t for r in with_previous(df, ["t"], "k", ["t"]).collect()}
    assert got == {(1, 10): None, (1, 20): 10, (1, 30): 20, (2, 5): None, (3, 7): None, (3, 8): 7}

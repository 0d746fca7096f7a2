"""CLV models: parameter recovery on simulated data, predictions and special functions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from tillsight.operators import clv


def test_gamma_gamma_recovers_parameters(spark):
    rng = np.random.default_rng(0)
    p, q, v = 6.0, 4.0, 15.0
    n = 4000
    x = rng.integers(1, 8, n)
    nu = rng.gamma(q, 1.0 / v, n)
    m = np.array([rng.gamma(p * xi, 1.0 / (nui * xi)) for xi, nui in zip(x, nu)])
    pdf = pd.DataFrame({"customer_id": np.arange(n), "frequency": x.astype(float), "monetary_value": m})
    fit = clv.fit_gamma_gamma(spark.createDataFrame(pdf))
    assert fit.converged
    assert fit.p == pytest.approx(p, rel=0.25)
    assert fit.q == pytest.approx(q, rel=0.3)


def test_bgnbd_fit_converges_and_predictions_behave(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1500):
        lam = rng.gamma(0.8, 1 / 2.0)
        p = rng.beta(1.2, 3.0)
        tt = float(rng.integers(20, 60))
        t, last, x = 0.0, 0.0, 0
        while True:
            t += rng.exponential(1 / lam) if lam > 0 else tt + 1
            if t > tt:
                break
            x += 1
            last = t
            if rng.random() < p:
                break
        rows.append((i, float(x), float(math.floor(last)), tt, 20.0 + x))
    df = spark.createDataFrame(rows, "customer_id bigint, frequency double, recency double, T double, "
                                     "monetary_value double")
    fit = clv.fit_bgnbd(df)
    assert fit.converged
    assert 0 < fit.r < 5 and 0 < fit.alpha < 50 and 0 < fit.a < 20 and 0 < fit.b < 50
    pred = {r.customer_id: r for r in clv.bgnbd_predictions(df, 0.8, 12.0, 1.8, 4.0, 6.0, 4.0, 15.0).collect()}
    for cid, x, *_ in rows[:200]:
        if x == 0:
            assert pred[cid].p_alive == 1.0
            assert pred[cid].repeat_history == "insufficient"
        assert pred[cid].expected_weeks_12m >= 0

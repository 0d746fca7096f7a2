"""Reports on customers, segments and models against plain computations on made-up tables."""

from __future__ import annotations

import json
import tempfile

import numpy as np
import pandas as pd
import pytest

from tillsight.operators import clv, stats, targeting
from tillsight.plans import common, customers
from tillsight.plans.store import publish, read_published


@pytest.fixture(scope="module")
def table():
    """300 customers with segment, region, value and snapshot churn."""
    rng = np.random.default_rng(8)
    segment = rng.choice(["Champions", "Hibernating", "Steady"], 300)
    boost = np.where(segment == "Champions", 3.0, np.where(segment == "Steady", 1.5, 1.0))
    return pd.DataFrame({
        "customer_id": np.arange(300), "recency_days": rng.integers(0, 300, 300), "frequency": rng.integers(1, 9, 300), "monetary": rng.gamma(2, 50, 300) * boost,
        "segment": segment, "clv_estimate": rng.gamma(2, 30, 300) * boost, "region": rng.choice(["UK", "Non-UK"], 300, p=[0.8, 0.2]),
        "churned_snapshot": rng.integers(0, 2, 300).astype("int32")})


def test_group_comparison(spark, table):
    frame = spark.createDataFrame(table)
    got = {(r.comparison, r.metric, r.test_type): r for r in stats.group_comparison(frame).collect()}
    assert len(got) == 2 * 2 * len(stats.METRICS) + 2
    row = got["top_vs_bottom_segment", "monetary", "welch_t"]
    assert (row.group_a, row.group_b) == ("Champions", "Hibernating")
    a, b = (table.monetary[table.segment == s] for s in ("Champions", "Hibernating"))
    assert row.statistic == pytest.approx((a.mean() - b.mean()) / np.sqrt(a.var() / len(a) + b.var() / len(b)), abs=1e-5)
    pooled = np.sqrt(((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2))
    assert row.effect_size == pytest.approx((a.mean() - b.mean()) / pooled, abs=1e-5)
    u = sum((x > b).sum() + (x == b).sum() / 2 for x in a)
    assert got["top_vs_bottom_segment", "monetary", "mann_whitney_u"].statistic == pytest.approx(u)
    home = got["home_vs_rest", "recency_days", "welch_t"]
    assert (home.group_a_n, home.group_a_mean) == ((table.region == "UK").sum(), pytest.approx(table.recency_days[table.region == "UK"].mean(), abs=1e-5))
    assert got["segment_vs_churn", "churned", "chi_square"].degrees_of_freedom == 2


def test_sample_is_the_same_for_any_partitioning(spark, table):
    frame = spark.createDataFrame(table)
    samples = [sorted(r.customer_id for r in targeting.sample_customers(f, 50, seed).collect())
               for f, seed in ((frame.coalesce(1), 42), (frame.repartition(7), 42), (frame, 43))]
    assert samples[0] == samples[1] != samples[2] and len(set(samples[0])) == 50
    assert targeting.sample_customers(frame, 1000).count() == 300


def test_clv_tables(spark):
    summary = spark.createDataFrame([(1, 2.0, 5.0, 9.0, 20.0), (2, 0.0, 0.0, 7.0, 8.0), (3, 1.0, 1.0, 8.0, 5.0)],
                                    "customer_id long, frequency double, recency double, T double, monetary_value double")
    predicted = spark.createDataFrame([(1, 4.0, 0.9, 21.0, 84.0, "yes"), (2, 0.0, 0.5, 8.0, 0.0, "insufficient"), (3, 1.0, 0.7, 6.0, 6.0, "yes")],
                                      "customer_id long, expected_weeks_12m double, p_alive double, exp_value_per_week double, clv_bgnbd double, repeat_history string")
    baseline = spark.createDataFrame([(1, 50.0, 10.0), (2, 0.0, 8.0)], "customer_id long, clv_estimate double, avg_order_value double")
    segments = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "customer_id long, segment string")
    joined = clv.probabilistic_clv(summary, predicted, baseline, segments)
    rows = {r.customer_id: r for r in joined.collect()}
    assert (rows[1].segment, rows[1].clv_bgnbd, rows[1].clv_baseline, rows[1].pred_active_purchase_weeks_12m) == ("A", 84.0, 50.0, 4.0)
    assert rows[3].clv_baseline is None and rows[3].avg_order_value is None
    total = clv.clv_comparison(joined).first()
    assert (total.customers, total.mean_clv_baseline, total.median_clv_bgnbd, total.zero_clv_bgnbd, total.zero_clv_baseline) == (3, 25.0, 6.0, 1, 1)
    assert total.mean_p_alive_repeat == pytest.approx(0.8) and total.no_repeat_share == pytest.approx(1 / 3)
    by_segment = {r.segment: r for r in clv.clv_comparison(joined, "segment").collect()}
    assert (by_segment["B"].customers, by_segment["B"].median_clv_bgnbd, by_segment["A"].median_clv_baseline) == (2, 3.0, 50.0)


def test_clv_holdout_compares_with_later_weeks(spark, sf001):
    lines = common.cleaned(spark, sf001)
    got = clv.clv_holdout(lines, 6).first()
    pdf = lines.select("customer_id", "invoice_date").toPandas()
    split = (pdf.invoice_date.max() - pd.DateOffset(months=6)).normalize()
    known = set(pdf.customer_id[pdf.invoice_date < split])
    late = pdf[(pdf.invoice_date >= split) & pdf.customer_id.isin(known)]
    weeks = late.assign(week=late.invoice_date.dt.to_period("W")).groupby("customer_id").week.nunique()
    assert got.n_customers == len(known) and got.mean_actual_weeks == pytest.approx(weeks.sum() / len(known))
    assert got.pearson_r > 0.3 and got.mae < 3 and got.converged


@pytest.fixture(scope="module")
def scored(spark, table):
    """Cutoff segments and churn scores made from the table; every fourth customer is held out."""
    segs = spark.createDataFrame(table[["customer_id", "recency_days", "frequency", "monetary", "segment"]]) \
        .selectExpr("*", "'2024-01-01' AS feature_cutoff_date", "90 AS label_window_days")
    scores = table.assign(actual_churn_label=table.churned_snapshot, predicted_churn_probability=(table.recency_days / 300).round(6), is_test_set=(table.customer_id % 4 == 0).astype(int))
    return segs, spark.createDataFrame(scores[["customer_id", "actual_churn_label", "predicted_churn_probability", "is_test_set"]]), scores

"""Cleaning, RFM, churn labels, weekly summaries and baskets on a hand-built fixture.

The invoice lines below are made up for the test: they plant a multi-item
invoice, a purchase exactly on the 90-day cutoff, two invoices in one week,
a purchase less than 24 hours before the latest one, and rows that cleaning
must drop (no customer, a return, a zero price, an unparsable id).
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillsight.operators import basket, clv, features, rfm
from tillsight.sources.invoices import clean_transactions, validate_upload

SCHEMA = ("customer_id string, invoice string, stock_code string, description string, quantity bigint, "
          "invoice_date timestamp_ntz, price double, country string, source_file string, loaded_at timestamp_ntz")


def _ts(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


ROWS = [
    ("1", "A", "P1", "Mug", 2, "2020-01-06 10:00:00", 5.0),
    ("1.0", "A", "P2", "Plate", 1, "2020-01-06 10:00:00", 10.0),
    (" 1 ", "B", "P1", "Mug", 1, "2020-06-30 09:00:00", 5.0),
    ("2", "C", "P1", "Mug", 1, "2020-04-01 09:00:00", 5.0),
    ("3", "D", "P2", "Plate", 1, "2020-02-03 12:00:00", 10.0),
    ("3", "E", "P2", "Plate", 3, "2020-02-05 12:00:00", 10.0),
    ("4", "F", "P3", None, 1, "2020-06-29 23:00:00", 7.0),
    (None, "G", "P1", "Mug", 1, "2020-03-01 08:00:00", 5.0),
    ("", "G2", "P1", "Mug", 1, "2020-03-01 08:00:00", 5.0),
    ("abc", "G3", "P1", "Mug", 1, "2020-03-01 08:00:00", 5.0),
    ("1", "H", "P1", "Mug", -1, "2020-03-01 08:00:00", 5.0),
    ("2", "I", "P3", None, 1, "2020-03-01 08:00:00", 0.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(c, i, s, d, q, _ts(t), p, "United Kingdom", "f1", _ts(t)) for c, i, s, d, q, t, p in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def cl(raw):
    return clean_transactions(raw)


def test_validate_counts(raw):
    row = validate_upload(raw).first()
    assert (row.raw_rows, row.kept_rows, row.dropped_rows, row.passed) == (12, 7, 5, True)
    assert row.missing_fields == []


def test_validate_reports_missing_fields(raw):
    row = validate_upload(raw.drop("price", "invoice")).first()
    assert row.missing_fields == ["invoice", "price"]
    assert row.passed is False


def test_customer_ids_parse_to_one_number(cl):
    assert sorted({r.customer_id for r in cl.collect()}) == [1, 2, 3, 4]


def test_rfm_known_answer(cl):
    got = {r.customer_id: (r.recency_days, r.frequency, r.monetary) for r in rfm.rfm(cl).collect()}
    assert got == {1: (0, 2, 25.0), 2: (90, 1, 5.0), 3: (145, 2, 40.0), 4: (0, 1, 7.0)}


def test_snapshot_churn_flags_only_customer_3(cl):
    flags = {r.customer_id: r.churned for r in rfm.churn_labels(rfm.rfm(cl)).collect()}
    assert flags == {1: 0, 2: 0, 3: 1, 4: 0}


def test_churn_dataset_labels(cl):
    got = {r.customer_id: r.churned for r in features.churn_dataset(cl).collect()}
    assert got == {1: 0, 2: 1, 3: 1}


def test_weekly_summary_two_invoices_one_week(cl):
    row = clv.weekly_summary(cl).filter(F.col("customer_id") == 3).first()
    assert row.frequency == 0.0
    assert row.monetary_value == pytest.approx(20.0)


def test_only_multi_item_invoice_is_a_basket(cl):
    rows = basket.baskets(cl).collect()
    assert [(r.invoice, r.items) for r in rows] == [("A", ["P1", "P2"])]


def test_rfm_scores_ntile_sizes(spark):
    # Seven made-up customers with tied recency: quartile sizes 2, 2, 2, 1 and ties broken by id.
    rows = [(i, 5, 1, float(i)) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "customer_id bigint, recency_days bigint, frequency bigint, monetary double")
    scored = {r.customer_id: (r.r_score, r.m_score) for r in rfm.rfm_scores(df).collect()}
    assert [scored[i][1] for i in range(1, 8)] == [1, 1, 2, 2, 3, 3, 4]
    assert [scored[i][0] for i in range(1, 8)] == [4, 4, 3, 3, 2, 2, 1]

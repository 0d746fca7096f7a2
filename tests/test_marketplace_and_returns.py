"""Returns, deliveries and marketplace orders on small made-up tables with known answers."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tillsight.operators import deliveries
from tillsight.plans import sales
from tillsight.plans.store import read_published

DAY = datetime(2024, 1, 10, 9)
SCHEMA = ("invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, price double, "
          "customer_id string, country string, source_file string, loaded_at timestamp_ntz")


def line(invoice, code, quantity, day=0, price=2.0, customer="7", file="a", night=0, text=None):
    return invoice, code, text, quantity, DAY + timedelta(days=day), price, customer, None, file, DAY + timedelta(days=night)


def test_redelivered_rows(spark):
    rows = [line("1", "A", 2), line("1", "A", 2), line("2", "B", 1), line("3", "B", -1),
            # Night 1 delivers invoice 1 again, a line that differs in its text, and a cancellation.
            line("1", "A", 2, file="b", night=1), line("2", "B", 1, file="b", night=1, text=""), line("3", "B", -1, file="b", night=1),
            # Loaded at the same time as the first file, so not later than it.
            line("2", "B", 1, file="c"), line("1", "A", 2, file="d", night=2), line("1", "A", 2, file="d", night=3)]
    got = {r.source_file: tuple(r)[1:] for r in deliveries.delivery_audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": (4, 3, 10.0, 1, 0, 0.0), "b": (3, 2, 6.0, 0, 2, 4.0), "c": (1, 1, 2.0, 0, 0, 0.0), "d": (2, 2, 8.0, 1, 2, 8.0)}


def test_deliveries_are_compared_without_shuffling_texts(spark):
    # Swapped nulls still make different lines.
    rows = [line("1", "A", 2, customer=None, text="7"), line("1", "A", 2, customer="7", file="b", night=1)]
    report = deliveries.delivery_audit(spark.createDataFrame(rows, SCHEMA))
    assert {r.redelivered_rows for r in report.collect()} == {0}
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    shuffled = [step for step in plan if "Aggregate [" in step or "Window [" in step]
    assert len(shuffled) > 2 and not any("description" in step for step in shuffled)


def test_published_invoices_add_up(spark, sf001):
    sales.net_sales(spark, sf001)
    invoices = read_published(spark, sf001, "net_invoices").toPandas()
    assert abs(invoices.net_revenue.sum() - sales.net_sales(spark, sf001).toPandas().net_revenue.sum()) < 1e-4

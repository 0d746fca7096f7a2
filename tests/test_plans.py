"""Physical plans: cleaning filters reach the Parquet scan and only needed columns are read."""

from __future__ import annotations

import os

from tillsight.operators import rfm
from tillsight.plans import common


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rfm_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(rfm.rfm(common.cleaned(spark, sf001)))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(price), GreaterThan(quantity,0), GreaterThan(price,0.0)]" \
        in plan
    scan_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in scan_schema and "loaded_at" not in scan_schema


def test_rfm_shuffles_hot_customer_only_after_partial_aggregation(spark, sf001):
    plan = _plan(rfm.rfm(common.cleaned(spark, sf001)))
    # Distinct invoices are first reduced per (customer, invoice), then merged per customer.
    assert "hashpartitioning(customer_id" in plan
    assert plan.count("HashAggregate") >= 4


def test_input_tables_exist(sf001):
    assert os.path.exists(os.path.join(sf001, "invoice_lines.parquet"))

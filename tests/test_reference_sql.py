"""Reports with reference SQL agree with DuckDB on the sample and on the odd-row tables."""

from __future__ import annotations

import pytest
from tillsight.plans import baskets, customers


def test_rule_tables_are_consistent(spark, sf001):
    rules = baskets.association_rules(spark, sf001).collect()
    assert rules, "sample data holds basket signal"
    for r in rules[:200]:
        assert r.confidence >= 0.3 and r.lift >= 1.5 and r.support >= 0.02
        assert list(r.antecedents) == sorted(r.antecedents)

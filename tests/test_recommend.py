"""Recommendations against a plain search over all rules, on made-up purchases and on the sample."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from tillsight.plans import baskets, common

START = datetime(2024, 1, 1)
RULES = "antecedents array<string>, consequents array<string>, lift double, confidence double"


def expected(bought, rules, n=5):
    """{(customer, rank): (code, lift, confidence, rules)} by trying every rule on every customer."""
    out = {}
    for customer, codes in bought.items():
        offers = {}
        for a, b, lift, confidence in rules:
            if set(a) <= codes:
                for code in set(b) - codes:
                    offers.setdefault(code, []).append((round(lift, 6), round(confidence, 6)))
        best = sorted((-max(found)[0], -max(found)[1], code, len(found)) for code, found in offers.items())
        for rank, (lift, confidence, code, count) in enumerate(best[:n], 1):
            out[customer, rank] = (code, -lift, -confidence, count)
    return out


def as_dict(frame):
    return {(r.customer_id, r.rank): (r.stock_code, round(r.lift, 6), round(r.confidence, 6), r.n_rules) for r in frame.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_recommendations_of_the_sample(spark, request, which):
    data_dir = request.getfixturevalue(which)
    bought = {}
    for r in common.cleaned(spark, data_dir).select("customer_id", "stock_code").distinct().collect():
        bought.setdefault(r.customer_id, set()).add(r.stock_code)
    some = {c: codes for c, codes in bought.items() if c % 20 == 0}
    rules = [(r.antecedents, r.consequents, r.lift, r.confidence) for r in baskets.association_rules(spark, data_dir).collect()]
    got = as_dict(baskets.customer_recommendations(spark, data_dir))
    assert {k: v for k, v in got.items() if k[0] in some} == expected(some, rules)


def purchases(late):
    """Made-up invoices: A and B are bought together early on; ``late`` has what customers buy after day 100."""
    rows = []
    for c in range(1, 21):
        codes = ["A", "B"] if c <= 6 else ["A"] if c <= 9 else ["C"]
        rows += [(c, f"{c}", code, START) for code in [*codes, "Z"]]
    rows += [(c, f"late {c}", code, START + timedelta(days=101)) for c, code in late]
    return rows

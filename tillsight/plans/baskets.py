"""Market-basket jobs: descriptions, baskets, itemsets, rules and their reports.

Baskets and the rule table are published once per input; the reports built
on rules (types, labels, recommendations, network, browsing) read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.operators import basket as b_ops
from tillsight.operators import recommend as r_ops
from tillsight.plans import common as C
from tillsight.plans.store import publish, published

BOOTSTRAP_REPLICATES = 20
BOOTSTRAP_MAX_LEN = 3


def product_descriptions(spark, data_dir):
    return published(spark, data_dir, "product_descriptions",
                     lambda: b_ops.product_descriptions(C.cleaned(spark, data_dir)))


def baskets(spark, data_dir):
    return published(spark, data_dir, "baskets", lambda: b_ops.baskets(C.cleaned(spark, data_dir)))


def _n_baskets(spark, data_dir) -> int:
    return baskets(spark, data_dir).count()


def frequent_itemsets(spark, data_dir):
    return published(spark, data_dir, "frequent_itemsets", lambda: b_ops.frequent_itemsets(
        baskets(spark, data_dir), b_ops.DEFAULT_SUPPORT, None, _n_baskets(spark, data_dir)))


def rules(spark, data_dir) -> DataFrame:
    """Rules at the default thresholds, with array sides."""
    return published(spark, data_dir, "rules", lambda: b_ops.association_rules(
        frequent_itemsets(spark, data_dir), _n_baskets(spark, data_dir)))


def association_rules(spark, data_dir):
    return rules(spark, data_dir)


def classify_rules(spark, data_dir):
    return published(spark, data_dir, "rule_types", lambda: b_ops.classify_rules(
        rules(spark, data_dir), product_descriptions(spark, data_dir)))


def label_rules(spark, data_dir):
    return b_ops.label_rules(rules(spark, data_dir), product_descriptions(spark, data_dir))


def recommendations(spark, data_dir):
    return published(spark, data_dir, "product_recommendations", lambda: b_ops.recommendations(
        rules(spark, data_dir), classify_rules(spark, data_dir), product_descriptions(spark, data_dir)))


def market_basket_rules(spark, data_dir):
    """Publish the rules and recommendation tables; report the rules table."""
    table = publish(spark, data_dir, "association_rules",
                    b_ops.rules_table(rules(spark, data_dir), product_descriptions(spark, data_dir)))
    recommendations(spark, data_dir)
    return table


def product_recommendations(spark, data_dir):
    return recommendations(spark, data_dir)


def customer_recommendations(spark, data_dir):
    """Publish the products to suggest to each customer."""
    return publish(spark, data_dir, "customer_recommendations", r_ops.customer_recommendations(
        C.cleaned(spark, data_dir), rules(spark, data_dir), product_descriptions(spark, data_dir)))


def recommendation_backtest(spark, data_dir):
    """Recommendations as they were 90 days before the end, against what customers bought since."""
    cl = C.cleaned(spark, data_dir)
    return r_ops.recommendation_backtest(cl, r_ops.cutoff_before_end(cl, C.CHURN_HORIZON))


def basket_threshold_sensitivity(spark, data_dir):
    return b_ops.threshold_sensitivity(baskets(spark, data_dir))


def _bounded_rules(spark, data_dir) -> DataFrame:
    return published(spark, data_dir, "rules_max3", lambda: b_ops.association_rules(
        b_ops.frequent_itemsets(baskets(spark, data_dir), b_ops.DEFAULT_SUPPORT, BOOTSTRAP_MAX_LEN,
                                _n_baskets(spark, data_dir)), _n_baskets(spark, data_dir)))


def _replicate_rules(spark, data_dir) -> DataFrame:
    return published(spark, data_dir, "bootstrap_rules", lambda: b_ops.bootstrap_rules(
        baskets(spark, data_dir), BOOTSTRAP_REPLICATES, 42, BOOTSTRAP_MAX_LEN))


def basket_bootstrap_stability(spark, data_dir):
    return b_ops.bootstrap_stability(_bounded_rules(spark, data_dir), _replicate_rules(spark, data_dir),
                                     BOOTSTRAP_REPLICATES)


def emergent_rules(spark, data_dir):
    return b_ops.emergent_rules(_bounded_rules(spark, data_dir), _replicate_rules(spark, data_dir), 5,
                                BOOTSTRAP_REPLICATES)


def product_rule_lookup(spark, data_dir):
    return b_ops.product_rules(rules(spark, data_dir), classify_rules(spark, data_dir), product_descriptions(spark, data_dir))


def rule_network_edges(spark, data_dir):
    return b_ops.rule_edges(rules(spark, data_dir), classify_rules(spark, data_dir), 40)


def rule_network(spark, data_dir):
    return b_ops.rule_network(rules(spark, data_dir), 40)


def explore_rules(spark, data_dir):
    return b_ops.explore_rules(rules(spark, data_dir), classify_rules(spark, data_dir))

"""Export of all derived tables to the deployment folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import baskets, briefs, common, customers, sales
from tillsight.plans.store import dataset_namespace, location, path_exists, published_names
from tillsight.session import table_path

# Jobs that together publish every derived table, by the input tables they read.
BUILDERS: dict[tuple[str, ...], list[Callable[[SparkSession, str], DataFrame]]] = {
    ("invoice_lines",): [
        sales.ingest_transactions, common.rfm_scored, common.clv_table, common.customer_table, common.propensity_table,
        sales.churn_snapshot_report, sales.cohort_retention, sales.cohort_revenue, customers.kmeans_segmentation, customers.probabilistic_clv,
        customers.churn_scores, customers.propensity_scores, customers.risk_bands, customers.segment_churn_validation, customers.group_comparison,
        baskets.market_basket_rules, baskets.customer_recommendations, baskets.basket_bootstrap_stability, briefs.evidence_payload],
    ("invoice_lines", "return_links"): [sales.net_sales, sales.kept_purchases],
    ("shop_orders", "shop_order_items", "shop_customers"): [sales.shop_ingest],
    ("evidence_payloads",): [briefs.brief_drafts],
    ("briefs", "evidence_payloads"): [briefs.brief_validation_report],
}
NOT_EXPORTED = ["transactions"]


def build_missing(spark: SparkSession, data_dir: str, builders: dict[tuple[str, ...], Sequence[Callable]]) -> None:
    """Run the jobs whose input tables exist; those that find their tables published only read them."""
    for tables, jobs in builders.items():
        if all(path_exists(spark, f"{data_dir}/{name}.parquet") for name in tables):
            for job in jobs:
                job(spark, data_dir)


def export_tables(spark: SparkSession, data_dir: str, builders: dict[tuple[str, ...], Sequence[Callable]] | None = None) -> DataFrame:
    """Build what is missing, and copy every derived table but the raw transactions to the deployment folder, with row counts."""
    build_missing(spark, data_dir, BUILDERS if builders is None else builders)
    target = f"_deploy/{dataset_namespace(spark, data_dir)}"
    rows = []
    for name in published_names(spark, data_dir):
        if name in NOT_EXPORTED or name.endswith("_model"):
            continue
        copy = table_path(spark, f"{name}/{uuid.uuid4().hex}", target)
        spark.read.parquet(location(spark, data_dir, name)).write.parquet(copy)
        rows.append((name, spark.read.parquet(copy).count(), copy))
    return spark.createDataFrame(rows, "table_name string, rows bigint, location string")

"""Jobs over the invoice lines and marketplace tables: ingest, quality, sales, RFM, cohorts.

Each function takes (spark, data_dir) and returns the report as a DataFrame;
jobs that publish tables write them before returning.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numeric import money_sum
from tillsight.operators import clv as clv_ops
from tillsight.operators import cohort as cohort_ops
from tillsight.operators import deliveries
from tillsight.operators import descriptive as desc_ops
from tillsight.operators import marketplace
from tillsight.operators import quality as q_ops
from tillsight.operators import returns
from tillsight.operators import rfm as rfm_ops
from tillsight.operators import targeting as tgt_ops
from tillsight.plans import common as C
from tillsight.plans.store import publish, published
from tillsight.session import prepare_session
from tillsight.sources.invoices import check_required, clean_transactions, read_invoice_csv, validate_upload

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ ingest

def _publish_transactions(spark: SparkSession, data_dir: str, cleaned: DataFrame, raw_rows: Callable[[], int]) -> DataFrame:
    """Publish transactions, their summary, RFM and the row counts, replacing old ones."""
    tx = publish(spark, data_dir, "transactions", cleaned)
    raw, kept = int(raw_rows()), tx.count()
    log.info("ingest: %s raw rows, %s kept", raw, kept)
    publish(spark, data_dir, "transactions_summary", desc_ops.transactions_summary(tx))
    publish(spark, data_dir, "rfm", rfm_ops.rfm(tx))
    publish(spark, data_dir, "ingest_report", spark.createDataFrame([(raw, kept)], "raw_rows bigint, kept_rows bigint"))
    return tx


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and publish the transactions table with all that belongs to it."""
    raw = C.raw_lines(spark, data_dir)
    check_required(raw)
    # Both counts come from Parquet footers: no extra pass over the lines.
    return _publish_transactions(spark, data_dir, C.cleaned(spark, data_dir), raw.count)


def csv_ingest(spark: SparkSession, csv_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """As ``ingest_transactions``, from a folder of CSV exports with the shop's own headers."""
    prepare_session(spark)
    # The files are counted while they are cleaned, so that they are parsed once.
    seen = Observation()
    raw = read_invoice_csv(spark, csv_dir, encoding=encoding).observe(seen, F.count(F.lit(1)).alias("rows"))
    return _publish_transactions(spark, csv_dir, clean_transactions(raw), lambda: seen.get["rows"])


def validate_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_upload(C.raw_lines(spark, data_dir))


# ----------------------------------------------------------------- quality

SHOP_TABLES = ["shop_orders", "shop_order_items", "shop_customers"]
SHOP_KEYS = [("shop_orders", "order_id"), ("shop_orders", "customer_id"), ("shop_order_items", "order_id"),
             ("shop_order_items", "product_id"), ("shop_order_items", "seller_id"), ("shop_customers", "customer_id"),
             ("shop_customers", "customer_unique_id")]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [q_ops.null_profile(C.input_table(spark, data_dir, t), t) for t in ["invoice_lines", *SHOP_TABLES]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shop_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for t in SHOP_TABLES:
        cols = [c for tt, c in SHOP_KEYS if tt == t]
        part = q_ops.key_profile(C.input_table(spark, data_dir, t), t, cols)
        out = part if out is None else out.unionByName(part)
    return out


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_audit(C.raw_lines(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    def t(name):
        return C.input_table(spark, data_dir, name)

    return (q_ops.join_coverage(t("shop_order_items"), "order_id", t("shop_orders"), "order_id",
                                "shop_order_items.order_id -> shop_orders.order_id")
            .unionByName(q_ops.join_coverage(t("shop_orders"), "customer_id", t("shop_customers"), "customer_id",
                                             "shop_orders.customer_id -> shop_customers.customer_id"))
            .unionByName(q_ops.join_coverage(t("briefs"), "evidence_id", t("evidence_payloads"), "evidence_id",
                                             "briefs.evidence_id -> evidence_payloads.evidence_id")))


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return q_ops.order_lines(C.input_table(spark, data_dir, "shop_order_items"),
                             C.input_table(spark, data_dir, "shop_orders"), "delivered")


def shop_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _delivered(spark, data_dir)
    counts = q_ops.order_line_counts(lines).first()
    log.info("delivered lines: %s orders, %s customers, %s products",
             counts["orders"], counts["customers"], counts["products"])
    return lines


def shop_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return q_ops.basket_sizes(_delivered(spark, data_dir))


def shop_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return q_ops.top_order_products(_delivered(spark, data_dir), 10)


def shop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marketplace's transactions with their summary and RFM, replacing old ones."""
    items = C.input_table(spark, data_dir, "shop_order_items")
    tx = publish(spark, data_dir, "shop_transactions", marketplace.shop_transactions(
        items, C.input_table(spark, data_dir, "shop_orders"), C.input_table(spark, data_dir, "shop_customers")))
    log.info("shop ingest: %s raw items, %s kept", items.count(), tx.count())
    publish(spark, data_dir, "shop_transactions_summary", desc_ops.transactions_summary(tx))
    publish(spark, data_dir, "shop_rfm", rfm_ops.rfm(tx))
    return tx


def late_delivery_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketplace.late_delivery_retention(C.input_table(spark, data_dir, "shop_orders"), C.input_table(spark, data_dir, "shop_customers"))


# ------------------------------------------------------------- descriptive

def eda_summary(spark, data_dir):
    return desc_ops.eda_summary(C.cleaned(spark, data_dir))


def describe_metric(spark, data_dir):
    return desc_ops.describe_metric(C.cleaned(spark, data_dir))


def repeat_customer_rate(spark, data_dir):
    return desc_ops.repeat_customer_rate(C.cleaned(spark, data_dir)).select(
        "customers", "one_time_customers", "repeat_customers", "repeat_customer_pct")


def country_summary(spark, data_dir):
    return desc_ops.country_summary(C.cleaned(spark, data_dir), 10)


def country_line_counts(spark, data_dir):
    return desc_ops.country_line_counts(C.cleaned(spark, data_dir), 10)


def region_summary(spark, data_dir):
    return desc_ops.region_summary(C.cleaned(spark, data_dir), C.HOME_COUNTRY)


def top_products(spark, data_dir):
    return desc_ops.top_products(C.cleaned(spark, data_dir), 20, "revenue")


def top_products_by_invoices(spark, data_dir):
    return desc_ops.top_products(C.cleaned(spark, data_dir), 20, "invoices")


def top_customers(spark, data_dir):
    return desc_ops.top_customers(C.cleaned(spark, data_dir), 10)


def monthly_trend(spark, data_dir):
    return desc_ops.monthly_trend(C.cleaned(spark, data_dir))


def approx_dataset_summary(spark, data_dir):
    return desc_ops.approx_dataset_summary(C.cleaned(spark, data_dir))


def approx_spend_quantiles(spark, data_dir):
    money = C.rfm_table(spark, data_dir).select(F.lit("monetary").alias("metric"), F.col("monetary").alias("value"))
    rate = C.clv_table(spark, data_dir).select(F.lit("annual_order_rate_raw").alias("metric"),
                                               F.col("annual_order_rate_raw").alias("value"))
    return tgt_ops.approx_quantiles(money.unionByName(rate))


def overview_kpis(spark, data_dir):
    return tgt_ops.overview_kpis(C.cleaned(spark, data_dir), C.clv_table(spark, data_dir))


# ----------------------------------------------------------------- returns

def _returned(spark, data_dir):
    return returns.return_lines(C.raw_lines(spark, data_dir), C.input_table(spark, data_dir, "return_links"))


def net_sales(spark, data_dir):
    """Publish gross and net revenue per sales invoice, and report them per month."""
    return returns.net_sales(publish(spark, data_dir, "net_invoices", returns.net_invoices(
        C.cleaned(spark, data_dir), _returned(spark, data_dir))))


def kept_purchases(spark, data_dir):
    """Publish what each customer kept of each invoice and product."""
    return publish(spark, data_dir, "kept_purchases", returns.kept_purchases(C.cleaned(spark, data_dir), _returned(spark, data_dir)))


# --------------------------------------------------------------------- RFM

def rfm(spark, data_dir):
    return C.rfm_table(spark, data_dir)


def rfm_scores(spark, data_dir):
    return C.rfm_scored(spark, data_dir)


def rfm_segment_report(spark, data_dir):
    """Publish the scored table and report each rule segment's size and means."""
    scored = C.rfm_scored(spark, data_dir)
    return rfm_ops.rfm_segment_summary(scored)


def churn_snapshot_report(spark, data_dir):
    """Publish the snapshot churn flags and report count and share per flag."""
    labels = published(spark, data_dir, "churn_labels",
                       lambda: rfm_ops.churn_labels(C.rfm_table(spark, data_dir), C.CHURN_HORIZON))
    return rfm_ops.churn_split(labels)


def segment_migration(spark, data_dir):
    cl = C.cleaned(spark, data_dir)
    cutoff = rfm_ops.cutoff_before_end(cl, C.CHURN_HORIZON, midnight=True)
    since = cl.join(F.broadcast(cutoff), F.col("invoice_date") > F.col("cutoff")).groupBy("customer_id").agg(money_sum(F.col("revenue")).alias("revenue"))
    return rfm_ops.segment_migration(C.cutoff_rule_segments(spark, data_dir), C.rfm_scored(spark, data_dir), since)


def rfm_at_cutoff(spark, data_dir):
    return C.rfm_cutoff_table(spark, data_dir)


def baseline_clv(spark, data_dir):
    return C.clv_table(spark, data_dir)


def invoice_aov(spark, data_dir):
    return clv_ops.invoice_aov(C.cleaned(spark, data_dir)).select(
        "customer_id", F.col("invoices").cast("bigint"), "avg_order_value")


# ----------------------------------------------------------------- cohorts

def _cohort_base(spark, data_dir):
    return cohort_ops.customer_months(C.cleaned(spark, data_dir))


def cohort_retention(spark, data_dir):
    return published(spark, data_dir, "cohort_retention",
                     lambda: cohort_ops.cohort_retention(None, _cohort_base(spark, data_dir)))


def cohort_revenue(spark, data_dir):
    return published(spark, data_dir, "cohort_revenue",
                     lambda: cohort_ops.cohort_revenue(None, _cohort_base(spark, data_dir)))


def retention_matrix(spark, data_dir):
    return cohort_ops.retention_matrix(cohort_retention(spark, data_dir))


def seasonal_retention(spark, data_dir):
    return cohort_ops.seasonal_retention(cohort_retention(spark, data_dir))


def cohort_curves(spark, data_dir):
    return cohort_ops.cohort_curves(cohort_retention(spark, data_dir), cohort_revenue(spark, data_dir))

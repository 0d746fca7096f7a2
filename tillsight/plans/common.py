"""Inputs and shared derived tables of the report jobs.

Every job takes the Spark session and the folder holding the input tables.
Derived tables that several reports need (RFM, scores, segments, fitted model
outputs) are published once per input and read back by later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import clv as clv_ops
from tillsight.operators import features as feat_ops
from tillsight.operators import rfm as rfm_ops
from tillsight.operators import stats as stat_ops
from tillsight.operators import targeting as tgt_ops
from tillsight.plans.store import published
from tillsight.session import prepare_session
from tillsight.sources.invoices import clean_transactions

HOME_COUNTRY = "United Kingdom"
CHURN_HORIZON = 90
PROPENSITY_HORIZON = 30


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables stored as ``<data_dir>/<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "invoice_lines")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned invoice lines (parsed customer id, kept rows, revenue)."""
    return clean_transactions(raw_lines(spark, data_dir))


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir, "rfm", lambda: rfm_ops.rfm(cleaned(spark, data_dir)))


def rfm_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir, "rfm_scored", lambda: rfm_ops.rfm_scores(rfm_table(spark, data_dir)))


def clv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir, "clv",
                     lambda: clv_ops.baseline_clv(cleaned(spark, data_dir), rfm_table(spark, data_dir)))


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-wide table with the rule segments of the quartile scores."""
    return published(spark, data_dir, "customer_dataset", lambda: stat_ops.customer_dataset(
        rfm_table(spark, data_dir), rfm_scored(spark, data_dir), clv_table(spark, data_dir),
        cleaned(spark, data_dir), HOME_COUNTRY, CHURN_HORIZON))


def churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir, "churn_dataset",
                     lambda: feat_ops.churn_dataset(cleaned(spark, data_dir), CHURN_HORIZON))


def propensity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir, "propensity_dataset",
                     lambda: feat_ops.propensity_dataset(cleaned(spark, data_dir), PROPENSITY_HORIZON))


def rfm_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir, "rfm_at_cutoff",
                     lambda: rfm_ops.rfm_at_cutoff(cleaned(spark, data_dir), CHURN_HORIZON))


def churn_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, score, label): recency / (recency + 90) against the churn label."""
    return tgt_ops.churn_score_standin(churn_table(spark, data_dir))


def purchase_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, score): 1 / (1 + recency_ratio) of the propensity features."""
    return tgt_ops.purchase_score_standin(propensity_table(spark, data_dir))


def cutoff_rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule segments computed on the RFM at the churn cutoff."""
    return published(spark, data_dir, "cutoff_rule_segments",
                     lambda: rfm_ops.rfm_scores(rfm_cutoff_table(spark, data_dir).drop("feature_cutoff_date")))


def nonempty(df: DataFrame) -> bool:
    return df.limit(1).count() > 0

"""Reference SQL (DuckDB dialect) of the reports whose result SQL can state exactly.

The statements live beside the operators they describe; this module only
collects them by report name, composing the ones built on derived tables.
Each runs over the input tables registered as views under their own names.
"""

from __future__ import annotations

from tillsight.operators import (
    basket,
    clv,
    deliveries,
    evaluation,
    features,
    quality,
    rfm,
    stats,
    targeting,
)
from tillsight.sources import invoices


def compose(name: str, base_sql: str, sql: str) -> str:
    """``sql`` (starting with WITH) over a derived relation ``name`` defined by ``base_sql``."""
    body = sql.strip()
    head = f"WITH {name} AS ({base_sql})"
    if body[:4].upper() == "WITH":
        return head + ", " + body[4:]
    return head + " " + body


CUSTOMER_DATASET_SQL = (
    "WITH s AS (SELECT * FROM (" + rfm.RFM_SCORES_SQL + ") s0), "
    "c AS (SELECT * FROM (" + clv.BASELINE_CLV_SQL + ") c0), "
    "l AS (" + invoices.CLEANED_LINES_SQL + "), "
    """reg AS (SELECT customer_id, count(*) FILTER (WHERE country = 'United Kingdom') AS h,
                  count(*) FILTER (WHERE country IS NOT NULL AND country <> 'United Kingdom') AS o
           FROM l GROUP BY customer_id)
SELECT s.customer_id, s.recency_days, s.frequency, s.monetary, s.segment, c.clv_estimate,
       CASE WHEN coalesce(h, 0) >= coalesce(o, 0) THEN 'UK' ELSE 'Non-UK' END AS region,
       CAST(s.recency_days > 90 AS INTEGER) AS churned_snapshot
FROM s LEFT JOIN c USING (customer_id) LEFT JOIN reg USING (customer_id)
""")

CHURN_STANDIN_SQL = ("SELECT customer_id, recency_days / (recency_days + 90.0) AS score, churned AS label "
                     "FROM (" + features.CHURN_DATASET_SQL + ") cd")


PURCHASE_STANDIN_SQL = ("SELECT customer_id, 1.0 / (1.0 + recency_ratio) AS score FROM ("
                        + features.PROPENSITY_DATASET_SQL + ") pd")


def _with_customers_and_scores(sql: str) -> str:
    return ("WITH customer_dataset AS (" + CUSTOMER_DATASET_SQL + "), scores AS (" + PURCHASE_STANDIN_SQL + ")"
            + sql)


RISK_BANDS_SQL = ("WITH cutoff_rfm AS (" + rfm.RFM_AT_CUTOFF_SQL + "), churn AS (" + features.CHURN_DATASET_SQL + ")"
                  + targeting.RISK_BANDS_SQL)


RFM_FEATURES_SQL = ("WITH s AS (" + rfm.RFM_SQL + "), l AS (SELECT customer_id, ln(1 + recency_days) AS rl, "
                    "ln(1 + frequency) AS fl, ln(1 + monetary) AS ml FROM s), "
                    "st AS (SELECT avg(rl) ra, stddev_pop(rl) rs, avg(fl) fa, stddev_pop(fl) fs, avg(ml) ma, "
                    "stddev_pop(ml) ms FROM l) "
                    "SELECT customer_id, rl AS recency_log, fl AS frequency_log, ml AS monetary_log, "
                    "CASE WHEN rs > 0 THEN (rl - ra) / rs ELSE 0 END AS recency_z, "
                    "CASE WHEN fs > 0 THEN (fl - fa) / fs ELSE 0 END AS frequency_z, "
                    "CASE WHEN ms > 0 THEN (ml - ma) / ms ELSE 0 END AS monetary_z FROM l, st")

SEGMENT_PROFILES_SQL = ("WITH s AS (" + rfm.RFM_SCORES_SQL + ") SELECT CAST(m_score - 1 AS INTEGER) AS cluster, "
                        "count(*) AS customers, round_even(avg(recency_days), 2) AS recency_days, "
                        "round_even(avg(frequency), 2) AS frequency, round_even(avg(monetary), 2) AS monetary "
                        "FROM s GROUP BY 1")

INDEPENDENCE_CHECK_SQL = ("WITH w AS (" + clv.WEEKLY_SUMMARY_SQL + "), r AS (SELECT * FROM w WHERE frequency >= 1), "
                          "c AS (SELECT count(*) n, corr(frequency, monetary_value) pr, stddev_samp(frequency) sf, "
                          "stddev_samp(monetary_value) sm FROM r) "
                          "SELECT n, CASE WHEN n >= 2 AND sf > 0 AND sm > 0 THEN pr END AS pearson_r, "
                          "coalesce(CASE WHEN n >= 2 AND sf > 0 AND sm > 0 THEN abs(pr) < 0.10 END, false) AS passed "
                          "FROM c")


def reference_sql() -> dict[str, str]:
    return {
        "validate_upload": invoices.VALIDATE_UPLOAD_SQL,
        "rfm": rfm.RFM_SQL,
        "rfm_scores": rfm.RFM_SCORES_SQL,
        "rfm_segment_report": rfm.RFM_SEGMENT_REPORT_SQL,
        "churn_snapshot_report": rfm.CHURN_SNAPSHOT_REPORT_SQL,
        "rfm_at_cutoff": rfm.RFM_AT_CUTOFF_SQL,
        "shop_delivered_lines": quality.SHOP_DELIVERED_LINES_SQL,
        "shop_top_products": quality.SHOP_TOP_PRODUCTS_SQL,
        "shop_basket_sizes": quality.SHOP_BASKET_SIZES_SQL,
        "shop_key_profile": quality.SHOP_KEY_PROFILE_SQL,
        "null_profile": quality.NULL_PROFILE_SQL,
        "join_coverage": quality.JOIN_COVERAGE_SQL,
        "churn_dataset": features.CHURN_DATASET_SQL,
        "purchase_gaps": features.PURCHASE_GAPS_SQL,
        "propensity_dataset": features.PROPENSITY_DATASET_SQL,
        "invoice_aov": clv.INVOICE_AOV_SQL,
        "baseline_clv": clv.BASELINE_CLV_SQL,
        "weekly_summary": clv.WEEKLY_SUMMARY_SQL,
        "customer_dataset": CUSTOMER_DATASET_SQL,
        "segment_summary": compose("customer_dataset", CUSTOMER_DATASET_SQL, stats.SEGMENT_SUMMARY_SQL),
        "box_stats": compose("customer_dataset", CUSTOMER_DATASET_SQL, targeting.BOX_STATS_SQL),
        "normalized_profile": compose("customer_dataset", CUSTOMER_DATASET_SQL, targeting.NORMALIZED_PROFILE_SQL),
        "trim_outliers": compose("clv", clv.BASELINE_CLV_SQL, targeting.TRIM_OUTLIERS_SQL),
        "score_histogram": compose("scored", CHURN_STANDIN_SQL, targeting.SCORE_HISTOGRAM_SQL),
        "product_descriptions": "WITH cl AS (" + invoices.CLEANED_LINES_SQL + ")" + basket.PRODUCT_DESCRIPTIONS_SQL,
        "baskets": "WITH cl AS (" + invoices.CLEANED_LINES_SQL + ")" + basket.BASKETS_SQL,
        "operating_points": compose("scored", CHURN_STANDIN_SQL, evaluation.OPERATING_POINTS_SQL),
        "classification_report": compose("scored", CHURN_STANDIN_SQL, evaluation.CLASSIFICATION_REPORT_SQL),
        "cohens_d": compose("customer_dataset", CUSTOMER_DATASET_SQL, stats.COHENS_D_SQL),
        "overview_kpis": ("WITH l AS (" + invoices.CLEANED_LINES_SQL + "), clv AS (" + clv.BASELINE_CLV_SQL + ")"
                          + targeting.OVERVIEW_KPIS_SQL),
        "segment_value": _with_customers_and_scores(targeting.SEGMENT_VALUE_SQL),
        "score_deciles": _with_customers_and_scores(targeting.SCORE_DECILES_SQL),
        "contact_list": _with_customers_and_scores(targeting.CONTACT_LIST_SQL),
        "rfm_features": RFM_FEATURES_SQL,
        "segment_profiles": SEGMENT_PROFILES_SQL,
        "independence_check": INDEPENDENCE_CHECK_SQL,
        "risk_bands": RISK_BANDS_SQL,
        "review_list": compose("banded", RISK_BANDS_SQL, targeting.REVIEW_LIST_SQL),
        "campaign_plan": _with_customers_and_scores(targeting.CAMPAIGN_PLAN_SQL),
        "roc_curve": compose("scored", CHURN_STANDIN_SQL, evaluation.ROC_CURVE_SQL),
        "roc_auc": compose("scored", CHURN_STANDIN_SQL, evaluation.ROC_AUC_SQL),
        "pr_curve": compose("scored", CHURN_STANDIN_SQL, evaluation.PR_CURVE_SQL),
        "gain_curve": compose("scored", CHURN_STANDIN_SQL, evaluation.GAIN_CURVE_SQL),
        "segment_migration": rfm.SEGMENT_MIGRATION_SQL,
        "segment_region_value": _with_customers_and_scores(targeting.REGION_VALUE_SQL),
        "segment_risk_summary": compose("banded", RISK_BANDS_SQL, targeting.RISK_SUMMARY_SQL),
        "delivery_audit": deliveries.DELIVERY_AUDIT_SQL,
        "gain_lift": compose("scored", CHURN_STANDIN_SQL, evaluation.GAIN_LIFT_SQL),
    }

"""Jobs over customers: segments, lifetime value, tests, models, scores and targeting.

Each function takes (spark, data_dir) and returns a DataFrame. Fitted-model
outputs (segments, churn and purchase scores) are published once per input
and shared by the reports built on them.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import attribution as shap_ops
from tillsight.operators import clv as clv_ops
from tillsight.operators import evaluation as ev_ops
from tillsight.operators import features as feat_ops
from tillsight.operators import models as model_ops
from tillsight.operators import segmentation as seg_ops
from tillsight.operators import stats as stat_ops
from tillsight.operators import targeting as tgt_ops
from tillsight.plans import common as C
from tillsight.plans.store import location, publish, publish_model, published, read_published
from tillsight.session import cut_lineage

log = logging.getLogger(__name__)

KMEANS_RESTARTS = 50


# ---------------------------------------------------------------- segments

def _segment_job(spark, data_dir):
    segments, profiles, metrics, _ = seg_ops.segment_customers(C.rfm_table(spark, data_dir), n_init=KMEANS_RESTARTS)
    publish(spark, data_dir, "segmentation_metrics", metrics)
    publish(spark, data_dir, "segment_profiles", profiles)
    return publish(spark, data_dir, "segments", segments)


def kmeans_segments(spark, data_dir) -> DataFrame:
    got = read_published(spark, data_dir, "segments")
    return got if got is not None else _segment_job(spark, data_dir)


def kmeans_segmentation(spark, data_dir):
    """Fit and name K-Means segments (once per input); report the labelled profile of each cluster."""
    kmeans_segments(spark, data_dir)
    return read_published(spark, data_dir, "segment_profiles")


def rfm_features(spark, data_dir):
    return seg_ops.rfm_features(C.rfm_table(spark, data_dir))


def kmeans_sweep(spark, data_dir):
    kmeans_segments(spark, data_dir)
    return read_published(spark, data_dir, "segmentation_metrics")


def _standin_points(spark, data_dir):
    feats = seg_ops.rfm_features(C.rfm_table(spark, data_dir))
    return feats.join(C.rfm_scored(spark, data_dir).select("customer_id", (F.col("m_score") - 1).alias("cluster")),
                      "customer_id")


def silhouette_score(spark, data_dir):
    return seg_ops.silhouette_exact(_standin_points(spark, data_dir))


def silhouette_approx(spark, data_dir):
    return seg_ops.silhouette_estimate(_standin_points(spark, data_dir))


def _standin_profiles(spark, data_dir):
    return seg_ops.segment_profiles(C.rfm_scored(spark, data_dir).withColumn("cluster", F.col("m_score") - 1))


def segment_profiles(spark, data_dir):
    return _standin_profiles(spark, data_dir)


def label_segments(spark, data_dir):
    return seg_ops.label_segments(_standin_profiles(spark, data_dir))


def cutoff_segments(spark, data_dir) -> DataFrame:
    def build():
        cut = C.rfm_cutoff_table(spark, data_dir)
        segs, _, _, model = seg_ops.segment_customers(cut.drop("feature_cutoff_date"), n_init=KMEANS_RESTARTS)
        publish(spark, data_dir, "cutoff_segment_centers", model)
        return segs.join(cut.select("customer_id", "feature_cutoff_date"), "customer_id") \
            .withColumn("label_window_days", F.lit(C.CHURN_HORIZON).cast("int"))
    return published(spark, data_dir, "segments_at_cutoff", build)


def cutoff_segment_model(spark, data_dir) -> DataFrame:
    """Centers, names and scale of the segments at the cutoff, to place customers without a new fit."""
    cutoff_segments(spark, data_dir)
    return read_published(spark, data_dir, "cutoff_segment_centers")


def segments_at_cutoff(spark, data_dir):
    return cutoff_segments(spark, data_dir)


# --------------------------------------------------------------------- CLV

def weekly_summary(spark, data_dir):
    return published(spark, data_dir, "weekly_summary", lambda: clv_ops.weekly_summary(C.cleaned(spark, data_dir)))


def independence_check(spark, data_dir):
    return clv_ops.independence_check(weekly_summary(spark, data_dir))


def _fits(spark, data_dir):
    def build():
        s = weekly_summary(spark, data_dir)
        bg = clv_ops.fit_bgnbd(s)
        gg = clv_ops.fit_gamma_gamma(s)
        return spark.createDataFrame(
            [(bg.r, bg.alpha, bg.a, bg.b, bg.n_customers, bg.converged, gg.p, gg.q, gg.v, gg.n_customers,
              gg.converged)],
            "r double, alpha double, a double, b double, n_customers bigint, converged boolean, "
            "p double, q double, v double, gg_customers bigint, gg_converged boolean")
    return published(spark, data_dir, "clv_model_params", build)


def fit_bgnbd(spark, data_dir):
    return _fits(spark, data_dir).select("r", "alpha", "a", "b", "n_customers", "converged")


def fit_gamma_gamma(spark, data_dir):
    return _fits(spark, data_dir).select("p", "q", "v", F.col("gg_customers").alias("n_customers"))


# Fixed parameters of the deterministic prediction report.
FIXED_PARAMS = dict(r=0.8, alpha=12.0, a=1.8, b=4.0, p=6.0, q=4.0, v=15.0)


def bgnbd_predictions(spark, data_dir):
    return clv_ops.bgnbd_predictions(weekly_summary(spark, data_dir), **FIXED_PARAMS)


def alive_histogram(spark, data_dir):
    alive = bgnbd_predictions(spark, data_dir).select("customer_id", "p_alive")
    return ev_ops.probability_histograms(alive.join(C.rfm_scored(spark, data_dir).select("customer_id", "segment"), "customer_id"), "segment", "p_alive")


def probabilistic_clv_table(spark, data_dir):
    def build():
        p = _fits(spark, data_dir).first()
        s = weekly_summary(spark, data_dir)
        pred = clv_ops.bgnbd_predictions(s, p["r"], p["alpha"], p["a"], p["b"], p["p"], p["q"], p["v"])
        return clv_ops.probabilistic_clv(s, pred, C.clv_table(spark, data_dir), kmeans_segments(spark, data_dir))
    return published(spark, data_dir, "clv_bgnbd", build)


def bgnbd_clv(spark, data_dir):
    return probabilistic_clv_table(spark, data_dir)


def probabilistic_clv(spark, data_dir):
    return probabilistic_clv_table(spark, data_dir)


def clv_comparison(spark, data_dir):
    t = probabilistic_clv_table(spark, data_dir)
    overall = clv_ops.clv_comparison(t).withColumn("segment", F.lit(None).cast("string")) \
        .withColumn("scope", F.lit("all"))
    per = clv_ops.clv_comparison(t, "segment").withColumn("scope", F.lit("segment"))
    return overall.unionByName(per).orderBy("scope", "segment")


def clv_holdout(spark, data_dir):
    return clv_ops.clv_holdout(C.cleaned(spark, data_dir), 6)


# ------------------------------------------------------------------ groups

def customer_dataset(spark, data_dir):
    return C.customer_table(spark, data_dir)


def _uk(spark, data_dir, fn):
    return fn(C.customer_table(spark, data_dir), "region", "UK", "Non-UK")


def welch_test(spark, data_dir):
    return _uk(spark, data_dir, stat_ops.welch_test)


def mann_whitney(spark, data_dir):
    return _uk(spark, data_dir, stat_ops.mann_whitney)


def cohens_d(spark, data_dir):
    return _uk(spark, data_dir, stat_ops.cohens_d)


def chi_square_tests(spark, data_dir):
    d = C.customer_table(spark, data_dir)
    return stat_ops.chi_square(d, "region", "churned_snapshot", "region").unionByName(
        stat_ops.chi_square(d, "segment", "churned_snapshot", "segment"))


def kruskal_wallis(spark, data_dir):
    return stat_ops.kruskal_wallis(C.customer_table(spark, data_dir), "segment", "monetary")


def segment_summary(spark, data_dir):
    return stat_ops.segment_summary(C.customer_table(spark, data_dir))


def kmeans_customer_table(spark, data_dir):
    return published(spark, data_dir, "customer_dataset_kmeans", lambda: stat_ops.customer_dataset(
        C.rfm_table(spark, data_dir), kmeans_segments(spark, data_dir), C.clv_table(spark, data_dir),
        C.cleaned(spark, data_dir), C.HOME_COUNTRY, C.CHURN_HORIZON))


def group_comparison(spark, data_dir):
    """Home vs rest and best vs worst K-Means segment tests, published as the results table."""
    return published(spark, data_dir, "group_comparison_results",
                     lambda: stat_ops.group_comparison(kmeans_customer_table(spark, data_dir)))


# ------------------------------------------------------------------ models

def churn_dataset(spark, data_dir):
    return C.churn_table(spark, data_dir)


def propensity_dataset(spark, data_dir):
    return C.propensity_table(spark, data_dir)


def purchase_gaps(spark, data_dir):
    return feat_ops.purchase_gaps(C.cleaned(spark, data_dir), C.PROPENSITY_HORIZON)


def stratified_split(spark, data_dir):
    return feat_ops.stratified_split(C.churn_table(spark, data_dir))


def _churn_job(spark, data_dir):
    ds = C.churn_table(spark, data_dir)
    models = model_ops.train_churn_models(ds)
    scores = publish(spark, data_dir, "churn_scores", model_ops.churn_scores(ds, models))
    publish_model(spark, data_dir, "churn_tree_model", models.tree)
    test = scores.filter(F.col("is_test_set") == 1)
    metrics = []
    for name, col in (("boosted_trees", "predicted_churn_probability"),
                      ("logistic", "baseline_logistic_churn_probability")):
        s = test.select(F.col(col).alias("score"), F.col("actual_churn_label").alias("label"))
        auc = ev_ops.auc_value(s)
        rep = ev_ops.classification_report(s, 0.5, strict=True).withColumn("model", F.lit(name)) \
            .withColumn("holdout_auc", F.lit(auc).cast("double"))
        metrics.append(rep)
        log.info("churn %s holdout AUC %s", name, auc)
    publish(spark, data_dir, "churn_model_metrics", metrics[0].unionByName(metrics[1]))
    return scores


def churn_scores(spark, data_dir) -> DataFrame:
    got = read_published(spark, data_dir, "churn_scores")
    return got if got is not None else _churn_job(spark, data_dir)


def churn_model_scores(spark, data_dir):
    return _churn_job(spark, data_dir)


def feature_importance(spark, data_dir):
    if location(spark, data_dir, "churn_tree_model") is None:
        _churn_job(spark, data_dir)
    path = location(spark, data_dir, "churn_tree_model")
    return model_ops.feature_importance(PipelineModel.load(path), model_ops.CHURN_FEATURES)


def _propensity_job(spark, data_dir):
    ds = C.propensity_table(spark, data_dir)
    pm = model_ops.train_propensity(ds)
    publish(spark, data_dir, "propensity_tuning", pm.tuning)
    publish_model(spark, data_dir, "propensity_tree_model", pm.tree)
    full = publish(spark, data_dir, "propensity_scores_full", pm.scored)
    test = full.filter(F.col("is_test") == 1).select(F.col("propensity_score").alias("score"),
                                                     F.col("will_purchase").alias("label"), "customer_id")
    log.info("propensity holdout AUC %s", ev_ops.auc_value(test))
    publish(spark, data_dir, "propensity_gain", ev_ops.gain_lift(test))
    publish(spark, data_dir, "propensity_operating_points", ev_ops.operating_points(test))
    publish(spark, data_dir, "propensity_feature_importance",
            model_ops.feature_importance(pm.tree, model_ops.PROPENSITY_FEATURES))
    return publish(spark, data_dir, "propensity_scores", full.select("customer_id", "propensity_score"))


def propensity_scores(spark, data_dir) -> DataFrame:
    got = read_published(spark, data_dir, "propensity_scores")
    return got if got is not None else _propensity_job(spark, data_dir)


def propensity_model_scores(spark, data_dir):
    return _propensity_job(spark, data_dir)


def propensity_tuning(spark, data_dir):
    propensity_scores(spark, data_dir)
    return read_published(spark, data_dir, "propensity_tuning")


def feature_attribution(spark, data_dir):
    if location(spark, data_dir, "propensity_tree_model") is None:
        _propensity_job(spark, data_dir)
    path = location(spark, data_dir, "propensity_tree_model")
    model = PipelineModel.load(path)
    return shap_ops.feature_attribution(spark, model, C.propensity_table(spark, data_dir),
                                        model_ops.PROPENSITY_FEATURES)


# ------------------------------------------------------ score evaluation

def roc_curve(spark, data_dir):
    return ev_ops.roc_curve(C.churn_standin(spark, data_dir))


def roc_auc(spark, data_dir):
    return ev_ops.roc_auc(C.churn_standin(spark, data_dir))


def classification_report(spark, data_dir):
    return ev_ops.classification_report(C.churn_standin(spark, data_dir), 0.5, strict=True)


def gain_lift(spark, data_dir):
    return ev_ops.gain_lift(C.churn_standin(spark, data_dir))


def gain_curve(spark, data_dir):
    return ev_ops.gain_curve(C.churn_standin(spark, data_dir))


def pr_curve(spark, data_dir):
    return ev_ops.pr_curve(C.churn_standin(spark, data_dir))


def operating_points(spark, data_dir):
    return ev_ops.operating_points(C.churn_standin(spark, data_dir))


def score_histogram(spark, data_dir):
    return ev_ops.histogram(C.churn_standin(spark, data_dir), "score", 40)


def score_deciles(spark, data_dir):
    return ev_ops.rank_deciles(C.purchase_standin(spark, data_dir))


# --------------------------------------------------------------- targeting

def segment_value(spark, data_dir):
    return tgt_ops.segment_value(C.customer_table(spark, data_dir), C.purchase_standin(spark, data_dir))


def segment_region_value(spark, data_dir):
    return tgt_ops.region_value(C.customer_table(spark, data_dir), C.purchase_standin(spark, data_dir))


def campaign_plan(spark, data_dir):
    return tgt_ops.campaign_plan(C.purchase_standin(spark, data_dir), C.customer_table(spark, data_dir))


def contact_list(spark, data_dir):
    return tgt_ops.contact_list(C.purchase_standin(spark, data_dir), C.customer_table(spark, data_dir), 50)


def risk_bands(spark, data_dir):
    return tgt_ops.risk_bands(C.churn_table(spark, data_dir), C.cutoff_rule_segments(spark, data_dir))


def segment_risk_summary(spark, data_dir):
    """Churn and high-risk customers per cutoff segment; the log has their number over all customers."""
    summary = cut_lineage(tgt_ops.risk_summary(risk_bands(spark, data_dir)))
    log.info("high-risk customers: %s", summary.agg(F.sum("high_risk")).first()[0])
    return summary.where("segment is not null")


def review_list(spark, data_dir):
    return tgt_ops.review_list(risk_bands(spark, data_dir), ("High", "Medium"), None, 100)


def box_stats(spark, data_dir):
    return tgt_ops.box_stats(C.customer_table(spark, data_dir), "monetary", "segment")


def normalized_profile(spark, data_dir):
    return tgt_ops.normalized_profile(C.customer_table(spark, data_dir), stat_ops.METRICS, "segment")


def sample_customers(spark, data_dir):
    return tgt_ops.sample_customers(C.rfm_table(spark, data_dir), 2000, 42)


def trim_outliers(spark, data_dir):
    return tgt_ops.trim_outliers(C.clv_table(spark, data_dir), "clv_estimate", 0.98)


# ------------------------------------------------------ churn validation

def segment_churn_summary(spark, data_dir):
    from tillsight.operators.evidence import segment_churn_summary as summary
    return published(spark, data_dir, "segment_churn_summary",
                     lambda: summary(cutoff_segments(spark, data_dir), churn_scores(spark, data_dir)))


def segment_churn_tests(spark, data_dir):
    """Chi-square of actual churn and Kruskal-Wallis of predicted churn across cutoff segments."""
    segs = cutoff_segments(spark, data_dir)
    j = segs.select("customer_id", "segment", "feature_cutoff_date", "label_window_days").join(
        churn_scores(spark, data_dir).select("customer_id", "actual_churn_label", "predicted_churn_probability",
                                             "is_test_set"), "customer_id")
    held = j.filter(F.col("is_test_set") == 1)
    scope, rows = ("heldout_test", held) if C.nonempty(held) else ("all_scored", j)
    meta = segs.select("feature_cutoff_date", "label_window_days").limit(1)
    chi = stat_ops.chi_square(rows, "segment", "actual_churn_label", "segment").select(
        F.lit("segment_vs_actual_churn").alias("comparison"), F.lit("actual_churn_label").alias("metric"),
        F.lit("chi_square").alias("test_type"), "statistic", "p_value", F.lit("cramers_v").alias("effect_size_name"),
        F.col("cramers_v").alias("effect_size"), "degrees_of_freedom")
    kw = stat_ops.kruskal_wallis(rows, "segment", "predicted_churn_probability").select(
        F.lit("segment_vs_predicted_churn").alias("comparison"), F.lit("predicted_churn_probability").alias("metric"),
        F.lit("kruskal_wallis").alias("test_type"), "statistic", "p_value",
        F.lit("epsilon_squared").alias("effect_size_name"), "effect_size", "degrees_of_freedom")
    return chi.unionByName(kw).withColumn("validation_scope", F.lit(scope)).crossJoin(meta)


def segment_churn_validation(spark, data_dir):
    """Publish the cutoff-segment churn summary and tests; report the tests."""
    segment_churn_summary(spark, data_dir)
    return publish(spark, data_dir, "segment_churn_v2_results", segment_churn_tests(spark, data_dir))


def now_text() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")

"""Customer lifetime value: a baseline formula and the BG/NBD + Gamma-Gamma models.

Baseline CLV multiplies order value, a capped annual order rate and a recency
decay. The probabilistic models work on weekly purchase summaries: BG/NBD
(Fader, Hardie and Lee 2005) for repeat active weeks and dropout, Gamma-Gamma
(Fader and Hardie 2013) for spend per active week.

Fitting stays distributed: customers are compressed into weighted
(x, t_x, T) cells for BG/NBD, and every evaluation of a likelihood and its
analytic gradient is one Spark job over the cells or customers (numpy inside
each partition, one partial row per partition). The driver only steps the
three or four parameters with BFGS.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.numeric import elapsed_days, money_sum, round_half_even
from tillsight.functions.optimize import bfgs
from tillsight.functions.ordering import exact_quantiles
from tillsight.functions.special import bgnbd_tail_udf, digamma_np, lgamma_np
from tillsight.operators.rfm import customer_summary, latest_from_summary, rfm
from tillsight.session import cut_lineage
from tillsight.sources.invoices import CLEANED_LINES_SQL

DAYS_PER_YEAR = 365.25
HORIZON_WEEKS = 365.0 / 7.0


# ---------------------------------------------------------------- baseline

def baseline_clv(cl: DataFrame, rfm_df: DataFrame | None = None, min_days: int = 90,
                 cap_quantile: float = 0.95) -> DataFrame:
    """Order value x capped annual order rate x recency decay, per customer."""
    r = rfm_df if rfm_df is not None else rfm(cl)
    summary = customer_summary(cl).persist(StorageLevel.MEMORY_AND_DISK)
    first = summary.select("customer_id", "first_time")
    latest = latest_from_summary(summary)
    base = (r.join(first, "customer_id").crossJoin(F.broadcast(latest))
            .withColumn("avg_order_value", F.col("monetary") / F.greatest(F.col("frequency"), F.lit(1)))
            .withColumn("observed_days", F.greatest(elapsed_days(F.col("first_time"), F.col("max_t")), F.lit(min_days)))
            .withColumn("annual_order_rate_raw", F.col("frequency") / (F.col("observed_days") / DAYS_PER_YEAR)))
    cap = exact_quantiles(base, "annual_order_rate_raw", [cap_quantile]).select(F.col("quantile").alias("__cap"))
    out = (base.crossJoin(F.broadcast(cap))
           .withColumn("annual_order_rate", F.least(F.col("annual_order_rate_raw"), F.col("__cap")))
           .withColumn("recency_weight", F.exp(-F.col("recency_days") / DAYS_PER_YEAR)))
    clv = F.col("avg_order_value") * F.col("annual_order_rate") * F.col("recency_weight")
    return out.select(
        "customer_id",
        round_half_even(F.col("avg_order_value"), 4).alias("avg_order_value"),
        round_half_even(F.col("annual_order_rate_raw"), 4).alias("annual_order_rate_raw"),
        round_half_even(F.col("annual_order_rate"), 4).alias("annual_order_rate"),
        F.col("observed_days").cast("bigint"),
        round_half_even(F.col("recency_weight"), 4).alias("recency_weight"),
        F.col("frequency").cast("bigint"),
        round_half_even(F.col("monetary"), 4).alias("monetary"),
        round_half_even(clv, 2).alias("clv_estimate"),
    )


def invoice_aov(cl: DataFrame) -> DataFrame:
    """Invoices and mean invoice total per customer."""
    per_invoice = cl.groupBy("customer_id", "invoice").agg(money_sum(F.col("revenue")).alias("total"))
    return per_invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.avg("total").alias("avg_order_value"))


# ---------------------------------------------------------- weekly summary

def weekly_summary(cl: DataFrame, end: DataFrame | None = None) -> DataFrame:
    """frequency, recency, T (weeks) and monetary_value per customer.

    Weeks start on Monday. ``end`` is a one-row frame with column ``end``
    (a timestamp); by default the latest invoice time of ``cl``.
    """
    end_df = end if end is not None else cl.agg(F.max("invoice_date").alias("end"))
    weekly = (cl.withColumn("week", F.to_date(F.date_trunc("week", F.col("invoice_date"))))
              .groupBy("customer_id", "week").agg(money_sum(F.col("revenue")).alias("week_revenue")))
    per = weekly.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.sum("week_revenue").alias("total_revenue"),
        F.min_by("week_revenue", "week").alias("first_week_revenue"))
    aov = invoice_aov(cl).select("customer_id", "avg_order_value")
    end_week = end_df.select(F.to_date(F.date_trunc("week", F.col("end"))).alias("end_week"))
    out = per.join(aov, "customer_id").crossJoin(F.broadcast(end_week))
    freq = F.col("weeks") - 1
    return out.select(
        "customer_id",
        freq.cast("double").alias("frequency"),
        (F.datediff("last_week", "first_week") / 7).cast("double").alias("recency"),
        (F.datediff("end_week", "first_week") / 7).cast("double").alias("T"),
        F.when(freq > 0, (F.col("total_revenue") - F.col("first_week_revenue")) / freq)
        .otherwise(F.col("avg_order_value")).alias("monetary_value"),
    )


def independence_check(summary: DataFrame, limit: float = 0.10) -> DataFrame:
    """Pearson r of frequency and spend over repeat buyers; passes if |r| < limit."""
    rep = summary.filter(F.col("frequency") >= 1)
    agg = rep.agg(F.count(F.lit(1)).alias("n"), F.corr("frequency", "monetary_value").alias("r"),
                  F.stddev_samp("frequency").alias("sf"), F.stddev_samp("monetary_value").alias("sm"))
    r = F.when((F.col("n") >= 2) & (F.col("sf") > 0) & (F.col("sm") > 0), F.col("r"))
    return agg.select(F.col("n").cast("bigint"), r.alias("pearson_r"),
                      F.coalesce(F.abs(r) < limit, F.lit(False)).alias("passed"))


# ------------------------------------------------------------------ fitting

def _objective(df: DataFrame, local_fn, n_params: int):
    """Build fun_grad(theta) running one Spark job: sums of (loss, grad..., weight)."""
    names = ["loss"] + [f"g{i}" for i in range(n_params)] + ["w"]
    schema = T.StructType([T.StructField(n, T.DoubleType(), False) for n in names])

    def fun_grad(theta: np.ndarray):
        th = np.array(theta, dtype="float64")

        def partials(batches):
            acc = np.zeros(len(names))
            for pdf in batches:
                if len(pdf):
                    acc += local_fn(pdf, th)
            yield pd.DataFrame([acc], columns=names)

        row = df.mapInPandas(partials, schema).agg(*[F.sum(n).alias(n) for n in names]).collect()[0]
        w = row["w"] or 1.0
        return float(row["loss"]) / w, np.array([row[f"g{i}"] for i in range(n_params)]) / w

    return fun_grad


def _bgnbd_local(pdf: pd.DataFrame, theta: np.ndarray) -> np.ndarray:
    """Weighted -log L and its gradient in log-parameters for a batch of cells."""
    r, alpha, a, b = np.exp(theta)
    x = pdf["x"].to_numpy("float64")
    tx = pdf["t_x"].to_numpy("float64")
    tt = pdf["T"].to_numpy("float64")
    w = pdf["w"].to_numpy("float64")
    d = lgamma_np(b + x) - lgamma_np(b) - lgamma_np(a + b + x) + lgamma_np(a + b)
    a1 = lgamma_np(r + x) - lgamma_np(r) + r * np.log(alpha)
    t1 = d + a1 - (r + x) * np.log(alpha + tt)
    pos = x > 0
    xm1 = np.where(pos, x - 1.0, 0.0)
    t2 = np.where(pos, np.log(a) - np.log(b + xm1) + d + a1 - (r + x) * np.log(alpha + tx), -np.inf)
    hi = np.maximum(t1, t2)
    ll = hi + np.log(np.exp(t1 - hi) + np.exp(t2 - hi))
    share = np.where(pos, np.exp(t2 - ll), 0.0)
    psi_rx, psi_r = digamma_np(r + x), digamma_np(r)
    psi_abx, psi_ab = digamma_np(a + b + x), digamma_np(a + b)
    psi_bx, psi_b = digamma_np(b + x), digamma_np(b)
    d1 = np.stack([
        psi_rx - psi_r + np.log(alpha) - np.log(alpha + tt),
        r / alpha - (r + x) / (alpha + tt),
        -psi_abx + psi_ab,
        psi_bx - psi_b - psi_abx + psi_ab])
    d2 = np.stack([
        psi_rx - psi_r + np.log(alpha) - np.log(alpha + tx),
        r / alpha - (r + x) / (alpha + tx),
        1.0 / a - psi_abx + psi_ab,
        -1.0 / (b + xm1) + psi_bx - psi_b - psi_abx + psi_ab])
    dll = (1.0 - share) * d1 + share * d2
    params = np.array([r, alpha, a, b])
    grad = -(dll * w).sum(axis=1) * params
    return np.concatenate([[-(ll * w).sum()], grad, [w.sum()]])


@dataclass
class BgNbdParams:
    r: float
    alpha: float
    a: float
    b: float
    n_customers: int
    converged: bool
    loss: float


def fit_bgnbd(summary: DataFrame, penalizer: float = 0.001, max_iter: int = 200) -> BgNbdParams:
    """Penalised maximum likelihood of r, alpha, a, b (times scaled by max T)."""
    cells = (summary.groupBy("frequency", "recency", "T").agg(F.count(F.lit(1)).cast("double").alias("w"))
             .select(F.col("frequency").alias("x"), F.col("recency").alias("t_x"), "T", "w"))
    stats = summary.agg(F.max("T").alias("s"), F.count(F.lit(1)).alias("n")).collect()[0]
    scale = float(stats["s"] or 1.0) or 1.0
    n = int(stats["n"])
    scaled = cut_lineage(cells.select("x", (F.col("t_x") / scale).alias("t_x"), (F.col("T") / scale).alias("T"), "w"))
    data_fg = _objective(scaled, _bgnbd_local, 4)

    def fun_grad(theta):
        f, g = data_fg(theta)
        p = np.exp(theta)
        return f + penalizer * float(p @ p), g + 2.0 * penalizer * p * p

    res = bfgs(fun_grad, np.zeros(4), max_iter=max_iter)
    r, alpha, a, b = np.exp(res.x)
    return BgNbdParams(float(r), float(alpha) * scale, float(a), float(b), n, res.converged, res.loss)


def _gg_local(pdf: pd.DataFrame, theta: np.ndarray) -> np.ndarray:
    """-log L of Gamma-Gamma and its gradient in log-parameters for a batch."""
    p, q, v = np.exp(theta)
    x = pdf["x"].to_numpy("float64")
    m = pdf["m"].to_numpy("float64")
    px = p * x
    ll = (lgamma_np(px + q) - lgamma_np(px) - lgamma_np(q) + q * np.log(v) + (px - 1) * np.log(m)
          + px * np.log(x) - (px + q) * np.log(x * m + v))
    psi_pq = digamma_np(px + q)
    dp = x * psi_pq - x * digamma_np(px) + x * np.log(m) + x * np.log(x) - x * np.log(x * m + v)
    dq = psi_pq - digamma_np(q) + np.log(v) - np.log(x * m + v)
    dv = q / v - (px + q) / (x * m + v)
    grad = -np.array([dp.sum() * p, dq.sum() * q, dv.sum() * v])
    return np.concatenate([[-ll.sum()], grad, [float(len(x))]])


@dataclass
class GammaGammaParams:
    p: float
    q: float
    v: float
    n_customers: int
    converged: bool
    loss: float


def fit_gamma_gamma(summary: DataFrame, max_iter: int = 300) -> GammaGammaParams:
    """Maximum likelihood of p, q, v on repeat buyers with positive spend."""
    rows = cut_lineage(summary.filter((F.col("frequency") >= 1) & (F.col("monetary_value") > 0))
                       .select(F.col("frequency").alias("x"), F.col("monetary_value").alias("m")))
    n = rows.count()
    if n == 0:
        return GammaGammaParams(float("nan"), float("nan"), float("nan"), 0, False, float("nan"))
    res = bfgs(_objective(rows, _gg_local, 3), np.zeros(3), max_iter=max_iter)
    p, q, v = np.exp(res.x)
    return GammaGammaParams(float(p), float(q), float(v), n, res.converged, res.loss)


# -------------------------------------------------------------- prediction

def bgnbd_predictions(summary: DataFrame, r: float, alpha: float, a: float, b: float,
                      p: float, q: float, v: float, horizon: float = HORIZON_WEEKS) -> DataFrame:
    """Expected active weeks, P(alive), expected spend per week and CLV per customer."""
    x, tx, tt, m = F.col("frequency"), F.col("recency"), F.col("T"), F.col("monetary_value")
    lit = F.lit
    odds = F.when(x > 0, lit(a) / (lit(b) + x - 1) * F.pow((lit(alpha) + tt) / (lit(alpha) + tx), lit(r) + x)) \
        .otherwise(lit(0.0))
    p_alive = lit(1.0) / (lit(1.0) + odds)
    z = lit(horizon) / (lit(alpha) + tt + lit(horizon))
    tail = bgnbd_tail_udf(lit(r), lit(a), lit(b), x, z)
    expected = p_alive * (lit(a) + lit(b) + x - 1) / (lit(a) - 1) * (lit(1.0) - tail)
    gg = F.when((x >= 1) & (m > 0), lit(p) * (lit(v) + x * m) / (lit(p) * x + lit(q) - 1)).otherwise(m)
    value = F.greatest(gg, lit(0.0))
    scored = summary.select("customer_id", x.alias("x"), p_alive.alias("pa"), expected.alias("ew"), value.alias("ev"))
    return scored.select(
        "customer_id",
        round_half_even(F.col("ew"), 4).alias("expected_weeks_12m"),
        round_half_even(F.col("pa"), 4).alias("p_alive"),
        round_half_even(F.col("ev"), 4).alias("exp_value_per_week"),
        round_half_even(F.col("ew") * F.col("ev"), 2).alias("clv_bgnbd"),
        F.when(F.col("x") >= 1, "yes").otherwise("insufficient").alias("repeat_history"),
    )


def probabilistic_clv(summary: DataFrame, predictions: DataFrame, baseline: DataFrame,
                      segments: DataFrame | None = None) -> DataFrame:
    """Per-customer table of weekly summary, model predictions, baseline CLV and segment."""
    out = (summary.join(predictions, "customer_id")
           .join(baseline.select("customer_id", F.col("clv_estimate").alias("clv_baseline"), "avg_order_value"),
                 "customer_id", "left"))
    if segments is not None:
        out = out.join(segments.select("customer_id", "segment"), "customer_id", "left")
    else:
        out = out.withColumn("segment", F.lit(None).cast("string"))
    return out.select(
        "customer_id", "segment", "frequency", "recency", "T", "monetary_value",
        F.col("expected_weeks_12m").alias("pred_active_purchase_weeks_12m"), "p_alive", "repeat_history",
        F.col("exp_value_per_week").alias("exp_monetary_per_tx"), "clv_bgnbd", "clv_baseline", "avg_order_value")


def clv_comparison(result: DataFrame, by: str | None = None) -> DataFrame:
    """Means and medians of both CLVs, zero counts, P(alive) and no-repeat share."""
    keys = [by] if by else []
    stats = result.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("clv_baseline").alias("mean_clv_baseline"),
        F.avg("clv_bgnbd").alias("mean_clv_bgnbd"),
        F.count_if(F.col("clv_bgnbd") == 0).alias("zero_clv_bgnbd"),
        F.count_if(F.col("clv_baseline") == 0).alias("zero_clv_baseline"),
        F.avg("p_alive").alias("mean_p_alive"),
        F.avg(F.when(F.col("frequency") >= 1, F.col("p_alive"))).alias("mean_p_alive_repeat"),
        F.avg((F.col("frequency") == 0).cast("double")).alias("no_repeat_share"))
    med_b = exact_quantiles(result, "clv_baseline", [0.5], keys).select(*keys, F.col("quantile").alias("median_clv_baseline"))
    med_p = exact_quantiles(result, "clv_bgnbd", [0.5], keys).select(*keys, F.col("quantile").alias("median_clv_bgnbd"))
    if keys:
        return stats.join(med_b, keys, "left").join(med_p, keys, "left")
    return stats.crossJoin(med_b).crossJoin(med_p)


def clv_holdout(cl: DataFrame, months: int = 6, penalizer: float = 0.001) -> DataFrame:
    """Fit BG/NBD before the last ``months``, from midnight on, and compare with actual holdout active weeks."""
    split = cl.agg(F.add_months(F.max("invoice_date"), -months).cast("timestamp_ntz").alias("split"),
                   F.max("invoice_date").alias("max_t"))
    bounds = split.first()
    at = F.lit(str(bounds["split"])).cast("timestamp_ntz")
    calib, hold = cl.filter(F.col("invoice_date") < at), cl.filter(F.col("invoice_date") >= at)
    summary = cut_lineage(weekly_summary(calib, cl.sparkSession.range(1).select(at.alias("end"))))
    params = fit_bgnbd(summary, penalizer)
    horizon = (bounds["max_t"] - bounds["split"]).total_seconds() / (7 * 86400.0)
    pred = bgnbd_predictions(summary, params.r, params.alpha, params.a, params.b, 1.0, 1.0, 1.0, horizon)
    actual = (hold.withColumn("week", F.date_trunc("week", F.col("invoice_date")))
              .groupBy("customer_id").agg(F.count_distinct("week").alias("actual_weeks")))
    joined = (pred.select("customer_id", "expected_weeks_12m").join(actual, "customer_id", "left")
              .withColumn("actual_weeks", F.coalesce(F.col("actual_weeks"), F.lit(0)).cast("double")))
    return joined.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("expected_weeks_12m").alias("mean_predicted_weeks"),
        F.avg("actual_weeks").alias("mean_actual_weeks"),
        F.avg(F.abs(F.col("expected_weeks_12m") - F.col("actual_weeks"))).alias("mae"),
        F.corr("expected_weeks_12m", "actual_weeks").alias("pearson_r"),
    ).select("*", F.lit(horizon).alias("holdout_weeks"), F.lit(params.r).alias("r"),
             F.lit(params.alpha).alias("alpha"), F.lit(params.a).alias("a"), F.lit(params.b).alias("b"),
             F.lit(params.converged).alias("converged"))



# Reference SQL (DuckDB) of the deterministic CLV inputs, over the cleaned lines ``cl``.
_CL = "WITH cl AS (" + CLEANED_LINES_SQL + ")"

INVOICE_AOV_SQL = _CL + """
, inv AS (SELECT customer_id, invoice, CAST(sum(CAST(revenue AS DECIMAL(20,6))) AS DOUBLE) t FROM cl GROUP BY 1, 2)
SELECT customer_id, count(*) AS invoices, avg(t) AS avg_order_value FROM inv GROUP BY 1
"""

BASELINE_CLV_SQL = _CL + """
, r AS (SELECT customer_id,
               CAST(floor(date_diff('second', max(invoice_date), (SELECT max(invoice_date) FROM cl)) / 86400)
                    AS BIGINT) AS recency_days,
               count(DISTINCT invoice) AS frequency,
               CAST(round(sum(CAST(revenue AS DECIMAL(20,6))), 2) AS DOUBLE) AS monetary,
               greatest(CAST(floor(date_diff('second', min(invoice_date), (SELECT max(invoice_date) FROM cl)) / 86400)
                             AS BIGINT), 90) AS observed_days
        FROM cl GROUP BY customer_id),
b AS (SELECT *, monetary / greatest(frequency, 1) AS aov, frequency / (observed_days / 365.25) AS rate_raw FROM r),
cap AS (SELECT quantile_cont(rate_raw, 0.95) AS cap FROM b)
SELECT customer_id, round_even(aov, 4) AS avg_order_value, round_even(rate_raw, 4) AS annual_order_rate_raw,
       round_even(least(rate_raw, (SELECT cap FROM cap)), 4) AS annual_order_rate, observed_days,
       round_even(exp(-recency_days / 365.25), 4) AS recency_weight, frequency, round_even(monetary, 4) AS monetary,
       round_even(aov * least(rate_raw, (SELECT cap FROM cap)) * exp(-recency_days / 365.25), 2) AS clv_estimate
FROM b
"""

WEEKLY_SUMMARY_SQL = _CL + """
, w AS (SELECT customer_id, CAST(date_trunc('week', invoice_date) AS DATE) wk,
               CAST(sum(CAST(revenue AS DECIMAL(20,6))) AS DOUBLE) rev FROM cl GROUP BY 1, 2),
inv AS (SELECT customer_id, invoice, CAST(sum(CAST(revenue AS DECIMAL(20,6))) AS DOUBLE) t FROM cl GROUP BY 1, 2),
aov AS (SELECT customer_id, avg(t) aov FROM inv GROUP BY 1),
e AS (SELECT CAST(date_trunc('week', max(invoice_date)) AS DATE) ew FROM cl),
p AS (SELECT customer_id, count(*) - 1 AS x, min(wk) fw, max(wk) lw, sum(rev) tot, arg_min(rev, wk) first_rev
      FROM w GROUP BY 1)
SELECT customer_id, CAST(x AS DOUBLE) AS frequency, CAST(date_diff('day', fw, lw) / 7 AS DOUBLE) AS recency,
       CAST(date_diff('day', fw, (SELECT ew FROM e)) / 7 AS DOUBLE) AS "T",
       CASE WHEN x > 0 THEN (tot - first_rev) / x ELSE aov END AS monetary_value
FROM p JOIN aov USING (customer_id)
"""

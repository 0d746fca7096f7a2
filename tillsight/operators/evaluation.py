"""Evaluation of a score against a 0/1 label: curves, AUC, reports, gains.

Curves are built from one row per distinct score with its positive and
negative counts, and cumulative counts from the top score down. Counting per
distinct score first means tied scores never pile into one task, and the
ordering pass only sees as many rows as there are distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.ordering import running_totals, value_counts_with_cumulative


def score_counts(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score (descending): counts and cumulative positives/negatives."""
    vc = value_counts_with_cumulative(
        df, score, {"pos": F.col(label).cast("double"), "neg": (1 - F.col(label)).cast("double")},
        descending=True)
    totals = df.filter(F.col(score).isNotNull()).agg(
        F.sum(F.col(label)).cast("double").alias("n_pos_total"), F.sum(1 - F.col(label)).cast("double").alias("n_neg_total"),
        F.count(F.lit(1)).alias("n"))
    return vc.crossJoin(F.broadcast(totals))


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """tp, fp, tpr and fpr at every distinct score threshold (score >= threshold)."""
    c = score_counts(df, score, label)
    return c.select(
        F.col(score).cast("double").alias("threshold"),
        F.col("cum_pos").cast("bigint").alias("tp"), F.col("cum_neg").cast("bigint").alias("fp"),
        F.when((F.col("n_pos_total") > 0) & (F.col("n_neg_total") > 0), F.col("cum_pos") / F.col("n_pos_total")).alias("tpr"),
        F.when((F.col("n_pos_total") > 0) & (F.col("n_neg_total") > 0), F.col("cum_neg") / F.col("n_neg_total")).alias("fpr"),
    ).orderBy(F.col("threshold").desc())


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """n_pos, n_neg and the AUC (ties count one half)."""
    c = score_counts(df, score, label)
    above = F.col("cum_pos") - F.col("pos")
    agg = c.agg(F.sum(F.col("neg") * (above + 0.5 * F.col("pos"))).alias("__s"),
                F.max("n_pos_total").alias("n_pos_total"), F.max("n_neg_total").alias("n_neg_total"))
    totals = df.filter(F.col(score).isNotNull()).agg(
        F.sum(F.col(label)).cast("bigint").alias("n_pos"), F.sum(1 - F.col(label)).cast("bigint").alias("n_neg"))
    return totals.crossJoin(agg).select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("__s") / (F.col("n_pos_total") * F.col("n_neg_total"))).alias("auc"))


def auc_value(df: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """AUC as a driver-side scalar (one row)."""
    return roc_auc(df, score, label).collect()[0]["auc"]


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at every distinct threshold, with the base rate."""
    c = score_counts(df, score, label)
    return c.select(
        F.col(score).cast("double").alias("threshold"),
        (F.col("cum_pos") / F.col("cum_cnt")).alias("precision"),
        F.when(F.col("n_pos_total") > 0, F.col("cum_pos") / F.col("n_pos_total")).alias("recall"),
        (F.col("n_pos_total") / F.col("n")).alias("base_rate"),
    ).orderBy(F.col("threshold").desc())


def classification_report(df: DataFrame, threshold: float = 0.5, score: str = "score",
                          label: str = "label", strict: bool = True) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    pred = (F.col(score) > threshold) if strict else (F.col(score) >= threshold)
    c = df.select(pred.cast("int").alias("p"), F.col(label).cast("int").alias("y")).agg(
        F.count_if((F.col("p") == 1) & (F.col("y") == 1)).alias("tp"),
        F.count_if((F.col("p") == 1) & (F.col("y") == 0)).alias("fp"),
        F.count_if((F.col("p") == 0) & (F.col("y") == 1)).alias("fn"),
        F.count_if((F.col("p") == 0) & (F.col("y") == 0)).alias("tn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    wide = c.select(p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                    p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                    ratio(tp + tn, n).alias("acc"), n.alias("n"))
    w1, w0 = F.col("s1") / F.col("n"), F.col("s0") / F.col("n")
    def row(label, p, r, f, support):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w0 * F.col("p0") + w1 * F.col("p1"), w0 * F.col("r0") + w1 * F.col("r1"),
            w0 * F.col("f0") + w1 * F.col("f1"), F.col("n")),
    )
    return wide.select(F.inline(rows)).select(
        "row_label", F.col("precision").cast("double"), F.col("recall").cast("double"),
        F.col("f1").cast("double"), F.col("support").cast("bigint"))


def ranked_by_score(df: DataFrame, score: str = "score", label: str = "label", key: str = "customer_id") -> DataFrame:
    """Rows with position ``rn`` (score descending, key ascending) and running positives."""
    ranked = running_totals(df.select(key, score, label), [F.col(score).desc(), F.col(key).asc()],
                            {"rn": F.lit(1.0), "cum_pos": F.col(label).cast("double")})
    return ranked.withColumn("rn", F.col("rn").cast("bigint"))


def _at_budgets(df: DataFrame, budgets: Sequence[float], score: str, label: str, key: str, name: str) -> DataFrame:
    spark = df.sparkSession
    totals = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("double").alias("n_pos_total"))
    bud = spark.createDataFrame([(float(b),) for b in budgets], f"{name} double") \
        .crossJoin(totals).withColumn("k", F.floor(F.col("n") * F.col(name)).cast("bigint"))
    ranked = ranked_by_score(df, score, label, key)
    return bud.join(ranked, bud["k"] == ranked["rn"], "left")


def gain_lift(df: DataFrame, pcts: Sequence[float] = (0.1, 0.2, 0.3), score: str = "score",
              label: str = "label", key: str = "customer_id") -> DataFrame:
    """Positives captured in the top floor(n * pct) rows, capture rate and lift."""
    j = _at_budgets(df, pcts, score, label, key, "pct")
    captured = F.coalesce(F.col("cum_pos"), F.lit(0.0))
    rate = F.try_divide(captured, F.col("n_pos_total"))
    return j.select("pct", "k", captured.cast("bigint").alias("captured"), rate.alias("capture_rate"),
                    (rate / F.col("pct")).alias("lift")).orderBy("pct")


def gain_curve(df: DataFrame, score: str = "score", label: str = "label", key: str = "customer_id") -> DataFrame:
    """For every number k of rows contacted, highest scores first: positives captured and their share of all."""
    total = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("double").alias("positives"))
    ranked = ranked_by_score(df, score, label, key).crossJoin(F.broadcast(total))
    return ranked.select(F.col("rn").alias("k"), (F.col("rn") / F.col("n")).alias("pct_population"), F.col("cum_pos").cast("bigint").alias("captured"),
                         F.try_divide("cum_pos", "positives").alias("pct_captured"))


def operating_points(df: DataFrame, budgets: Sequence[float] = (0.10, 0.15, 0.20, 0.25, 0.30),
                     score: str = "score", label: str = "label", key: str = "customer_id") -> DataFrame:
    """Threshold, precision and recall when contacting the top share of rows."""
    j = _at_budgets(df, budgets, score, label, key, "budget")
    captured = F.coalesce(F.col("cum_pos"), F.lit(0.0))
    return j.select(
        "budget", "k",
        F.when(F.col("k") > 0, F.col(score)).cast("double").alias("threshold"),
        F.try_divide(captured, F.col("k").cast("double")).alias("precision"),
        F.try_divide(captured, F.col("n_pos_total")).alias("recall")).orderBy("budget")


def histogram(df: DataFrame, col: str, bins: int = 40) -> DataFrame:
    """Counts and densities in equal-width bins between min and max (last bin closed)."""
    spark = df.sparkSession
    vals = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"), "n")
    width = (F.col("hi") - F.col("lo")) / bins
    binned = (vals.crossJoin(F.broadcast(rng))
              .withColumn("bin", F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins)).cast("int"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(rng)
    out = spine.join(F.broadcast(binned), "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    w = (F.col("hi") - F.col("lo")) / bins
    return out.select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"), (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.col("count").cast("bigint"), (F.col("count") / (F.col("n") * w)).alias("density")).orderBy("bin")


def probability_histograms(df: DataFrame, by: str, col: str, bins: int = 30) -> DataFrame:
    """Per group, counts and densities of a probability with 4 decimals in equal bins between its ends.

    Values are taken as whole ten-thousandths, so that none falls into a wrong bin through rounding.
    """
    whole = df.groupBy(by, F.round(F.col(col) * 10_000).cast("long").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ends = whole.groupBy(by).agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("c").alias("n"))
    apart = F.when(F.col("lo") == F.col("hi"), 5_000).otherwise(0)
    ends = ends.select(by, "n", (F.col("lo") - apart).alias("lo"), (F.col("hi") + apart).alias("hi"))
    counted = whole.join(F.broadcast(ends), by).withColumn("bin", F.least(F.lit(bins), F.expr(f"1 + {bins} * (v - lo) div (hi - lo)")).cast("int")) \
        .groupBy(by, "bin").agg(F.sum("c").alias("count"))
    every = ends.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))).join(counted, [by, "bin"], "left")

    def edge(i):
        return (F.col("lo") + i * (F.col("hi") - F.col("lo")) / bins) / 10_000

    count, lower, upper = F.coalesce("count", F.lit(0)), edge(F.col("bin") - 1), edge(F.col("bin"))
    return every.select(by, "bin", lower.alias("lower"), upper.alias("upper"), count.alias("count"), (count / (F.col("n") * (upper - lower))).alias("density"))


def rank_deciles(df: DataFrame, score: str = "score") -> DataFrame:
    """Buckets by mean rank / n: clip(floor(10 * pct), 1, 10), with size and score range."""
    vc = value_counts_with_cumulative(df, score, {"sum_v": F.col(score).cast("double")})
    n = df.filter(F.col(score).isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    mid = (F.col("cum_cnt") - F.col("cnt")) + (F.col("cnt") + 1) / 2.0
    dec = vc.crossJoin(F.broadcast(n)).withColumn(
        "decile", F.least(F.greatest(F.floor(10 * mid / F.col("n")), F.lit(1)), F.lit(10)).cast("int"))
    return dec.groupBy("decile").agg(
        F.sum("cnt").cast("bigint").alias("customers"),
        (F.sum("sum_v") / F.sum("cnt")).alias("mean_score"),
        F.min(score).cast("double").alias("min_score"), F.max(score).cast("double").alias("max_score"),
    ).orderBy("decile")


# Reference SQL (DuckDB) of the curves, over a table ``scored(customer_id, score, label)``.
ROC_CURVE_SQL = """
WITH v AS (SELECT score, sum(label) pos, sum(1 - label) neg FROM scored GROUP BY score),
t AS (SELECT sum(pos) p, sum(neg) n FROM v),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) tp, sum(neg) OVER (ORDER BY score DESC) fp FROM v)
SELECT score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p > 0 AND n > 0 THEN tp / p END AS tpr, CASE WHEN p > 0 AND n > 0 THEN fp / n END AS fpr
FROM c, t
"""

ROC_AUC_SQL = """
WITH v AS (SELECT score, sum(label) pos, sum(1 - label) neg FROM scored GROUP BY score),
c AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) - pos AS above FROM v)
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (above + 0.5 * pos)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""

PR_CURVE_SQL = """
WITH v AS (SELECT score, sum(label) pos, count(*) cnt FROM scored GROUP BY score),
t AS (SELECT sum(pos) p, sum(cnt) n FROM v),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) cp, sum(cnt) OVER (ORDER BY score DESC) cc FROM v)
SELECT score AS threshold, cp / cc AS precision, CASE WHEN p > 0 THEN cp / p END AS recall, p / n AS base_rate
FROM c, t
"""

GAIN_LIFT_SQL = """
WITH r AS (SELECT label, row_number() OVER (ORDER BY score DESC, customer_id) rn FROM scored),
t AS (SELECT count(*) n, sum(label) p FROM scored),
b AS (SELECT unnest([0.1, 0.2, 0.3]) pct)
SELECT pct, CAST(floor(n * pct) AS BIGINT) AS k,
       CAST((SELECT coalesce(sum(label), 0) FROM r WHERE rn <= floor(n * pct)) AS BIGINT) AS captured,
       (SELECT coalesce(sum(label), 0) FROM r WHERE rn <= floor(n * pct)) / p AS capture_rate,
       (SELECT coalesce(sum(label), 0) FROM r WHERE rn <= floor(n * pct)) / p / pct AS lift
FROM b, t ORDER BY pct
"""

OPERATING_POINTS_SQL = """
WITH r AS (SELECT score, label, row_number() OVER (ORDER BY score DESC, customer_id) rn FROM scored),
t AS (SELECT count(*) n, sum(label) p FROM scored),
b AS (SELECT unnest([0.10, 0.15, 0.20, 0.25, 0.30]) budget)
SELECT budget, CAST(floor(n * budget) AS BIGINT) AS k,
       (SELECT score FROM r WHERE rn = floor(n * budget)) AS threshold,
       (SELECT sum(label) FROM r WHERE rn <= floor(n * budget)) / nullif(floor(n * budget), 0) AS precision,
       coalesce((SELECT sum(label) FROM r WHERE rn <= floor(n * budget)), 0) / p AS recall
FROM b, t ORDER BY budget
"""

CLASSIFICATION_REPORT_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE score > 0.5 AND label = 1) tp, count(*) FILTER (WHERE score > 0.5 AND label = 0) fp,
                  count(*) FILTER (WHERE score <= 0.5 AND label = 1) fn, count(*) FILTER (WHERE score <= 0.5 AND label = 0) tn
           FROM scored),
m AS (SELECT coalesce(tp / nullif(tp + fp, 0), 0) p1, coalesce(tp / nullif(tp + fn, 0), 0) r1,
             coalesce(tn / nullif(tn + fn, 0), 0) p0, coalesce(tn / nullif(tn + fp, 0), 0) r0,
             tp + fn s1, tn + fp s0, (tp + tn) / (tp + tn + fp + fn) acc, tp + tn + fp + fn n FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) f0 FROM m)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL
SELECT '1', p1, r1, f1, s1 FROM f UNION ALL
SELECT 'accuracy', NULL, NULL, acc, n FROM f UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f UNION ALL
SELECT 'weighted avg', (s0 * p0 + s1 * p1) / n, (s0 * r0 + s1 * r1) / n, (s0 * f0 + s1 * f1) / n, n FROM f
"""

GAIN_CURVE_SQL = """
WITH r AS (SELECT label, row_number() OVER (ORDER BY score DESC, customer_id) AS k FROM scored)
SELECT k, k / count(*) OVER () AS pct_population, CAST(sum(label) OVER (ORDER BY k) AS BIGINT) AS captured,
       sum(label) OVER (ORDER BY k) / nullif(sum(label) OVER (), 0) AS pct_captured FROM r
"""

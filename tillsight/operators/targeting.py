"""Targeting and reporting tables built on customer scores and segments.

Top-k lists use ``orderBy().limit()`` (per-partition top-k, then a small
merge); quantile cut-offs use the distributed exact quantile helper; shares of
a total join a one-row total rather than using an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import money_sum, round_money
from tillsight.functions.ordering import exact_quantiles
from tillsight.operators.features import seeded_hash

RISK_BANDS = ["High", "Medium", "Low"]


def overview_kpis(cl: DataFrame, clv: DataFrame) -> DataFrame:
    """Customers, revenue, invoices, repeat-customer rate and mean baseline CLV."""
    base = cl.agg(F.count_distinct("customer_id").alias("customers"),
                  round_money(money_sum(F.col("revenue")), 2).alias("revenue"),
                  F.count_distinct("invoice").alias("invoices"))
    repeat = (cl.groupBy("customer_id").agg(F.count_distinct("invoice").alias("o"))
              .agg(F.avg((F.col("o") > 1).cast("double")).alias("repeat_rate")))
    mean_clv = clv.agg(F.avg("clv_estimate").alias("mean_clv"))
    return base.crossJoin(repeat).crossJoin(mean_clv).select(
        F.col("customers").cast("bigint"), "revenue", F.col("invoices").cast("bigint"), "repeat_rate", "mean_clv")


def purchase_score_standin(propensity: DataFrame) -> DataFrame:
    """(customer_id, score) with score = 1 / (1 + recency_ratio)."""
    return propensity.select("customer_id", (1.0 / (1.0 + F.col("recency_ratio"))).alias("score"))


def churn_score_standin(churn: DataFrame) -> DataFrame:
    """(customer_id, score, label) with score = recency / (recency + 90)."""
    return churn.select("customer_id", (F.col("recency_days") / (F.col("recency_days") + 90.0)).alias("score"),
                        F.col("churned").alias("label"))


def segment_value(dataset: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers and revenue with shares of the total, mean CLV and mean score per segment."""
    j = dataset.join(scores.select("customer_id", "score"), "customer_id", "left")
    per = j.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"),
                                   F.avg("clv_estimate").alias("mean_clv"), F.avg("score").alias("mean_score"))
    tot = dataset.agg(F.count(F.lit(1)).alias("__n"), F.sum("monetary").alias("__r"))
    return per.crossJoin(F.broadcast(tot)).select(
        "segment", F.col("customers").cast("bigint"), (F.col("customers") / F.col("__n")).alias("customer_share"),
        F.col("revenue").cast("double"), F.try_divide(F.col("revenue"), F.col("__r")).alias("revenue_share"),
        "mean_clv", "mean_score")


def region_value(dataset: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers, revenue, mean CLV and mean score per region and segment; segment 'All' is the whole region."""
    j = dataset.join(scores.select("customer_id", "score"), "customer_id", "left")
    sums = j.rollup("region", "segment").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"),
        F.avg("clv_estimate").alias("mean_clv"), F.avg("score").alias("mean_score")).where("level < 3")
    # A few rows per region.
    total = F.max(F.when(F.col("level") == 1, F.col("revenue"))).over(Window.partitionBy("region"))
    return sums.select("region", F.when(F.col("level") == 1, "All").otherwise(F.col("segment")).alias("segment"), "customers", "revenue",
                       F.try_divide("revenue", total).alias("revenue_share"), "mean_clv", "mean_score")


def campaign_plan(scores: DataFrame, dataset: DataFrame, quantiles: Sequence[float] = (0.9, 0.8, 0.7, 0.5)) -> DataFrame:
    """Customers at or above each score quantile: size, mean CLV and segment mix.

    The cut-offs are nested (a higher quantile gives a higher threshold), so
    each customer gets the index of the highest cut-off reached; counts and
    CLV sums per (tier, segment) then add up over tiers. No row is repeated
    per cut-off.
    """
    qs = sorted(quantiles, reverse=True)
    th = {r["prob"]: r["quantile"] for r in exact_quantiles(scores, "score", qs).collect()}
    thresholds = [th[q] for q in qs]
    tier = F.lit(len(qs))
    for i in reversed(range(len(qs))):
        tier = F.when(F.col("score") >= F.lit(thresholds[i]), F.lit(i)).otherwise(tier)
    j = scores.join(dataset.select("customer_id", "segment", "clv_estimate"), "customer_id", "left") \
        .withColumn("tier", tier)
    cells = j.filter(F.col("tier") < len(qs)).groupBy("tier", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum("clv_estimate").alias("clv_sum"), F.count("clv_estimate").alias("clv_n"))
    rows = cells.collect()
    out = []
    for i, q in enumerate(qs):
        reached = [r for r in rows if r["tier"] <= i]
        total = sum(r["n"] for r in reached)
        clv_n = sum(r["clv_n"] for r in reached)
        mean_clv = (sum(r["clv_sum"] or 0.0 for r in reached) / clv_n) if clv_n else None
        by_seg: dict = {}
        for r in reached:
            by_seg[r["segment"]] = by_seg.get(r["segment"], 0) + r["n"]
        for seg, n in by_seg.items():
            out.append((float(q), seg, float(thresholds[i]), int(n), int(total), mean_clv))
    return scores.sparkSession.createDataFrame(
        out, "quantile double, segment string, threshold double, segment_customers bigint, "
             "targeted_customers bigint, mean_clv double").orderBy(F.col("quantile").desc(), "segment")


def contact_list(scores: DataFrame, dataset: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest scores (ties by customer id) with segment, RFM and CLV."""
    top = scores.orderBy(F.col("score").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("score").desc(), F.col("customer_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.join(dataset, "customer_id", "left").select(
        "rank", "customer_id", "score", "segment", "recency_days", "frequency", "monetary", "clv_estimate") \
        .orderBy("rank")


def risk_band(p, high: float = 0.75, medium: float = 0.5):
    """Inclusive High / Medium / Low band of a probability column."""
    return F.when(p >= high, "High").when(p >= medium, "Medium").otherwise("Low")


def risk_bands(churn: DataFrame, cutoff_segments: DataFrame, high: float = 0.75, medium: float = 0.5) -> DataFrame:
    """Every churn-scored customer with probability, band, cutoff segment and label."""
    p = (F.col("recency_days") / (F.col("recency_days") + 90.0))
    base = churn.select("customer_id", p.alias("probability"), "churned")
    return base.join(cutoff_segments.select("customer_id", "segment"), "customer_id", "left").select(
        "customer_id", "probability", risk_band(F.col("probability"), high, medium).alias("band"), "segment",
        F.col("churned").cast("int"))


def risk_summary(banded: DataFrame) -> DataFrame:
    """Observed against predicted churn and high-risk customers per segment; customers without one are a row with null."""
    return banded.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("band") == RISK_BANDS[0]).alias("high_risk"),
        F.avg("churned").alias("actual_churn_rate"), F.avg("probability").alias("avg_predicted_churn"))


def review_list(banded: DataFrame, bands: Sequence[str] = ("High", "Medium"),
                segments: Sequence[str] | None = None, n: int = 100) -> DataFrame:
    """The ``n`` riskiest customers in the chosen bands and segments."""
    kept = banded.filter(F.col("band").isin(*bands))
    if segments is not None:
        kept = kept.filter(F.col("segment").isin(*segments))
    top = kept.orderBy(F.col("probability").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("probability").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "probability", "band",
                      "segment").orderBy("rank")


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """n, min, quartiles (interpolated), median and max of ``value`` per ``by`` group."""
    base = df.filter(F.col(value).isNotNull())
    m = base.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.min(value).cast("double").alias("min"),
                             F.max(value).cast("double").alias("max"))
    q = exact_quantiles(base, value, [0.25, 0.5, 0.75], [by])
    wide = q.groupBy(by).agg(*[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name)
                               for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    return m.join(wide, by).select(by, F.col("n").cast("bigint"), "min", "q1", "median", "q3", "max").orderBy(by)


def normalized_profile(df: DataFrame, metrics: Sequence[str], by: str = "segment") -> DataFrame:
    """Segment means rescaled against each metric's range over all rows (0.5 if constant)."""
    pairs = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
    long = df.select(F.col(by), F.expr(f"stack({len(metrics)}, {pairs}) as (metric, value)"))
    rng = long.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    means = long.groupBy(by, "metric").agg(F.avg("value").alias("segment_mean"))
    j = means.join(F.broadcast(rng), "metric")
    return j.select(by, "metric", "segment_mean",
                    F.when(F.col("hi") == F.col("lo"), F.lit(0.5))
                    .otherwise((F.col("segment_mean") - F.col("lo")) / (F.col("hi") - F.col("lo"))).alias("scaled")) \
        .orderBy(by, "metric")


def sample_customers(df: DataFrame, n: int = 2000, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """A repeatable uniform sample of ``n`` rows: the lowest seeded hashes of the key."""
    return df.orderBy(seeded_hash(key, seed).asc(), F.col(key).asc()).limit(n)


def trim_outliers(df: DataFrame, col: str, quantile: float = 0.98, key: str = "customer_id") -> DataFrame:
    """Rows with ``col`` at or below its interpolated quantile, with the cap attached."""
    cap = exact_quantiles(df, col, [quantile]).select(F.col("quantile").alias("cap"))
    return df.select(key, col).crossJoin(F.broadcast(cap)).filter(F.col(col) <= F.col("cap"))


def approx_quantiles(values: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75, 0.95, 0.98),
                     accuracy: int = 10000) -> DataFrame:
    """(metric, q, value) from ``percentile_approx`` (rank error about n / accuracy)."""
    arr = values.groupBy("metric").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("vals"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return arr.select("metric", F.inline(F.arrays_zip(probs_arr.alias("q"), F.col("vals").alias("value")))) \
        .select("metric", F.col("q").cast("double"), F.col("value").cast("double")).orderBy("metric", "q")


# Reference SQL (DuckDB) of reports over ``customer_dataset`` / ``clv`` / ``scored`` relations.
BOX_STATS_SQL = """
SELECT segment, count(*) AS n, CAST(min(monetary) AS DOUBLE) AS min, quantile_cont(monetary, 0.25) AS q1,
       quantile_cont(monetary, 0.5) AS median, quantile_cont(monetary, 0.75) AS q3,
       CAST(max(monetary) AS DOUBLE) AS max
FROM customer_dataset GROUP BY segment
"""

NORMALIZED_PROFILE_SQL = """
WITH long AS (
  SELECT segment, 'recency_days' AS metric, CAST(recency_days AS DOUBLE) AS v FROM customer_dataset UNION ALL
  SELECT segment, 'frequency', CAST(frequency AS DOUBLE) FROM customer_dataset UNION ALL
  SELECT segment, 'monetary', monetary FROM customer_dataset UNION ALL
  SELECT segment, 'clv_estimate', clv_estimate FROM customer_dataset),
rng AS (SELECT metric, min(v) lo, max(v) hi FROM long GROUP BY metric),
m AS (SELECT segment, metric, avg(v) segment_mean FROM long GROUP BY segment, metric)
SELECT segment, metric, segment_mean,
       CASE WHEN hi = lo THEN 0.5 ELSE (segment_mean - lo) / (hi - lo) END AS scaled
FROM m JOIN rng USING (metric)
"""

TRIM_OUTLIERS_SQL = """
WITH cap AS (SELECT quantile_cont(clv_estimate, 0.98) AS cap FROM clv)
SELECT customer_id, clv_estimate, cap FROM clv, cap WHERE clv_estimate <= cap
"""

SCORE_HISTOGRAM_SQL = """
WITH r AS (SELECT min(score) lo0, max(score) hi0, count(*) n FROM scored),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END hi, n
      FROM r),
c AS (SELECT CAST(least(floor((score - lo) / ((hi - lo) / 40)) + 1, 40) AS INTEGER) bin, count(*) cnt
      FROM scored, b GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, lo + (g.i - 1) * (hi - lo) / 40 AS lower, lo + g.i * (hi - lo) / 40 AS upper,
       coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (n * (hi - lo) / 40) AS density
FROM range(1, 41) g(i) CROSS JOIN b LEFT JOIN c ON c.bin = g.i
"""

OVERVIEW_KPIS_SQL = """
, k AS (SELECT count(DISTINCT customer_id) customers, CAST(round(sum(CAST(revenue AS DECIMAL(20,6))), 2) AS DOUBLE) revenue,
               count(DISTINCT invoice) invoices FROM l),
r AS (SELECT avg(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END) repeat_rate
      FROM (SELECT customer_id, count(DISTINCT invoice) n FROM l GROUP BY 1))
SELECT customers, revenue, invoices, repeat_rate, (SELECT avg(clv_estimate) FROM clv) AS mean_clv FROM k, r
"""

SEGMENT_VALUE_SQL = """
, j AS (SELECT d.*, s.score FROM customer_dataset d LEFT JOIN scores s USING (customer_id))
SELECT segment, count(*) AS customers, count(*) / (SELECT count(*) FROM customer_dataset) AS customer_share,
       sum(monetary) AS revenue, sum(monetary) / (SELECT sum(monetary) FROM customer_dataset) AS revenue_share,
       avg(clv_estimate) AS mean_clv, avg(score) AS mean_score
FROM j GROUP BY segment
"""

SCORE_DECILES_SQL = """
, r AS (SELECT score, row_number() OVER (ORDER BY score) rn FROM scores),
m AS (SELECT score, avg(rn) OVER (PARTITION BY score) mid FROM r),
d AS (SELECT score, CAST(least(greatest(floor(10 * mid / (SELECT count(*) FROM scores)), 1), 10) AS INTEGER) decile
      FROM m)
SELECT decile, count(*) AS customers, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM d GROUP BY decile
"""

CONTACT_LIST_SQL = """
, t AS (SELECT customer_id, score FROM scores ORDER BY score DESC, customer_id LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY score DESC, customer_id) AS INTEGER) AS rank, t.customer_id, score, segment,
       recency_days, frequency, monetary, clv_estimate
FROM t LEFT JOIN customer_dataset USING (customer_id) ORDER BY rank
"""

RISK_BANDS_SQL = """
, q AS (SELECT customer_id, 5 - ntile(4) OVER (ORDER BY recency_days, customer_id) AS r,
               ntile(4) OVER (ORDER BY frequency, customer_id) AS f, ntile(4) OVER (ORDER BY monetary, customer_id) AS m
        FROM cutoff_rfm),
s AS (SELECT customer_id, CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal'
                               WHEN r >= 3 THEN 'Recent / Promising' WHEN r <= 2 AND f >= 3 THEN 'At Risk (was active)'
                               ELSE 'Hibernating' END AS segment FROM q),
b AS (SELECT customer_id, recency_days / (recency_days + 90.0) AS probability, churned FROM churn)
SELECT customer_id, probability,
       CASE WHEN probability >= 0.75 THEN 'High' WHEN probability >= 0.5 THEN 'Medium' ELSE 'Low' END AS band,
       segment, churned
FROM b LEFT JOIN s USING (customer_id)
"""

REVIEW_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY probability DESC, customer_id) AS INTEGER) AS rank, customer_id, probability,
       band, segment
FROM banded WHERE band IN ('High', 'Medium') ORDER BY probability DESC, customer_id LIMIT 100
"""

CAMPAIGN_PLAN_SQL = """
, t AS (SELECT unnest([0.9, 0.8, 0.7, 0.5]) AS quantile,
             unnest(quantile_cont(score, [0.9, 0.8, 0.7, 0.5])) AS threshold FROM scores),
j AS (SELECT s.score, d.segment, d.clv_estimate FROM scores s LEFT JOIN customer_dataset d USING (customer_id)),
hit AS (SELECT t.quantile, t.threshold, j.* FROM t JOIN j ON j.score >= t.threshold),
tot AS (SELECT quantile, count(*) AS targeted_customers, avg(clv_estimate) AS mean_clv FROM hit GROUP BY quantile)
SELECT quantile, segment, threshold, count(*) AS segment_customers, targeted_customers, mean_clv
FROM hit JOIN tot USING (quantile) GROUP BY quantile, segment, threshold, targeted_customers, mean_clv
"""

REGION_VALUE_SQL = """
, j AS (SELECT c.*, s.score FROM customer_dataset c LEFT JOIN scores s USING (customer_id)),
e AS (SELECT * FROM j UNION ALL SELECT * REPLACE ('All' AS segment) FROM j)
SELECT region, segment, count(*) AS customers, sum(monetary) AS revenue,
       sum(monetary) / (SELECT sum(monetary) FROM j WHERE j.region = e.region) AS revenue_share,
       avg(clv_estimate) AS mean_clv, avg(score) AS mean_score FROM e GROUP BY region, segment
"""

RISK_SUMMARY_SQL = """
SELECT segment, count(*) AS customers, count(*) FILTER (band = 'High') AS high_risk, avg(churned) AS actual_churn_rate,
       avg(probability) AS avg_predicted_churn FROM banded WHERE segment IS NOT NULL GROUP BY segment
"""

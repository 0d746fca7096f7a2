"""Group statistics on the customer table: two-sample tests, contingency tests, ranks.

Tests are computed from aggregates: moments per (metric, group) for Welch and
Cohen's d; counts per (metric, value, group) with prefix counts for the mid
ranks of Mann-Whitney and Kruskal-Wallis; cell counts for chi-square. Only the
final test rows, a handful, pass through the tail-probability functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.distributions import chi2_sf_udf, normal_two_sided_udf, t_two_sided_udf
from tillsight.functions.numeric import round_half_away, round_half_even
from tillsight.functions.ordering import running_totals

METRICS = ["recency_days", "frequency", "monetary", "clv_estimate"]


def customer_dataset(rfm_df: DataFrame, segments: DataFrame, clv: DataFrame, cl: DataFrame,
                     home: str = "United Kingdom", churn_days: int = 90) -> DataFrame:
    """One row per customer: RFM, segment, baseline CLV, majority region, snapshot churn."""
    region = cl.groupBy("customer_id").agg(
        F.count_if(F.col("country") == F.lit(home)).alias("__home"),
        F.count_if(F.col("country").isNotNull() & (F.col("country") != F.lit(home))).alias("__other"))
    out = (rfm_df.join(segments.select("customer_id", "segment"), "customer_id", "left")
           .join(clv.select("customer_id", "clv_estimate"), "customer_id", "left")
           .join(region, "customer_id", "left"))
    return out.select(
        "customer_id", "recency_days", "frequency", "monetary", "segment", "clv_estimate",
        F.when(F.coalesce("__home", F.lit(0)) >= F.coalesce("__other", F.lit(0)), "UK").otherwise("Non-UK")
        .alias("region"),
        (F.col("recency_days") > churn_days).cast("int").alias("churned_snapshot"))


def long_metrics(df: DataFrame, metrics: Sequence[str], group: str) -> DataFrame:
    """(group, metric, value) rows, nulls dropped per metric."""
    pairs = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
    return (df.select(F.col(group).alias("grp"), F.expr(f"stack({len(metrics)}, {pairs}) as (metric, value)"))
            .filter(F.col("value").isNotNull()))


def _two_group_moments(df: DataFrame, group: str, a: str, b: str, metrics: Sequence[str]) -> DataFrame:
    long = long_metrics(df, metrics, group).filter(F.col("grp").isin(a, b))
    ia, ib = F.col("grp") == a, F.col("grp") == b
    return long.groupBy("metric").agg(
        F.count_if(ia).alias("n_a"), F.count_if(ib).alias("n_b"),
        F.avg(F.when(ia, F.col("value"))).alias("mean_a"), F.avg(F.when(ib, F.col("value"))).alias("mean_b"),
        F.var_samp(F.when(ia, F.col("value"))).alias("var_a"), F.var_samp(F.when(ib, F.col("value"))).alias("var_b"))


def _metric_spine(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(m, i) for i, m in enumerate(metrics)], "metric string, __order int")


def welch_test(df: DataFrame, group: str, a: str, b: str, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Welch t statistic, Welch-Satterthwaite dof and two-sided p per metric."""
    m = _two_group_moments(df, group, a, b, metrics)
    se2 = F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b")
    valid = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(valid, se2 * se2 / (F.pow(F.col("var_a") / F.col("n_a"), 2) / (F.col("n_a") - 1)
                                     + F.pow(F.col("var_b") / F.col("n_b"), 2) / (F.col("n_b") - 1)))
    out = m.select("metric", "n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("dof"))
    out = out.withColumn("p", t_two_sided_udf(F.col("t"), F.col("dof")))
    spine = _metric_spine(df, metrics)
    return spine.join(out, "metric", "left").orderBy("__order").select(
        "metric", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
        round_half_away(F.col("mean_a"), 6).alias("mean_a"), round_half_away(F.col("mean_b"), 6).alias("mean_b"),
        round_half_away(F.col("t"), 6).alias("statistic"), round_half_away(F.col("dof"), 6).alias("degrees_of_freedom"),
        round_half_away(F.col("p"), 6).alias("p_value"))


def cohens_d_expr(n_a: Column, n_b: Column, mean_a: Column, mean_b: Column, var_a: Column, var_b: Column) -> Column:
    """Pooled-deviation effect size; null if a group has < 2 values, 0 if no spread."""
    pooled = F.sqrt(((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2))
    return F.when((n_a < 2) | (n_b < 2), F.lit(None).cast("double")) \
        .when(pooled == 0, F.lit(0.0)).otherwise((mean_a - mean_b) / pooled)


def effect_band(d: Column) -> Column:
    """Reading band of |d|: negligible < 0.2 <= small < 0.5 <= medium < 0.8 <= large."""
    ad = F.abs(d)
    return (F.when(d.isNull(), F.lit(None).cast("string")).when(ad < 0.2, "negligible")
            .when(ad < 0.5, "small").when(ad < 0.8, "medium").otherwise("large"))


def cohens_d(df: DataFrame, group: str, a: str, b: str, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Cohen's d and its reading band per metric."""
    m = _two_group_moments(df, group, a, b, metrics)
    d = cohens_d_expr(F.col("n_a"), F.col("n_b"), F.col("mean_a"), F.col("mean_b"), F.col("var_a"), F.col("var_b"))
    out = m.select("metric", d.alias("d"))
    spine = _metric_spine(df, metrics)
    return spine.join(out, "metric", "left").orderBy("__order").select(
        "metric", round_half_away(F.col("d"), 6).alias("d"), effect_band(F.col("d")).alias("band"))


def _midrank_sums(long: DataFrame) -> DataFrame:
    """Per (metric, grp): n and rank sum, plus per-metric n and tie term.

    ``long`` has (grp, metric, value). Values are counted per (metric, value,
    grp); mid ranks come from prefix counts over (metric, value).
    """
    per = long.groupBy("metric", "value", "grp").agg(F.count(F.lit(1)).alias("c"))
    per_value = per.groupBy("metric", "value").agg(F.sum("c").alias("t"))
    ranked = running_totals(per_value, ["metric", "value"], {"cum": F.col("t").cast("double")})
    start = ranked.groupBy("metric").agg(F.min(F.col("cum") - F.col("t")).alias("start"),
                                         F.sum("t").alias("n"),
                                         F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"))
    ranked = ranked.join(F.broadcast(start), "metric") \
        .withColumn("midrank", F.col("cum") - F.col("start") - F.col("t") + (F.col("t") + 1) / 2.0)
    sums = per.join(ranked.select("metric", "value", "midrank"), ["metric", "value"]) \
        .groupBy("metric", "grp").agg(F.sum("c").alias("n_g"), F.sum(F.col("c") * F.col("midrank")).alias("r_g"))
    return sums.join(F.broadcast(start.select("metric", "n", "ties")), "metric")


def mann_whitney(df: DataFrame, group: str, a: str, b: str, metrics: Sequence[str] = METRICS) -> DataFrame:
    """U of group a and the two-sided normal-approximation p (tie and continuity corrected)."""
    long = long_metrics(df, metrics, group).filter(F.col("grp").isin(a, b))
    s = _midrank_sums(long)
    wide = s.groupBy("metric").agg(
        F.max(F.when(F.col("grp") == a, F.col("n_g"))).alias("n_a"),
        F.max(F.when(F.col("grp") == b, F.col("n_g"))).alias("n_b"),
        F.max(F.when(F.col("grp") == a, F.col("r_g"))).alias("r_a"),
        F.max("n").alias("n"), F.max("ties").alias("ties"))
    na, nb, n = F.coalesce("n_a", F.lit(0)), F.coalesce("n_b", F.lit(0)), F.col("n")
    u = F.col("r_a") - na * (na + 1) / 2.0
    var = na * nb / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1)))
    z = F.when(var > 0, (F.abs(u - na * nb / 2.0) - 0.5) / F.sqrt(var))
    out = wide.select("metric", na.alias("n_a"), nb.alias("n_b"), F.when((na > 0) & (nb > 0), u).alias("u"),
                      z.alias("z"), var.alias("var"))
    out = out.withColumn("p", F.when(F.col("var") > 0, normal_two_sided_udf(F.greatest(F.col("z"), F.lit(0.0))))
                         .when(F.col("u").isNotNull(), F.lit(1.0)))
    spine = _metric_spine(df, metrics)
    return spine.join(out, "metric", "left").orderBy("__order").select(
        "metric", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
        round_half_away(F.col("u"), 6).alias("u"), round_half_away(F.col("p"), 6).alias("p_value"))


def chi_square(df: DataFrame, row: str, col: str, name: str | None = None, digits: int | None = 6) -> DataFrame:
    """Chi-square test of independence with Yates' correction at one degree of freedom.

    Figures are rounded to ``digits`` decimals, or not at all if that is None.
    """
    def rounded(x):
        return x if digits is None else round_half_away(x, digits)

    data = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull()).select(
        F.col(row).cast("string").alias("r"), F.col(col).cast("string").alias("c"))
    cells = data.groupBy("r", "c").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("r").agg(F.sum("o").alias("rt"))
    cols = cells.groupBy("c").agg(F.sum("o").alias("ct"))
    full = rows.crossJoin(cols).join(cells, ["r", "c"], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    shape = full.agg(F.count_distinct("r").alias("nr"), F.count_distinct("c").alias("nc"),
                     F.sum("o").alias("n"))
    full = full.crossJoin(F.broadcast(shape)).withColumn("e", F.col("rt") * F.col("ct") / F.col("n")) \
        .withColumn("dof", (F.col("nr") - 1) * (F.col("nc") - 1))
    diff = F.abs(F.col("o") - F.col("e"))
    corr = F.when(F.col("dof") == 1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
    stat = full.groupBy("nr", "nc", "n", "dof").agg(F.sum(F.pow(diff - corr, 2) / F.col("e")).alias("stat"))
    stat = stat.filter((F.col("nr") >= 2) & (F.col("nc") >= 2))
    out = stat.withColumn("p", chi2_sf_udf(F.col("stat"), F.col("dof").cast("double")))
    v = F.sqrt(F.col("stat") / F.col("n") / F.greatest(F.least(F.col("nr") - 1, F.col("nc") - 1), F.lit(1)))
    return out.select(
        F.lit(name or row).alias("grouping"), F.col("n").cast("bigint"),
        rounded(F.col("stat")).alias("statistic"), F.col("dof").cast("int").alias("degrees_of_freedom"),
        rounded(F.col("p")).alias("p_value"), rounded(v).alias("cramers_v"))


def kruskal_wallis(df: DataFrame, group: str, value: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H, its p-value and the rank effect size."""
    long = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        F.col(group).cast("string").alias("grp"), F.lit(value).alias("metric"), F.col(value).cast("double").alias("value"))
    s = _midrank_sums(long)
    agg = s.groupBy("metric").agg(
        F.count(F.lit(1)).alias("k"), F.max("n").alias("n"), F.max("ties").alias("ties"),
        F.sum(F.pow(F.col("r_g"), 2) / F.col("n_g")).alias("srn"))
    n = F.col("n").cast("double")
    h0 = 12.0 / (n * (n + 1)) * F.col("srn") - 3 * (n + 1)
    denom = 1 - F.col("ties") / (F.pow(n, 3) - n)
    h = F.when(denom > 0, h0 / denom)
    out = agg.filter(F.col("k") >= 2).select("k", "n", h.alias("h"))
    out = out.withColumn("p", chi2_sf_udf(F.col("h"), (F.col("k") - 1).cast("double")))
    return out.select(
        F.col("k").cast("int"), F.col("n").cast("bigint"), round_half_away(F.col("h"), 6).alias("statistic"),
        (F.col("k") - 1).cast("int").alias("degrees_of_freedom"), round_half_away(F.col("p"), 6).alias("p_value"),
        round_half_away((F.col("h") - F.col("k") + 1) / (F.col("n") - F.col("k")), 6).alias("effect_size"))


def segment_summary(dataset: DataFrame) -> DataFrame:
    """Size, mean RFM and CLV, snapshot churn rate and home share per segment (4 dp)."""
    def r4(c):
        return round_half_even(c, 4)

    return dataset.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        r4(F.avg("recency_days")).alias("avg_recency_days"), r4(F.avg("frequency")).alias("avg_frequency"),
        r4(F.avg("monetary")).alias("avg_monetary"), r4(F.avg("clv_estimate")).alias("avg_clv_estimate"),
        r4(F.avg("churned_snapshot")).alias("churn_rate_snapshot"),
        r4(F.avg((F.col("region") == "UK").cast("double"))).alias("uk_share"))


def group_comparison(dataset: DataFrame, segment_col: str = "segment") -> DataFrame:
    """Home vs rest and best vs worst segment (by mean CLV) tests, plus chi-square tables."""
    means = dataset.groupBy(segment_col).agg(F.avg("clv_estimate").alias("m")).filter(F.col("m").isNotNull())
    best_worst = means.agg(F.max_by(segment_col, F.struct("m", F.col(segment_col))).alias("top"),
                           F.min_by(segment_col, F.struct("m", F.col(segment_col))).alias("bottom")).collect()[0]
    parts = []
    for comparison, grouping, col, a, b in (
            ("home_vs_rest", "region", "region", "UK", "Non-UK"),
            ("top_vs_bottom_segment", "segment", segment_col, best_worst["top"], best_worst["bottom"])):
        if a is None or b is None:
            continue
        w = _two_group_moments(dataset, col, a, b, METRICS)
        d = cohens_d_expr(F.col("n_a"), F.col("n_b"), F.col("mean_a"), F.col("mean_b"), F.col("var_a"), F.col("var_b"))
        wt = welch_test(dataset, col, a, b).alias("w")
        mw = mann_whitney(dataset, col, a, b).alias("u")
        dd = w.select("metric", d.alias("d"))
        base = wt.join(mw.select("metric", F.col("u").alias("u_stat"), F.col("p_value").alias("u_p")), "metric") \
            .join(dd, "metric", "left")
        common = [F.lit(comparison).alias("comparison"), F.lit(grouping).alias("grouping"), "metric",
                  F.lit(a).alias("group_a"), F.lit(b).alias("group_b"), F.col("n_a").alias("group_a_n"),
                  F.col("n_b").alias("group_b_n"), F.col("mean_a").alias("group_a_mean"),
                  F.col("mean_b").alias("group_b_mean")]
        parts.append(base.select(*common, F.lit("welch_t").alias("test_type"), F.col("statistic"),
                                 F.col("p_value"), F.lit("cohens_d").alias("effect_size_name"),
                                 round_half_away(F.col("d"), 6).alias("effect_size"),
                                 F.lit(None).cast("int").alias("degrees_of_freedom")))
        parts.append(base.select(*common, F.lit("mann_whitney_u").alias("test_type"), F.col("u_stat").alias("statistic"),
                                 F.col("u_p").alias("p_value"), F.lit("cohens_d").alias("effect_size_name"),
                                 round_half_away(F.col("d"), 6).alias("effect_size"),
                                 F.lit(None).cast("int").alias("degrees_of_freedom")))
    for comparison, row in (("region_vs_churn", "region"), ("segment_vs_churn", segment_col)):
        cs = chi_square(dataset, row, "churned_snapshot", row)
        parts.append(cs.select(
            F.lit(comparison).alias("comparison"), F.lit(row).alias("grouping"), F.lit("churned").alias("metric"),
            F.lit(None).cast("string").alias("group_a"), F.lit(None).cast("string").alias("group_b"),
            F.lit(None).cast("bigint").alias("group_a_n"), F.lit(None).cast("bigint").alias("group_b_n"),
            F.lit(None).cast("double").alias("group_a_mean"), F.lit(None).cast("double").alias("group_b_mean"),
            F.lit("chi_square").alias("test_type"), "statistic", "p_value",
            F.lit("cramers_v").alias("effect_size_name"), F.col("cramers_v").alias("effect_size"),
            "degrees_of_freedom"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# Reference SQL (DuckDB) of the snapshot churn contingency, over ``customer_dataset``.
SEGMENT_SUMMARY_SQL = """
SELECT segment, count(*) AS customers, round_even(avg(recency_days), 4) AS avg_recency_days,
       round_even(avg(frequency), 4) AS avg_frequency, round_even(avg(monetary), 4) AS avg_monetary,
       round_even(avg(clv_estimate), 4) AS avg_clv_estimate, round_even(avg(churned_snapshot), 4) AS churn_rate_snapshot,
       round_even(avg(CASE WHEN region = 'UK' THEN 1.0 ELSE 0.0 END), 4) AS uk_share
FROM customer_dataset GROUP BY segment
"""

COHENS_D_SQL = """
WITH long AS (
  SELECT region, 'recency_days' AS metric, 0 AS o, CAST(recency_days AS DOUBLE) AS v FROM customer_dataset UNION ALL
  SELECT region, 'frequency', 1, CAST(frequency AS DOUBLE) FROM customer_dataset UNION ALL
  SELECT region, 'monetary', 2, monetary FROM customer_dataset UNION ALL
  SELECT region, 'clv_estimate', 3, clv_estimate FROM customer_dataset),
g AS (SELECT metric, o, count(v) FILTER (WHERE region = 'UK') na, count(v) FILTER (WHERE region = 'Non-UK') nb,
             avg(v) FILTER (WHERE region = 'UK') ma, avg(v) FILTER (WHERE region = 'Non-UK') mb,
             var_samp(v) FILTER (WHERE region = 'UK') va, var_samp(v) FILTER (WHERE region = 'Non-UK') vb
      FROM long GROUP BY metric, o),
d AS (SELECT metric, o, CASE WHEN na < 2 OR nb < 2 THEN NULL
                            WHEN sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)) = 0 THEN 0.0
                            ELSE (ma - mb) / sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)) END AS d FROM g)
SELECT metric, round(d, 6) AS d,
       CASE WHEN d IS NULL THEN NULL WHEN abs(d) < 0.2 THEN 'negligible' WHEN abs(d) < 0.5 THEN 'small'
            WHEN abs(d) < 0.8 THEN 'medium' ELSE 'large' END AS band
FROM d ORDER BY o
"""

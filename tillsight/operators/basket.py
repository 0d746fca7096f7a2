"""Market-basket analysis: baskets, frequent itemsets, association rules and their uses.

A basket is the set of distinct stock codes of an invoice with at least two
codes; support is a share of those baskets. Frequent itemsets come from
Spark's parallel FP-Growth. Rules are derived from the itemsets directly so a
consequent may hold several codes: every frequent set is split by the bit
masks of its proper subsets and joined back to the itemset table for the
supports of both sides. Thresholds are compared on counts in exact decimal
arithmetic, so a rule lying exactly on a threshold is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import round_half_even
from tillsight.session import cut_lineage

COMPLETE_THE_SET = "Complete the Set"
OFTEN_BOUGHT_WITH = "Often Bought With"
# Words ignored when comparing product descriptions.
STOPWORDS = ["and", "the", "of", "in", "a", "an", "to", "for", "with", "set"]
MIN_WORD_LENGTH = 4
LABEL_WIDTH = 28
RULE_ARROW = " → "

DEFAULT_SUPPORT = 0.02
DEFAULT_CONFIDENCE = 0.3
DEFAULT_LIFT = 1.5
# Threshold grids of the sensitivity report.
SENSITIVITY_SUPPORTS = [0.01, 0.015, 0.02, 0.025, 0.03, 0.04, 0.05]
SENSITIVITY_CONFIDENCES = [0.2, 0.3, 0.4, 0.5, 0.6]
SENSITIVITY_LIFTS = [1.0, 1.5, 2.0, 3.0, 5.0]

_WHITESPACE = "(?U)[\\s\\x1c-\\x1f]+"


def _reaches(value: Column, threshold: float, base: Column) -> Column:
    """Whether ``value`` is at least ``threshold`` times ``base``, in whole numbers so that nothing is rounded."""
    share = Fraction(str(threshold))
    return value * F.lit(Decimal(share.denominator)) >= base * F.lit(Decimal(share.numerator))


def min_count(min_support: float, n: int) -> int:
    """Smallest basket count meeting ``min_support`` exactly (no float rounding)."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


# ------------------------------------------------------------------ inputs

def product_descriptions(cl: DataFrame) -> DataFrame:
    """Most frequent description per code (smallest on ties) and its variant count."""
    return cl.groupBy("stock_code").agg(
        F.mode("description", deterministic=True).alias("description"),
        F.count_distinct("description").alias("n_variants"))


def baskets(cl: DataFrame) -> DataFrame:
    """Sorted distinct codes of each invoice with at least two codes."""
    per = cl.groupBy("invoice").agg(F.array_sort(F.collect_set("stock_code")).alias("items"))
    return per.withColumn("n_items", F.size("items").cast("int")).filter(F.col("n_items") >= 2)


# ----------------------------------------------------------------- itemsets

def frequent_itemsets(basket_df: DataFrame, min_support: float = DEFAULT_SUPPORT,
                      max_len: int | None = None, n_baskets: int | None = None) -> DataFrame:
    """(items sorted, count, support) of every itemset with support >= ``min_support``.

    Written once: rules look up both their sides in the itemsets, and would mine the baskets anew each time.
    """
    n = n_baskets if n_baskets is not None else basket_df.count()
    if n == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<string>, count bigint, support double")
    need = min_count(min_support, n)
    fp = FPGrowth(itemsCol="items", minSupport=max(0.0, (need - 0.5) / n), minConfidence=1.0)
    model = fp.fit(basket_df.select("items"))
    sets = model.freqItemsets.filter(F.col("freq") >= need)
    if max_len is not None:
        sets = sets.filter(F.size("items") <= max_len)
    return cut_lineage(sets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("count"),
                                   (F.col("freq") / F.lit(float(n))).alias("support")))


def rule_candidates(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Every split A -> B of every itemset, with the three counts and the measures."""
    multi = itemsets.filter(F.size("items") >= 2)
    masks = multi.withColumn("mask", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)))
    split = masks.select(
        F.col("items").alias("whole"), F.col("count").alias("c_ab"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequents"))
    sides = itemsets.select(F.col("items").alias("k"), F.col("count").alias("c"))
    j = (split.join(sides.withColumnRenamed("c", "c_a"), F.col("antecedents") == F.col("k")).drop("k")
         .join(sides.withColumnRenamed("c", "c_b"), F.col("consequents") == F.col("k")).drop("k"))
    n = float(n_baskets)
    s_ab, s_a, s_b = F.col("c_ab") / n, F.col("c_a") / n, F.col("c_b") / n
    conf = F.col("c_ab") / F.col("c_a")
    return j.select(
        "antecedents", "consequents", "c_ab", "c_a", "c_b", F.size("whole").alias("set_size"),
        s_ab.alias("support"), conf.alias("confidence"), (conf / s_b).alias("lift"),
        (s_ab - s_a * s_b).alias("leverage"),
        F.when(F.col("c_ab") == F.col("c_a"), F.lit(None).cast("double"))
        .otherwise((F.lit(1.0) - s_b) / (F.lit(1.0) - conf)).alias("conviction"))


def meets(min_confidence: float, min_lift: float, n_baskets: Column) -> Column:
    """Exact test of confidence and lift thresholds on counts."""
    c_ab, c_a, c_b = (F.col(c).cast("decimal(38,0)") for c in ("c_ab", "c_a", "c_b"))
    return _reaches(c_ab, min_confidence, c_a) & _reaches(c_ab * n_baskets.cast("decimal(38,0)"), min_lift, c_a * c_b)


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = DEFAULT_CONFIDENCE,
                      min_lift: float = DEFAULT_LIFT) -> DataFrame:
    """Rules meeting confidence and lift (inclusive), with support, leverage and conviction."""
    cands = rule_candidates(itemsets, n_baskets)
    kept = cands.filter(meets(min_confidence, min_lift, F.lit(n_baskets)))
    return kept.select("antecedents", "consequents", "support", "confidence", "lift", "leverage", "conviction")


def mine_rules(basket_df: DataFrame, min_support: float = DEFAULT_SUPPORT, min_confidence: float = DEFAULT_CONFIDENCE,
               min_lift: float = DEFAULT_LIFT, max_len: int | None = None) -> DataFrame:
    """Baskets to rules in one call; the basket count is computed once."""
    basket_df = cut_lineage(basket_df)
    n = basket_df.count()
    sets = frequent_itemsets(basket_df, min_support, max_len, n)
    return association_rules(sets, n, min_confidence, min_lift)


# -------------------------------------------------------------- rule labels

def significant_words(description: Column) -> Column:
    """Lower-cased whitespace-split words of 4+ characters that are not stopwords."""
    words = F.split(F.lower(description), _WHITESPACE)
    stop = F.array(*[F.lit(w) for w in STOPWORDS])
    return F.filter(words, lambda w: (F.length(w) >= MIN_WORD_LENGTH) & ~F.array_contains(stop, w))


def _side_words(rules: DataFrame, descriptions: DataFrame, side: str) -> DataFrame:
    ex = rules.select("antecedents", "consequents", F.explode(side).alias("stock_code"))
    words = descriptions.select("stock_code", significant_words(F.col("description")).alias("w"))
    j = ex.join(words, "stock_code", "left")
    return j.groupBy("antecedents", "consequents").agg(
        F.array_distinct(F.flatten(F.collect_list(F.coalesce("w", F.array().cast("array<string>"))))).alias(f"{side}_words"))


def classify_rules(rules: DataFrame, descriptions: DataFrame) -> DataFrame:
    """shared_words of both sides and the rule type ('Complete the Set' at 2+ words)."""
    a = _side_words(rules, descriptions, "antecedents")
    b = _side_words(rules, descriptions, "consequents")
    j = rules.select("antecedents", "consequents").join(a, ["antecedents", "consequents"]) \
        .join(b, ["antecedents", "consequents"])
    shared = F.array_sort(F.array_intersect("antecedents_words", "consequents_words"))
    return j.select("antecedents", "consequents", shared.alias("shared_words"),
                    F.when(F.size(shared) >= 2, COMPLETE_THE_SET).otherwise(OFTEN_BOUGHT_WITH).alias("rule_type"))


def title_case(text: Column) -> Column:
    """Upper-case a letter at the start or after a non-letter; lower-case other letters."""
    chars = F.split(text, "")
    prev = F.concat(F.array(F.lit("")), F.slice(chars, 1, F.greatest(F.size(chars) - 1, F.lit(0))))
    cased = F.zip_with(chars, prev, lambda c, p: F.when(p.rlike("^\\p{L}$"), F.lower(c)).otherwise(F.upper(c)))
    return F.array_join(cased, "")


def product_names(descriptions: DataFrame) -> DataFrame:
    """(stock_code, name): title-cased description (or the code), cut to 28 characters."""
    base = F.coalesce(F.col("description"), F.col("stock_code"))
    return descriptions.select("stock_code", F.substring(title_case(base), 1, LABEL_WIDTH).alias("name"))


def label_rules(rules: DataFrame, descriptions: DataFrame) -> DataFrame:
    """A readable label 'names of A -> names of B' for each rule."""
    names = product_names(descriptions)

    def side(col_name: str) -> DataFrame:
        ex = rules.select("antecedents", "consequents", F.posexplode(col_name).alias("pos", "stock_code"))
        j = ex.join(names, "stock_code", "left").withColumn("name", F.coalesce(
            "name", F.substring(title_case(F.col("stock_code")), 1, LABEL_WIDTH)))
        return j.groupBy("antecedents", "consequents").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"]),
                         ", ").alias(f"{col_name}_label"))

    j = rules.select("antecedents", "consequents").join(side("antecedents"), ["antecedents", "consequents"]) \
        .join(side("consequents"), ["antecedents", "consequents"])
    return j.select("antecedents", "consequents",
                    F.concat(F.col("antecedents_label"), F.lit(RULE_ARROW), F.col("consequents_label")).alias("rule_label"))


def rules_table(rules: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The published rules table: sides joined by ', ', rule type and measures."""
    typed = rules.join(classify_rules(rules, descriptions).select("antecedents", "consequents", "rule_type"),
                       ["antecedents", "consequents"])
    return typed.select(F.array_join("antecedents", ", ").alias("antecedents"),
                        F.array_join("consequents", ", ").alias("consequents"), "rule_type", "support",
                        "confidence", "lift", "leverage", "conviction")


def recommendations(rules: DataFrame, typed: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Best-lift recommendation per (single antecedent code, rule type), with descriptions."""
    j = rules.filter(F.size("antecedents") == 1).join(
        typed.select("antecedents", "consequents", "rule_type"), ["antecedents", "consequents"])
    j = j.select(F.element_at("antecedents", 1).alias("stock_code"),
                 F.element_at("consequents", 1).alias("recommended_stock_code"), "rule_type", "support",
                 "confidence", "lift", "consequents")
    # Rules are few per antecedent code, so the per-key window stays small.
    w = Window.partitionBy("stock_code", "rule_type").orderBy(F.round("lift", 6).desc(), F.col("recommended_stock_code").asc(), "consequents")
    best = j.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1)
    d = descriptions.select("stock_code", "description")
    out = best.join(d, "stock_code", "left").join(
        d.select(F.col("stock_code").alias("recommended_stock_code"), F.col("description").alias("recommended_description")),
        "recommended_stock_code", "left")
    return out.select("stock_code", "description", "recommended_stock_code", "recommended_description", "rule_type",
                      round_half_even(F.col("support"), 4).alias("support"),
                      round_half_even(F.col("confidence"), 4).alias("confidence"),
                      round_half_even(F.col("lift"), 4).alias("lift"))


# ------------------------------------------------------------ sensitivity

def threshold_sensitivity(basket_df: DataFrame, supports: Sequence[float] = SENSITIVITY_SUPPORTS,
                          confidences: Sequence[float] = SENSITIVITY_CONFIDENCES,
                          lifts: Sequence[float] = SENSITIVITY_LIFTS, max_len: int = 3,
                          default: tuple[float, float, float] = (DEFAULT_SUPPORT, DEFAULT_CONFIDENCE, DEFAULT_LIFT)
                          ) -> DataFrame:
    """Rule counts over support x confidence and support x lift grids, mined once."""
    spark = basket_df.sparkSession
    basket_df = cut_lineage(basket_df)
    n = basket_df.count()
    sets = frequent_itemsets(basket_df, min(supports), max_len, n)
    cands = cut_lineage(rule_candidates(sets, n))
    nn = F.lit(n).cast("decimal(38,0)")
    c_ab, c_a, c_b = (F.col(c).cast("decimal(38,0)") for c in ("c_ab", "c_a", "c_b"))

    def passed(values, test):
        # How many thresholds of a sorted grid the rule meets (exact decimal tests).
        out = F.lit(0)
        for v in values:
            out = out + test(v).cast("int")
        return out

    sup_grid, conf_grid, lift_grid = sorted(supports), sorted(confidences), sorted(lifts)
    tiers = cands.select(
        passed(sup_grid, lambda t: _reaches(c_ab, t, nn)).alias("ts"),
        passed(conf_grid, lambda t: _reaches(c_ab, t, c_a)).alias("tc"),
        passed(lift_grid, lambda t: _reaches(c_ab * nn, t, c_a * c_b)).alias("tl"),
        _reaches(c_ab, default[1], c_a).alias("conf_ok"),
        _reaches(c_ab * nn, default[2], c_a * c_b).alias("lift_ok"),
        _reaches(c_ab, default[0], nn).alias("sup_ok"))
    # Rules meeting thresholds (s, c) are those whose tiers reach both indexes:
    # counts per tier cell, then suffix sums over the small grid.
    cells = {(r["ts"], r["tc"], r["tl"], r["conf_ok"], r["lift_ok"], r["sup_ok"]): r["n"]
             for r in tiers.groupBy("ts", "tc", "tl", "conf_ok", "lift_ok", "sup_ok")
             .agg(F.count(F.lit(1)).alias("n")).collect()}

    def count(si, pred):
        return sum(v for (ts, tc, tl, c_ok, l_ok, s_ok), v in cells.items() if ts > si and pred(tc, tl, c_ok, l_ok))

    default_n = sum(v for (ts, tc, tl, c_ok, l_ok, s_ok), v in cells.items() if s_ok and c_ok and l_ok)
    rows = []
    for si, sup in enumerate(sup_grid):
        for ci, conf in enumerate(conf_grid):
            li = lift_grid.index(default[2]) if default[2] in lift_grid else None
            n_rules = count(si, lambda tc, tl, c_ok, l_ok: tc > ci and (tl > li if li is not None else l_ok))
            rows.append(("A", sup, conf, default[2], n_rules, n_rules - default_n))
        for li, lift in enumerate(lift_grid):
            ci = conf_grid.index(default[1]) if default[1] in conf_grid else None
            n_rules = count(si, lambda tc, tl, c_ok, l_ok: tl > li and (tc > ci if ci is not None else c_ok))
            rows.append(("B", sup, default[1], lift, n_rules, n_rules - default_n))
    return spark.createDataFrame(rows, "grid string, min_support double, min_confidence double, min_lift double, "
                                       "n_rules bigint, change_from_default bigint") \
        .orderBy("grid", "min_support", "min_confidence", "min_lift")


# --------------------------------------------------------------- bootstrap

def poisson_one(u: Column) -> Column:
    """Poisson(1) draw from a uniform value by inverting the distribution function."""
    cdf, k, term = [], 0, math.exp(-1.0)
    acc = 0.0
    while acc < 1 - 1e-12 and k < 20:
        acc += term
        cdf.append(acc)
        k += 1
        term /= k
    expr = F.lit(len(cdf))
    for i in reversed(range(len(cdf))):
        expr = F.when(u < F.lit(cdf[i]), F.lit(i)).otherwise(expr)
    return expr


def resample_weights(replicates: int, seed: int) -> Column:
    """How often an invoice enters each resample: Poisson(1) draws from hashes, the same for any partitioning."""
    def draw(rep: Column) -> Column:
        u = (F.abs(F.xxhash64(F.lit(seed), rep, F.col("invoice"))) % F.lit(1 << 52)) / F.lit(float(1 << 52))
        return poisson_one(u)

    return F.transform(F.sequence(F.lit(0), F.lit(replicates - 1)), draw)


def count_to_consider(need: int, chance: float = 1e-9) -> int:
    """The lowest count from which a Poisson-weighted count reaches ``need`` with more than ``chance``."""
    count = need
    # Chernoff's bound of a Poisson tail, as a logarithm.
    while count > 1 and need - count + 1 + need * math.log((count - 1) / need) > math.log(chance):
        count -= 1
    return count


def weighted_counts(basket_df: DataFrame, itemsets: DataFrame, replicates: int, seed: int) -> DataFrame:
    """(items, counts): each itemset's baskets in every resample, from one pass over the baskets.

    The itemsets are broadcast. They are grouped by all items but the last, so that the baskets which hold these are found once.
    """
    sets = [tuple(r["items"]) for r in itemsets.select("items").collect()]
    position = {item: k for k, item in enumerate(sorted({item for items in sets for item in items}))}
    ends: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for number, items in enumerate(sets):
        *first, last = (position[item] for item in items)
        ends.setdefault(tuple(first), []).append((last, number))
    shared = basket_df.sparkSession.sparkContext.broadcast((position, sorted(ends.items(), key=lambda e: len(e[0]))))
    names = [f"r{k}" for k in range(replicates)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, groups = shared.value
        total = np.zeros((len(sets), replicates))
        for batch in batches:
            weight = np.array(batch["weights"].tolist(), dtype="float64").reshape(-1, replicates)
            has = np.zeros((len(batch), len(known)), dtype=bool)
            for row, items in enumerate(batch["items"]):
                has[row, [known[item] for item in items if item in known]] = True
            holders = {(): np.arange(len(batch))}
            for first, last in groups:
                if first not in holders:
                    before = holders[first[:-1]] if first[:-1] in holders else np.flatnonzero(has[:, first[:-1]].all(axis=1))
                    holders[first] = before[has[before, first[-1]]]
                rows = holders[first]
                columns, numbers = zip(*last, strict=True)
                total[list(numbers)] += has[np.ix_(rows, columns)].T.astype("float64") @ weight[rows]
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[used], columns=names).assign(number=used)

    parts = basket_df.select("items", resample_weights(replicates, seed).alias("weights")).mapInPandas(
        count, ", ".join(f"{name} double" for name in names) + ", number long")
    sums = parts.groupBy("number").agg(*[F.sum(name).alias(name) for name in names])
    numbered = basket_df.sparkSession.createDataFrame([(k, list(items)) for k, items in enumerate(sets)], "number long, items array<string>")
    return numbered.join(sums, "number").select("items", F.array(*[F.col(name).cast("long") for name in names]).alias("counts"))


def bootstrap_rules(basket_df: DataFrame, replicates: int = 20, seed: int = 42, max_len: int = 3,
                    min_support: float = DEFAULT_SUPPORT, min_confidence: float = DEFAULT_CONFIDENCE,
                    min_lift: float = DEFAULT_LIFT) -> DataFrame:
    """Rules of every resample: (rep, antecedents, consequents, support, confidence, lift).

    Each basket enters a resample a Poisson(1) number of times. The baskets are mined once, at a support so much lower that a set which
    is left out would reach ``min_support`` in a resample with a chance below one in a billion; one more pass then counts
    the sets found in all resamples.
    """
    spark = basket_df.sparkSession
    weights = basket_df.select(F.posexplode(resample_weights(replicates, seed)).alias("rep", "k"))
    sizes = {r["rep"]: int(r["n"]) for r in weights.groupBy("rep").agg(F.sum("k").alias("n")).collect() if r["n"]}
    if not sizes:
        return spark.createDataFrame([], "rep int, antecedents array<string>, consequents array<string>, "
                                         "support double, confidence double, lift double")
    n = basket_df.count()
    lowest = count_to_consider(min(min_count(min_support, size) for size in sizes.values()))
    candidates = frequent_itemsets(basket_df, lowest / n, max_len, n)
    counted = cut_lineage(weighted_counts(basket_df, candidates, replicates, seed))
    need = F.create_map(*[F.lit(v) for rep, size in sizes.items() for v in (rep, min_count(min_support, size))])
    total = F.create_map(*[F.lit(v) for rep, size in sizes.items() for v in (rep, size)])
    # The resamples in which a whole set is frequent; its parts are frequent there too.
    frequent = F.filter(F.sequence(F.lit(0), F.lit(replicates - 1)), lambda rep: F.col("counts")[rep] >= need[rep])
    whole = counted.where(F.size("items") >= 2).withColumn("reps", frequent).where(F.size("reps") > 0)
    masks = whole.withColumn("mask", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)))
    split = masks.select(
        "reps", F.col("counts").alias("ab"), F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequents"))
    sides = split.join(counted.select(F.col("items").alias("antecedents"), F.col("counts").alias("a")), "antecedents") \
        .join(counted.select(F.col("items").alias("consequents"), F.col("counts").alias("b")), "consequents")
    rep = F.col("rep")
    each = sides.withColumn("rep", F.explode("reps")).select(
        "rep", "antecedents", "consequents", F.col("ab")[rep].alias("c_ab"), F.col("a")[rep].alias("c_a"), F.col("b")[rep].alias("c_b"), total[rep].alias("n"))
    return each.filter(meets(min_confidence, min_lift, F.col("n"))).select(
        "rep", "antecedents", "consequents", (F.col("c_ab") / F.col("n")).alias("support"),
        (F.col("c_ab") / F.col("c_a")).alias("confidence"),
        (F.col("c_ab") * F.col("n") / (F.col("c_a") * F.col("c_b"))).alias("lift"))


def bootstrap_stability(original: DataFrame, replicate_rules: DataFrame, replicates: int = 20) -> DataFrame:
    """Survival rate of each original rule across resamples, with its band."""
    seen = replicate_rules.groupBy("antecedents", "consequents").agg(F.count_distinct("rep").alias("replicates_present"))
    j = original.join(seen, ["antecedents", "consequents"], "left") \
        .withColumn("replicates_present", F.coalesce("replicates_present", F.lit(0)).cast("bigint"))
    rate = F.col("replicates_present") / F.lit(float(replicates))
    band = (F.when(rate >= 1.0, "always").when(rate >= 0.8, "at_least_80pct")
            .when(rate >= 0.5, "at_least_50pct").otherwise("below_50pct"))
    return j.select(F.array_join("antecedents", ", ").alias("antecedents"),
                    F.array_join("consequents", ", ").alias("consequents"), "support", "confidence", "lift",
                    "replicates_present", rate.alias("survival_rate"), band.alias("stability_band"))


def emergent_rules(original: DataFrame, replicate_rules: DataFrame, n: int = 5, replicates: int = 20) -> DataFrame:
    """Rules found in resamples but not in the original set, most frequent first."""
    new = replicate_rules.join(original.select("antecedents", "consequents"), ["antecedents", "consequents"], "left_anti")
    g = new.groupBy("antecedents", "consequents").agg(
        F.count_distinct("rep").alias("replicates_present"), F.avg("lift").alias("mean_lift"),
        F.avg("support").alias("mean_support"), F.avg("confidence").alias("mean_confidence"))
    top = g.orderBy(F.col("replicates_present").desc(), F.col("mean_lift").desc(), "antecedents", "consequents").limit(n)
    w = Window.orderBy(F.col("replicates_present").desc(), F.col("mean_lift").desc(), "antecedents", "consequents")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.array_join("antecedents", ", ").alias("antecedents"),
                      F.array_join("consequents", ", ").alias("consequents"), F.col("replicates_present").cast("bigint"),
                      (F.col("replicates_present") / F.lit(float(replicates))).alias("frequency"),
                      "mean_support", "mean_confidence", "mean_lift").orderBy("rank")


# ------------------------------------------------------------ browsing

def strongest_first() -> list[Column]:
    """Order of rules by lift. A -> B and B -> A have the same lift, which computing can tear apart in the last digits."""
    return [F.round("lift", 6).desc(), F.col("antecedents").asc(), F.col("consequents").asc()]


def product_rules(rules: DataFrame, typed: DataFrame, descriptions: DataFrame) -> DataFrame:
    """For every product, the rules that have it among their antecedents, ranked within each rule type."""
    j = rules.join(typed.select("antecedents", "consequents", "rule_type"), ["antecedents", "consequents"])
    each = j.withColumn("stock_code", F.explode("antecedents"))
    # Rules are few per product, so the windows stay small.
    order = Window.partitionBy("stock_code", "rule_type").orderBy(*strongest_first())
    return each.withColumn("rank", F.row_number().over(order)).join(descriptions.select("stock_code", "description"), "stock_code", "left").select(
        "stock_code", "description", "rule_type", "rank", "antecedents", "consequents", "confidence", "lift")


def rule_edges(rules: DataFrame, typed: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` strongest rules as edges from one set of products to another."""
    top = rules.orderBy(*strongest_first()).limit(n)
    return top.join(typed, ["antecedents", "consequents"]).select(
        F.array_join("antecedents", ", ").alias("source"), F.array_join("consequents", ", ").alias("target"), "rule_type", "lift")


def rule_network(rules: DataFrame, n: int = 40) -> DataFrame:
    """Nodes touched by the ``n`` strongest rules, with in, out and total degree."""
    top = rules.orderBy(*strongest_first()).limit(n)
    edges = top.select(F.array_join("antecedents", ", ").alias("src"), F.array_join("consequents", ", ").alias("dst"))
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("node").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                    F.sum("o").cast("bigint").alias("out_degree")) \
        .withColumn("degree", (F.col("in_degree") + F.col("out_degree")).cast("bigint")).orderBy("node")


def explore_rules(rules: DataFrame, typed: DataFrame, types: Sequence[str] = (COMPLETE_THE_SET, OFTEN_BOUGHT_WITH),
                  min_lift: float = 2.0, n: int = 10) -> DataFrame:
    """Per rule type: qualifying rule count and the ``n`` strongest rules."""
    j = rules.join(typed.select("antecedents", "consequents", "rule_type"), ["antecedents", "consequents"])
    kept = j.filter(F.col("rule_type").isin(*types) & (F.col("lift") >= min_lift))
    counts = kept.groupBy("rule_type").agg(F.count(F.lit(1)).alias("n_rules"))
    # Rules are a small derived table; the per-type window ranks only them.
    w = Window.partitionBy("rule_type").orderBy(*strongest_first())
    top = kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return top.join(counts, "rule_type").select(
        "rule_type", F.col("rank").cast("int"), "antecedents", "consequents", "lift",
        F.col("n_rules").cast("bigint")).orderBy("rule_type", "rank")


# Reference SQL (DuckDB) of descriptions and baskets, over the cleaned lines ``cl``.
PRODUCT_DESCRIPTIONS_SQL = """
, c AS (SELECT stock_code, description, count(*) n FROM cl WHERE description IS NOT NULL GROUP BY 1, 2),
r AS (SELECT stock_code, description, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) rn
      FROM c)
SELECT codes.stock_code, r.description, coalesce(v.n_variants, 0) AS n_variants
FROM (SELECT DISTINCT stock_code FROM cl) codes
LEFT JOIN r ON r.stock_code = codes.stock_code AND r.rn = 1
LEFT JOIN (SELECT stock_code, count(*) n_variants FROM c GROUP BY 1) v ON v.stock_code = codes.stock_code
"""

BASKETS_SQL = """
SELECT invoice, list_sort(list(DISTINCT stock_code)) AS items, CAST(count(DISTINCT stock_code) AS INTEGER) AS n_items
FROM cl GROUP BY invoice HAVING count(DISTINCT stock_code) >= 2
"""

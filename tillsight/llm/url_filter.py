"""URL filtering by rules, and by templates of paths learnt from the urls that the rules judge.

The paths of each host form a tree of segments. Segments that vary, such as numbers, become wildcards, and
branches whose share of blocked urls can't be told from their neighbours' are merged. A template is rejected
if enough of its judged urls are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import broadcast_if_small, lower_ascii, whole_text
from tillsight.session import cut_lineage

DEPTH = 4
MANY_CHILDREN = 20
RARE_SHARE = 0.05
SURE = 1.96


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path, like ``example.net/en/``) that fits the host or a parent domain, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        same = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits.append(F.when(same & F.startswith(path, F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def shape(segment: Column) -> Column:
    """A segment with its numbers and long hexadecimal names replaced by wildcards."""
    return F.regexp_replace(F.regexp_replace(segment, r"^[0-9a-fA-F-]{16,}", "*"), r"[0-9]+", "*")


def grow(nodes: DataFrame, level: int) -> DataFrame:
    """Extend every template by its branch at one level of the tree, after generalising and merging branches."""
    branch = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
    sums = [F.sum(c).alias(c) for c in ("n", "judged", "blocked")]
    children = nodes.groupBy("host", "template", branch.alias("branch")).agg(*sums)
    parents = children.groupBy("host", "template").agg(
        F.count("*").alias("branches"), *(F.sum(c).alias(f"all_{c}") for c in ("n", "judged", "blocked")))
    share = F.try_divide("all_blocked", "all_judged")
    gap = F.abs(F.try_divide("blocked", "judged") - share)
    alike = (F.col("judged") > 0) & (gap <= SURE * F.sqrt(share * (1 - share) / F.col("judged")))
    variable = (F.col("branches") >= MANY_CHILDREN) & (F.col("n") < RARE_SHARE * F.col("all_n"))
    named = children.join(parents, ["host", "template"]).select(
        "host", "template", "branch",
        F.when(F.col("branch") == "", "").when(variable, "/*").when(alike, "/+").otherwise(F.concat(F.lit("/"), "branch")).alias("name"))
    return nodes.withColumn("branch", branch).join(named, ["host", "template", "branch"]).select(
        "host", "path_shape", "segments", F.concat("template", "name").alias("template"), "n", "judged", "blocked")


def judge_urls(pages: DataFrame, rules: dict[str, str], reject_share: float = 0.8, prior_weight: float = 2.0,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Block or allow every url.

    One row per page: its id, ``host``, ``path``, ``rule`` (the longest that fits, else null), ``verdict`` and
    ``template`` (only where the template decided against the url). ``rules`` map a host and path to ``block`` or
    ``allow``. Where no rule fits, a url is blocked if its template's share of blocked urls, among those that
    rules judge and with ``prior_weight`` more, half of them blocked, is ``reject_share`` or more. The tree has
    DEPTH levels; deeper segments don't tell templates apart. Null urls and those without ``://`` have an empty
    host and path and are allowed. Repeated rows are judged each. Other columns are ignored.
    """
    url = whole_text(url_col)
    split = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    verdicts = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    judged = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("by_rule", verdicts)
    segments = F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, DEPTH)
    judged = judged.withColumn("path_shape", F.array_join(F.transform(segments, shape), "/"))
    nodes = judged.groupBy("host", "path_shape").agg(
        F.count("*").alias("n"), F.count("by_rule").alias("judged"), F.count_if(F.col("by_rule") == "block").alias("blocked"))
    nodes = cut_lineage(nodes.withColumn("segments", F.split("path_shape", "/")).withColumn("template", F.lit("")))
    for level in range(DEPTH):
        nodes = cut_lineage(grow(nodes, level))
    purity = (F.sum("blocked") + prior_weight / 2) / (F.sum("judged") + prior_weight)
    rejected = nodes.groupBy("host", "template").agg(purity.alias("purity")).where(F.col("purity") >= reject_share)
    bad = broadcast_if_small(nodes.join(rejected, ["host", "template"]).select("host", "path_shape", "template"))
    against = F.when(F.col("by_rule").isNull(), F.col("template"))
    return judged.join(bad, ["host", "path_shape"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("by_rule", F.when(against.isNotNull(), "block").otherwise("allow")).alias("verdict"), against.alias("template"))

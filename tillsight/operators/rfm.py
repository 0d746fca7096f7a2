"""Recency, frequency and monetary value per customer, quartile scores and rule segments.

Recency is counted in whole elapsed days (floor of seconds / 86400) from a
customer's last purchase to a reference time: the latest purchase in the
data, or a cutoff. Quartiles are NTILE(4) over all customers ordered by the
metric with ties broken by customer id; the row numbers come from
distributed prefix sums, so no single task ever holds all customers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import elapsed_days, money_sum, round_half_away
from tillsight.functions.numeric import round_money as round_money_value
from tillsight.functions.ordering import ntile_from_row_number, with_row_number
from tillsight.sources.invoices import CLEANED_LINES_SQL

# Rule segments of the quartile scores, in the order they are tested.
RULE_SEGMENTS = ["Champions", "Loyal", "Recent / Promising", "At Risk (was active)", "Hibernating"]
NEWCOMER = "New"


def customer_summary(cl: DataFrame) -> DataFrame:
    """Per customer: first and last invoice time, distinct invoices, exact revenue total."""
    return cl.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_time"),
        F.max("invoice_date").alias("last_time"),
        F.count_distinct("invoice").alias("frequency"),
        money_sum(F.col("revenue")).alias("monetary_raw"),
    )


def latest_from_summary(per_customer: DataFrame) -> DataFrame:
    """One-row frame ``max_t``: the latest invoice time, from the per-customer aggregate."""
    return per_customer.agg(F.max("last_time").alias("max_t"))


def rfm_as_of(cl: DataFrame, as_of: DataFrame | None = None, round_money: bool = True) -> DataFrame:
    """RFM of every customer with lines at or before ``as_of``.

    ``as_of`` is a one-row frame whose first column is the reference time; by
    default the latest invoice time, taken from the per-customer aggregate
    itself so the fact table is scanned once. Frequency counts distinct invoices.
    """
    per_customer = customer_summary(cl)
    if as_of is None:
        # Both the join and the one-row maximum read the cached aggregate, so
        # the fact table is scanned and shuffled once.
        per_customer = per_customer.persist(StorageLevel.MEMORY_AND_DISK)
    ref = latest_from_summary(per_customer) if as_of is None else as_of
    joined = per_customer.crossJoin(F.broadcast(ref))
    ref_col = F.col(ref.columns[0])
    money = round_money_value(F.col("monetary_raw"), 2) if round_money else F.col("monetary_raw")
    return joined.select(
        "customer_id",
        elapsed_days(F.col("last_time"), ref_col).alias("recency_days"),
        F.col("frequency").cast("bigint"),
        money.alias("monetary"),
    )


def rfm(cl: DataFrame) -> DataFrame:
    """RFM at the latest purchase: whole days, distinct invoices, revenue (2 dp)."""
    return rfm_as_of(cl)


def segment_rule(r: Column, f: Column, m: Column) -> Column:
    """Five-way rule label of quartile scores; first match wins."""
    return (F.when((r >= 3) & (f >= 3) & (m >= 3), RULE_SEGMENTS[0])
            .when((r >= 3) & (f >= 2), RULE_SEGMENTS[1])
            .when(r >= 3, RULE_SEGMENTS[2])
            .when((r <= 2) & (f >= 3), RULE_SEGMENTS[3])
            .otherwise(RULE_SEGMENTS[4]))


def quartile(df: DataFrame, metric: str, name: str, n: int, key: str = "customer_id") -> DataFrame:
    """Add NTILE(4) of ``metric`` (ties by ``key``) as column ``name``."""
    ranked = with_row_number(df, [F.col(metric).asc(), F.col(key).asc()], "__rn")
    return ranked.withColumn(name, ntile_from_row_number(F.col("__rn"), F.lit(n), 4)).drop("__rn")


def rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Quartile scores, their total and the rule segment for every customer."""
    n = rfm_df.count()
    scored = quartile(rfm_df, "recency_days", "__qr", n)
    scored = quartile(scored, "frequency", "f_score", n)
    scored = quartile(scored, "monetary", "m_score", n)
    scored = scored.withColumn("r_score", (5 - F.col("__qr")).cast("int"))
    scored = scored.withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    scored = scored.withColumn("segment", segment_rule(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    return scored.select(*rfm_df.columns, "r_score", "f_score", "m_score", "rfm_total", "segment")


def rfm_segment_summary(scored: DataFrame) -> DataFrame:
    """Size and mean recency, frequency (1 dp) and money (2 dp) per rule segment."""
    return scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_away(F.avg("recency_days"), 1).alias("avg_recency_days"),
        round_half_away(F.avg("frequency"), 1).alias("avg_frequency"),
        round_half_away(F.avg("monetary"), 2).alias("avg_monetary"),
    )


def segment_migration(before: DataFrame, now: DataFrame, revenue_since: DataFrame) -> DataFrame:
    """Customers who moved from each earlier segment to each present one, and what they have spent since.

    ``before`` and ``now`` have customer_id and segment, ``revenue_since`` has customer_id and revenue. Customers
    without an earlier segment come from 'New'.
    """
    moves = (now.select("customer_id", F.col("segment").alias("to_segment"))
             .join(before.select("customer_id", F.col("segment").alias("from_segment")), "customer_id", "left")
             .join(revenue_since, "customer_id", "left"))
    pairs = moves.groupBy(F.coalesce("from_segment", F.lit(NEWCOMER)).alias("from_segment"), "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(money_sum(F.col("revenue")), F.lit(0.0)).alias("revenue_since"))
    # One row per pair of segments.
    total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return pairs.select("from_segment", "to_segment", "customers", (F.col("customers") / total).alias("share"), "revenue_since")


def churn_labels(rfm_df: DataFrame, days: int = 90) -> DataFrame:
    """RFM plus the descriptive flag ``churned`` = recency above ``days``."""
    return rfm_df.withColumn("churned", (F.col("recency_days") > days).cast("int"))


def churn_split(labels: DataFrame) -> DataFrame:
    """Count and percentage (1 dp) of customers per churn flag."""
    counts = labels.groupBy("churned").agg(F.count(F.lit(1)).alias("customers"))
    total = labels.agg(F.count(F.lit(1)).alias("__n"))
    return counts.crossJoin(F.broadcast(total)).select(
        "churned", "customers",
        round_half_away(100.0 * F.col("customers") / F.col("__n"), 1).alias("pct"))


def cutoff_before_end(cl: DataFrame, days: int, midnight: bool) -> DataFrame:
    """One-row frame with ``cutoff`` = latest time minus ``days`` (optionally at midnight)."""
    shifted = F.timestamp_add("DAY", F.lit(-days), F.max("invoice_date"))
    cutoff = F.date_trunc("DAY", shifted).cast("timestamp_ntz") if midnight else shifted
    return cl.agg(cutoff.cast("timestamp_ntz").alias("cutoff"))


def rfm_at_cutoff(cl: DataFrame, days: int = 90, cutoff: DataFrame | None = None) -> DataFrame:
    """RFM from lines at or before a cutoff (midnight of max - ``days`` by default).

    Monetary stays unrounded; the cutoff date is attached as 'YYYY-MM-DD'.
    """
    cut = cutoff if cutoff is not None else cutoff_before_end(cl, days, midnight=True)
    before = cl.filter(F.col("invoice_date") <= F.lit(str(cut.first()["cutoff"])).cast("timestamp_ntz"))
    out = rfm_as_of(before, cut, round_money=False)
    return out.crossJoin(F.broadcast(cut.select(F.date_format("cutoff", "yyyy-MM-dd").alias("feature_cutoff_date"))))


# Reference SQL (DuckDB) of RFM and its reports, over the cleaned lines ``cl``.
_CL = "WITH cl AS (" + CLEANED_LINES_SQL + ")"

_RFM_CTE = """
, rfm AS (SELECT customer_id,
                 CAST(floor(date_diff('second', max(invoice_date), (SELECT max(invoice_date) FROM cl)) / 86400)
                      AS BIGINT) AS recency_days,
                 count(DISTINCT invoice) AS frequency,
                 CAST(round(sum(CAST(revenue AS DECIMAL(20,6))), 2) AS DOUBLE) AS monetary
          FROM cl GROUP BY customer_id)
"""

RFM_SQL = _CL + _RFM_CTE + "SELECT * FROM rfm"

_SCORES_CTE = """
, q AS (SELECT *, CAST(5 - ntile(4) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r_score,
               CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
               CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM rfm),
scored AS (SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
                  CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions'
                       WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal'
                       WHEN r_score >= 3 THEN 'Recent / Promising'
                       WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk (was active)'
                       ELSE 'Hibernating' END AS segment FROM q)
"""

RFM_SCORES_SQL = _CL + _RFM_CTE + _SCORES_CTE + "SELECT * FROM scored"

RFM_SEGMENT_REPORT_SQL = _CL + _RFM_CTE + _SCORES_CTE + """
SELECT segment, count(*) AS customers, round(avg(recency_days), 1) AS avg_recency_days,
       round(avg(frequency), 1) AS avg_frequency, round(avg(monetary), 2) AS avg_monetary
FROM scored GROUP BY segment
"""

CHURN_SNAPSHOT_REPORT_SQL = _CL + _RFM_CTE + """
SELECT CAST(recency_days > 90 AS INTEGER) AS churned, count(*) AS customers,
       round(100.0 * count(*) / (SELECT count(*) FROM rfm), 1) AS pct
FROM rfm GROUP BY 1
"""

RFM_AT_CUTOFF_SQL = _CL + """
, c AS (SELECT date_trunc('day', max(invoice_date) - INTERVAL 90 DAY) AS cutoff FROM cl)
SELECT customer_id,
       CAST(floor(date_diff('second', max(invoice_date), (SELECT cutoff FROM c)) / 86400) AS BIGINT) AS recency_days,
       count(DISTINCT invoice) AS frequency, CAST(sum(CAST(revenue AS DECIMAL(20,6))) AS DOUBLE) AS monetary,
       strftime((SELECT cutoff FROM c), '%Y-%m-%d') AS feature_cutoff_date
FROM cl WHERE invoice_date <= (SELECT cutoff FROM c) GROUP BY customer_id
"""

SEGMENT_MIGRATION_SQL = _CL + _RFM_CTE + _SCORES_CTE + """
, cut AS (SELECT date_trunc('day', max(invoice_date) - INTERVAL 90 DAY) AS cutoff FROM cl),
old AS (SELECT customer_id, floor(date_diff('second', max(invoice_date), (SELECT cutoff FROM cut)) / 86400) AS r,
               count(DISTINCT invoice) AS f, sum(CAST(revenue AS DECIMAL(20,6))) AS m
        FROM cl WHERE invoice_date <= (SELECT cutoff FROM cut) GROUP BY customer_id),
oq AS (SELECT customer_id, 5 - ntile(4) OVER (ORDER BY r, customer_id) AS r, ntile(4) OVER (ORDER BY f, customer_id) AS f,
              ntile(4) OVER (ORDER BY m, customer_id) AS m FROM old),
os AS (SELECT customer_id, CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal'
              WHEN r >= 3 THEN 'Recent / Promising' WHEN f >= 3 THEN 'At Risk (was active)' ELSE 'Hibernating' END AS segment FROM oq),
late AS (SELECT customer_id, sum(revenue) AS revenue FROM cl WHERE invoice_date > (SELECT cutoff FROM cut) GROUP BY customer_id)
SELECT coalesce(os.segment, 'New') AS from_segment, scored.segment AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY coalesce(os.segment, 'New')) AS share, coalesce(sum(revenue), 0) AS revenue_since
FROM scored LEFT JOIN os USING (customer_id) LEFT JOIN late USING (customer_id) GROUP BY 1, 2
"""

"""Customer features at a cutoff and the labels that follow it.

Features use only lines at or before the cutoff; the label looks at lines
after it. Both come out of one scan: lines are tagged as before or after the
cutoff, reduced per (customer, invoice, side) and then per customer.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import elapsed_days, money_sum
from tillsight.functions.ordering import exact_quantiles, with_previous, with_row_number
from tillsight.sources.invoices import CLEANED_LINES_SQL

SEED = 42


def cutoff_frame(cl: DataFrame, horizon_days: int) -> DataFrame:
    """One-row frame: ``cutoff`` = latest invoice time minus ``horizon_days`` (time kept)."""
    return cl.agg(F.timestamp_add("DAY", F.lit(-horizon_days), F.max("invoice_date")).cast("timestamp_ntz")
                  .alias("cutoff"))


def _invoice_sides(cl: DataFrame, cutoff: DataFrame) -> DataFrame:
    tagged = cl.crossJoin(F.broadcast(cutoff)).withColumn("before", F.col("invoice_date") <= F.col("cutoff"))
    return tagged.groupBy("customer_id", "invoice", "before").agg(
        F.min("invoice_date").alias("first_time"), F.max("invoice_date").alias("last_time"),
        money_sum(F.col("revenue")).alias("total"), F.count_distinct("stock_code").alias("n_products"),
        F.first("cutoff").alias("cutoff"))


def _features_from_sides(inv: DataFrame, cut: DataFrame) -> DataFrame:
    b = F.col("before")
    per = inv.groupBy("customer_id").agg(
        F.max(F.when(b, F.col("last_time"))).alias("last_time"),
        F.min(F.when(b, F.col("first_time"))).alias("first_time"),
        F.count_if(b).alias("frequency"),
        F.sum(F.when(b, F.col("total"))).alias("monetary"),
        F.avg(F.when(b, F.col("n_products"))).alias("avg_basket_size"),
        F.max((~b).cast("int")).alias("bought_after"),
    ).filter(F.col("frequency") > 0)
    out = per.crossJoin(F.broadcast(cut))
    return out.select(
        "customer_id",
        elapsed_days(F.col("last_time"), F.col("cutoff")).alias("recency_days"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"),
        elapsed_days(F.col("first_time"), F.col("cutoff")).alias("tenure_days"),
        F.col("avg_basket_size").cast("double"),
        F.col("bought_after").cast("int"),
        F.date_format("cutoff", "yyyy-MM-dd").alias("feature_cutoff_date"),
    )


def _gaps_from_sides(inv: DataFrame) -> DataFrame:
    before = inv.filter(F.col("before")).select("customer_id", "invoice", F.col("first_time").alias("t"))
    lagged = with_previous(before, ["t", "invoice"], "customer_id", ["t"])
    gaps = lagged.filter(F.col("prev_t").isNotNull()).withColumn(
        "gap", elapsed_days(F.col("prev_t"), F.col("t")).cast("double"))
    per = gaps.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_gaps"), F.avg("gap").alias("mean_gap"),
                                          F.stddev_samp("gap").alias("sd_gap"))
    return per.select("customer_id", F.col("n_gaps").cast("bigint"),
                      F.col("mean_gap").alias("avg_days_between_orders"),
                      F.when((F.col("mean_gap") != 0) & F.col("sd_gap").isNotNull() & ~F.isnan("sd_gap"),
                             F.col("sd_gap") / F.col("mean_gap")).alias("purchase_regularity"))


def cutoff_features(cl: DataFrame, horizon_days: int) -> DataFrame:
    """RFM, tenure and basket size at the cutoff plus ``bought_after`` (0/1)."""
    cut = cutoff_frame(cl, horizon_days)
    return _features_from_sides(_invoice_sides(cl, cut), cut)


def churn_dataset(cl: DataFrame, horizon: int = 90) -> DataFrame:
    """Churn features and label (1 = no purchase after the cutoff)."""
    f = cutoff_features(cl, horizon)
    return f.select("customer_id", "recency_days", "frequency", "monetary", "tenure_days", "avg_basket_size",
                    (1 - F.col("bought_after")).cast("int").alias("churned"), "feature_cutoff_date",
                    F.lit(horizon).cast("int").alias("label_window_days"))


def purchase_gaps(cl: DataFrame, horizon: int = 30) -> DataFrame:
    """Days between consecutive invoices before the cutoff: count, mean and CV.

    An invoice's time is its earliest line; the previous invoice of the same
    customer comes from a distributed lag, so a customer with a large share of
    all invoices is still spread over many tasks.
    """
    cut = cutoff_frame(cl, horizon)
    return _gaps_from_sides(_invoice_sides(cl, cut))


def propensity_dataset(cl: DataFrame, horizon: int = 30) -> DataFrame:
    """Purchase features at the cutoff, gap statistics (median-filled) and label.

    Features and gaps share one per-invoice aggregate, kept for both uses.
    """
    cut = cutoff_frame(cl, horizon)
    inv = _invoice_sides(cl, cut).persist(StorageLevel.MEMORY_AND_DISK)
    f = _features_from_sides(inv, cut)
    gaps = _gaps_from_sides(inv).select("customer_id", "avg_days_between_orders", "purchase_regularity")
    joined = f.join(gaps, "customer_id", "left")
    long = joined.select(F.explode(F.array(
        F.struct(F.lit("gap").alias("m"), F.col("avg_days_between_orders").alias("v")),
        F.struct(F.lit("reg").alias("m"), F.col("purchase_regularity").alias("v")))).alias("e")) \
        .select(F.col("e.m").alias("m"), F.col("e.v").alias("v"))
    med = exact_quantiles(long, "v", [0.5], ["m"]).groupBy().agg(
        F.max(F.when(F.col("m") == "gap", F.col("quantile"))).alias("__mg"),
        F.max(F.when(F.col("m") == "reg", F.col("quantile"))).alias("__mr"))
    filled = (joined.crossJoin(F.broadcast(med))
              .withColumn("avg_days_between_orders", F.coalesce("avg_days_between_orders", "__mg"))
              .withColumn("purchase_regularity", F.coalesce("purchase_regularity", "__mr")))
    return filled.select(
        "customer_id", "recency_days", "frequency", "monetary", "tenure_days", "avg_basket_size",
        "avg_days_between_orders", "purchase_regularity",
        (F.col("recency_days") / F.greatest(F.col("avg_days_between_orders"), F.lit(1.0))).alias("recency_ratio"),
        F.col("bought_after").cast("int").alias("will_purchase"))


def seeded_hash(key: str, seed: int = SEED):
    """Deterministic pseudo-random order of a key, independent of partitioning."""
    return F.xxhash64(F.lit(seed), F.col(key))


def stratified_flags(df: DataFrame, label: str, test_share: float = 0.2, seed: int = SEED,
                     key: str = "customer_id") -> DataFrame:
    """Add ``is_test``: per label value the first round(share * n) rows in hash order."""
    ranked = with_row_number(df, [F.col(label).asc(), seeded_hash(key, seed).asc(), F.col(key).asc()], "__rn")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    from pyspark.sql import Window
    # One row per label value: the window is tiny.
    sizes = sizes.withColumn("__start", F.coalesce(F.sum("__n").over(
        Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = sizes.withColumn("__k", F.round(F.col("__n") * test_share, 0))
    out = ranked.join(F.broadcast(sizes), label)
    flag = ((F.col("__rn") - F.col("__start")) <= F.col("__k")).cast("int")
    return out.withColumn("is_test", flag).drop("__rn", "__n", "__start", "__k")


def stratified_folds(df: DataFrame, label: str, k: int = 5, seed: int = SEED, key: str = "customer_id") -> DataFrame:
    """Add ``fold`` (0..k-1): position within the label in hash order, modulo k."""
    ranked = with_row_number(df, [F.col(label).asc(), seeded_hash(key, seed + 1).asc(), F.col(key).asc()], "__rn")
    return ranked.withColumn("fold", (F.col("__rn") % k).cast("int")).drop("__rn")


def stratified_split(churn: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """(customer_id, churned, is_test) for the churn dataset."""
    return stratified_flags(churn.select("customer_id", "churned"), "churned", test_share, seed) \
        .select("customer_id", "churned", "is_test")


# Reference SQL (DuckDB) of the churn features, over the cleaned lines ``cl``.
CHURN_DATASET_SQL = "WITH cl AS (" + CLEANED_LINES_SQL + ")" + """
, c AS (SELECT max(invoice_date) - INTERVAL 90 DAY AS cutoff FROM cl),
b AS (SELECT * FROM cl WHERE invoice_date <= (SELECT cutoff FROM c)),
inv AS (SELECT customer_id, invoice, count(DISTINCT stock_code) n FROM b GROUP BY 1, 2),
after AS (SELECT DISTINCT customer_id FROM cl WHERE invoice_date > (SELECT cutoff FROM c))
SELECT customer_id,
       CAST(floor(date_diff('second', max(invoice_date), (SELECT cutoff FROM c)) / 86400) AS BIGINT) AS recency_days,
       count(DISTINCT invoice) AS frequency, CAST(sum(CAST(revenue AS DECIMAL(20,6))) AS DOUBLE) AS monetary,
       CAST(floor(date_diff('second', min(invoice_date), (SELECT cutoff FROM c)) / 86400) AS BIGINT) AS tenure_days,
       (SELECT avg(n) FROM inv WHERE inv.customer_id = b.customer_id) AS avg_basket_size,
       CAST(customer_id NOT IN (SELECT customer_id FROM after) AS INTEGER) AS churned,
       strftime((SELECT cutoff FROM c), '%Y-%m-%d') AS feature_cutoff_date, 90 AS label_window_days
FROM b GROUP BY customer_id
"""

PURCHASE_GAPS_SQL = "WITH cl AS (" + CLEANED_LINES_SQL + ")" + """
, c AS (SELECT max(invoice_date) - INTERVAL 30 DAY AS cutoff FROM cl),
inv AS (SELECT customer_id, invoice, min(invoice_date) t FROM cl WHERE invoice_date <= (SELECT cutoff FROM c)
        GROUP BY 1, 2),
g AS (SELECT customer_id,
             floor(date_diff('second', lag(t) OVER (PARTITION BY customer_id ORDER BY t, invoice), t) / 86400) gap
      FROM inv)
SELECT customer_id, count(gap) AS n_gaps, avg(gap) AS avg_days_between_orders,
       CASE WHEN avg(gap) <> 0 AND count(gap) > 1 THEN stddev_samp(gap) / avg(gap) END AS purchase_regularity
FROM g WHERE gap IS NOT NULL GROUP BY customer_id
"""

PROPENSITY_DATASET_SQL = (
    "WITH base AS (SELECT * FROM (" + CHURN_DATASET_SQL.replace("INTERVAL 90 DAY", "INTERVAL 30 DAY") + ") b0), "
    "gaps AS (SELECT * FROM (" + PURCHASE_GAPS_SQL + ") g0), "
    """j AS (SELECT b.*, g.avg_days_between_orders AS a, g.purchase_regularity AS r
           FROM base b LEFT JOIN gaps g USING (customer_id)),
med AS (SELECT median(a) AS ma, median(r) AS mr FROM j)
SELECT customer_id, recency_days, frequency, monetary, tenure_days, avg_basket_size,
       coalesce(a, ma) AS avg_days_between_orders, coalesce(r, mr) AS purchase_regularity,
       recency_days / greatest(coalesce(a, ma), 1) AS recency_ratio, 1 - churned AS will_purchase
FROM j, med
""")

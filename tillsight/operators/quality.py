"""Data-quality profiles: nulls, key coverage and the marketplace tables.

Profiles are single aggregate passes over each table (``count_if`` per column),
unpivoted into long form; coverage checks use semi and anti joins on
de-duplicated keys so only distinct keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.ordering import exact_quantiles


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and null percentage of every column of ``df``, raw."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    long = wide.select("__rows", F.expr(f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)"))
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("__rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint"),
        F.try_divide(100.0 * F.col("nulls"), "__rows").alias("null_pct"))


def key_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows, nulls and distinct non-null values of selected key columns."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.count_distinct(c).alias(f"d{i}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(columns))
    long = wide.select("__rows", F.expr(f"stack({len(columns)}, {pairs}) as (column_name, nulls, distinct_values)"))
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("__rows").cast("bigint").alias("rows"),
                       F.col("nulls").cast("bigint"), F.col("distinct_values").cast("bigint"))


def join_coverage(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, link: str) -> DataFrame:
    """Share of distinct child keys found in the parent, orphans, and null child rows."""
    keys = child.select(F.col(child_key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    parent_keys = parent.select(F.col(parent_key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    flagged = keys.join(parent_keys.withColumn("hit", F.lit(1)), "k", "left")
    counts = flagged.agg(F.count(F.lit(1)).alias("child_keys"),
                         F.count_if(F.col("hit").isNotNull()).alias("matched_keys"))
    nulls = child.agg(F.count_if(F.col(child_key).isNull()).alias("null_rows"))
    return counts.crossJoin(nulls).select(
        F.lit(link).alias("link"), F.col("child_keys").cast("bigint"), F.col("matched_keys").cast("bigint"),
        (F.col("child_keys") - F.col("matched_keys")).cast("bigint").alias("orphan_keys"),
        F.try_divide(F.col("matched_keys"), F.col("child_keys")).cast("double").alias("matched_share"),
        F.col("null_rows").cast("bigint"))


def order_lines(items: DataFrame, orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Items of orders with the given status, with the order's customer and time.

    Items whose order is unknown have no status and are dropped.
    """
    heads = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_status") \
        .filter(F.col("order_status") == F.lit(status))
    return items.select("order_id", "order_item_id", "product_id").join(heads, "order_id", "inner") \
        .select("order_id", "order_item_id", "product_id", "customer_id", "order_purchase_timestamp", "order_status")


def order_line_counts(lines: DataFrame) -> DataFrame:
    """Distinct orders, customers and products of order lines."""
    return lines.agg(F.count_distinct("order_id").alias("orders"),
                     F.count_distinct("customer_id").alias("customers"),
                     F.count_distinct("product_id").alias("products"))


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Distribution of distinct products per order and the multi-product share."""
    sizes = lines.groupBy("order_id").agg(F.count_distinct("product_id").cast("double").alias("size"))
    moments = sizes.agg(
        F.count(F.lit(1)).alias("orders"), F.avg("size").alias("mean"), F.stddev_samp("size").alias("std"),
        F.min("size").alias("min"), F.max("size").alias("max"),
        F.count_if(F.col("size") > 1).alias("multi_product_orders"))
    q = exact_quantiles(sizes, "size", [0.25, 0.5, 0.75])
    wide = q.agg(*[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n)
                   for p, n in ((0.25, "p25"), (0.5, "median"), (0.75, "p75"))])
    return moments.crossJoin(wide).select(
        F.col("orders").cast("bigint"), "mean", "std", "min", "p25", "median", "p75", "max",
        F.col("multi_product_orders").cast("bigint"),
        F.try_divide(100.0 * F.col("multi_product_orders"), "orders").alias("multi_product_pct"))


def top_order_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Products with the most order-item rows, ties by product id."""
    from pyspark.sql import Window
    g = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("item_rows"),
                                        F.count_distinct("order_id").alias("orders"))
    top = g.orderBy(F.col("item_rows").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("item_rows").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id",
                      F.col("item_rows").cast("bigint"), F.col("orders").cast("bigint"))


# Reference SQL (DuckDB) of the marketplace profiles.
SHOP_DELIVERED_LINES_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, o.customer_id, o.order_purchase_timestamp, o.order_status
FROM shop_order_items i JOIN shop_orders o USING (order_id) WHERE o.order_status = 'delivered'
"""

SHOP_TOP_PRODUCTS_SQL = """
WITH d AS (""" + SHOP_DELIVERED_LINES_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank, product_id,
       count(*) AS item_rows, count(DISTINCT order_id) AS orders
FROM d GROUP BY product_id ORDER BY item_rows DESC, product_id LIMIT 10
"""

SHOP_BASKET_SIZES_SQL = """
WITH d AS (""" + SHOP_DELIVERED_LINES_SQL + """),
s AS (SELECT order_id, CAST(count(DISTINCT product_id) AS DOUBLE) size FROM d GROUP BY 1)
SELECT count(*) AS orders, avg(size) AS mean, stddev_samp(size) AS std, min(size) AS min,
       quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS median, quantile_cont(size, 0.75) AS p75,
       max(size) AS max, count(*) FILTER (WHERE size > 1) AS multi_product_orders,
       100.0 * count(*) FILTER (WHERE size > 1) / count(*) AS multi_product_pct
FROM s
"""

SHOP_KEY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, c in [("shop_orders", "order_id"), ("shop_orders", "customer_id"), ("shop_order_items", "order_id"),
                 ("shop_order_items", "product_id"), ("shop_order_items", "seller_id"),
                 ("shop_customers", "customer_id"), ("shop_customers", "customer_unique_id")])

JOIN_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{link}' AS link, count(*) AS child_keys, count(p.k) AS matched_keys, count(*) - count(p.k) AS orphan_keys, "
    f"count(p.k) / count(*) AS matched_share, (SELECT count(*) FROM {ct} WHERE {ck} IS NULL) AS null_rows "
    f"FROM (SELECT DISTINCT {ck} AS k FROM {ct} WHERE {ck} IS NOT NULL) c "
    f"LEFT JOIN (SELECT DISTINCT {pk} AS k FROM {pt}) p USING (k)"
    for link, ct, ck, pt, pk in [
        ("shop_order_items.order_id -> shop_orders.order_id", "shop_order_items", "order_id", "shop_orders", "order_id"),
        ("shop_orders.customer_id -> shop_customers.customer_id", "shop_orders", "customer_id", "shop_customers",
         "customer_id"),
        ("briefs.evidence_id -> evidence_payloads.evidence_id", "briefs", "evidence_id", "evidence_payloads",
         "evidence_id")])

# Columns of the raw tables profiled by the null report, in table order.
RAW_COLUMNS = {
    "invoice_lines": ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id",
                      "country", "source_file", "loaded_at"],
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"],
    "shop_order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                         "freight_value"],
    "shop_customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                       "customer_state"],
}

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"100.0 * (count(*) - count({c})) / count(*) AS null_pct FROM {t}"
    for t, cols in RAW_COLUMNS.items() for c in cols)

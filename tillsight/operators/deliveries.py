"""Audit of nightly export files: what each delivers again that an earlier file had already delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import money_sum
from tillsight.sources.invoices import keep_condition

# Rows that agree in these are copies of one line; nulls agree with each other.
LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
LINE = ["line", "line2"]


def delivery_audit(raw: DataFrame) -> DataFrame:
    """Per export file: its rows and revenue, repeats within it, and what an earlier file had already delivered.

    A row is redelivered if another file has a copy of it that was loaded earlier. Revenue counts the rows that the
    cleaning rule keeps. Copies from one file and load are one row before anything is compared, so a line
    with very many copies is no larger than others. Lines are told apart by a digest of 96 bits, since
    shuffling their texts takes several times the space.
    """
    # Hashes skip nulls, so where these stand is hashed as well.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in LINE_COLUMNS))
    digest = [how(nulls, *LINE_COLUMNS).alias(name) for how, name in zip((F.xxhash64, F.hash), LINE, strict=True)]
    # The value is the same in all copies of a line, and null where the cleaning rule drops it.
    lines = raw.select(*digest, "source_file", "loaded_at", F.when(keep_condition(), F.col("quantity") * F.col("price")).alias("value"))
    loads = lines.groupBy(*LINE, "source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value"))
    copies = Window.partitionBy(*LINE)
    in_file = Window.partitionBy(*LINE, "source_file").orderBy("loaded_at")
    # The first load of a line, and the first from any other file than that one.
    first = loads.withColumn("first", F.min(F.struct("loaded_at", "source_file")).over(copies))
    other = F.min(F.when(F.col("source_file") != F.col("first.source_file"), F.col("loaded_at"))).over(copies)
    seen = F.when(F.col("source_file") == F.col("first.source_file"), other).otherwise(F.col("first.loaded_at"))
    judged = first.select("source_file", "n", "loaded_at", seen.alias("seen"), (F.row_number().over(in_file) == 1).alias("new_in_file"),
                          F.col("value").isNotNull().alias("kept"), "value")
    again = F.coalesce(F.col("seen") < F.col("loaded_at"), F.lit(False))
    revenue = F.col("value").cast("decimal(20,6)") * F.col("n")

    def total(condition):
        return F.coalesce(money_sum(F.when(condition, revenue)), F.lit(0.0))

    return judged.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).alias("kept_rows"),
        total(F.col("kept")).alias("revenue"), (F.sum("n") - F.count_if(F.col("new_in_file"))).alias("repeated_rows"),
        F.sum(F.when(again, F.col("n")).otherwise(0)).alias("redelivered_rows"), total(F.col("kept") & again).alias("redelivered_revenue"))


DELIVERY_AUDIT_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, *,
                  coalesce(TRY_CAST(trim(customer_id) AS DECIMAL(38,10)) IS NOT NULL AND quantity >= 1 AND price > 0, false) AS kept,
                  hash(invoice, stock_code, description, quantity, invoice_date, price, customer_id, country) AS h
           FROM invoice_lines),
again AS (SELECT DISTINCT a.id FROM r a JOIN r b ON a.h = b.h AND a.source_file <> b.source_file AND b.loaded_at < a.loaded_at
          AND a.invoice = b.invoice AND a.stock_code = b.stock_code AND a.description IS NOT DISTINCT FROM b.description
          AND a.quantity = b.quantity AND a.invoice_date = b.invoice_date AND a.price = b.price
          AND a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.country IS NOT DISTINCT FROM b.country),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT source_file, invoice, stock_code, description, quantity,
      invoice_date, price, customer_id, country FROM invoice_lines) GROUP BY 1)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (kept) AS kept_rows,
       coalesce(sum(quantity * price) FILTER (kept), 0) AS revenue, count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (again.id IS NOT NULL) AS redelivered_rows,
       coalesce(sum(quantity * price) FILTER (kept AND again.id IS NOT NULL), 0) AS redelivered_revenue
FROM r JOIN d USING (source_file) LEFT JOIN again USING (id) GROUP BY source_file
"""

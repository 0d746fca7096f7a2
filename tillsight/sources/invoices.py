"""Invoice-line sources: raw scans, canonical columns and the cleaning rule.

Cleaned lines are the basis of nearly every report: customer ids arrive as
text ('1000123.0', '1000123', padded with spaces, null or empty), so the id is
trimmed and parsed as a number; rows with no usable customer, a quantity below
one or a non-positive price are dropped; revenue is quantity times price.
Repeated and re-delivered rows are kept, as the till exported them.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Canonical names of the required invoice-line fields, in reporting order.
REQUIRED_FIELDS = ["customer_id", "invoice", "quantity", "invoice_date", "price"]

# Canonical name -> header used by the usual retail CSV export.
CSV_HEADERS = {
    "customer_id": "Customer ID",
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "country": "Country",
}

TIME_FIELDS = ["invoice_date", "loaded_at"]
OPTIONAL_FIELDS = {"stock_code": "string", "description": "string", "country": "string"}


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines stored as Parquet."""
    return spark.read.parquet(path)


def _csv_header(spark: SparkSession, file: str, encoding: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), []))


def _parsed(df: DataFrame) -> DataFrame:
    """Typed canonical columns from text; empty text is null, other text stays as it is."""
    df = df.select([F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in df.columns])
    times = {c: F.coalesce(F.col(c).try_cast("timestamp_ntz"), F.try_to_timestamp(F.col(c), F.lit("M/d/yyyy H:mm")).cast("timestamp_ntz"))
             for c in TIME_FIELDS if c in df.columns}
    return df.withColumns({"quantity": F.col("quantity").try_cast("double").try_cast("bigint"), "price": F.col("price").try_cast("double"), **times})


def read_invoice_csv(spark: SparkSession, path: str, headers: dict[str, str] | None = None,
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw invoice lines from CSV exports (a file, a folder or a pattern), with canonical columns.

    ``headers`` maps canonical names to the source headers. Files may order their columns differently and may have further
    ones, which keep their names; a file without a required column is refused. Quoted texts may span lines, so each
    file is read by one task. Optional fields that no file has are null.
    """
    names = {source: name for name, source in (headers or CSV_HEADERS).items()}
    jvm = spark.sparkContext._jvm
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        found = list(pool.map(lambda f: _csv_header(spark, f, encoding), files))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, found, strict=True):
        columns = tuple(names.get(c, c) for c in header)
        absent = [c for c in REQUIRED_FIELDS if c not in columns]
        if absent:
            raise ValueError(f"{file} lacks required fields: {absent}")
        layouts.setdefault(columns, []).append(file)
    if not layouts:
        raise ValueError(f"no CSV file in {path}")
    reader = spark.read.option("header", True).option("encoding", encoding).option("escape", '"').option("multiLine", True)
    parts = [_parsed(reader.schema(", ".join(f"`{c}` string" for c in columns)).csv(some)) for columns, some in layouts.items()]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return df.withColumns({name: F.lit(None).cast(kind) for name, kind in OPTIONAL_FIELDS.items() if name not in df.columns})


def parse_customer_id(col: Column) -> Column:
    """Customer id text -> bigint: trimmed, numeric or null ('50417.0' = '50417')."""
    return F.trim(col).try_cast("decimal(38,10)").try_cast("bigint")


def missing_fields(df: DataFrame, required: list[str] | None = None) -> list[str]:
    """Required canonical fields absent from ``df``, in the required order."""
    return [c for c in (required or REQUIRED_FIELDS) if c not in df.columns]


def check_required(df: DataFrame) -> None:
    """Fail early when a required field is missing."""
    absent = missing_fields(df)
    if absent:
        raise ValueError(f"invoice lines lack required fields: {absent}")


def keep_condition(min_quantity: int = 1, min_price: float = 0.0) -> Column:
    """Row filter of the cleaning rule, on raw columns."""
    return (parse_customer_id(F.col("customer_id")).isNotNull()
            & (F.col("quantity") > F.lit(min_quantity - 1))
            & (F.col("price") > F.lit(min_price)))


def clean_transactions(raw: DataFrame, min_quantity: int = 1, min_price: float = 0.0) -> DataFrame:
    """Cleaned transactions: parsed customer id, kept rows, revenue added.

    Column order follows the published ``transactions`` table; columns of the
    source beyond the canonical ones (such as ``source_file``) follow at the end.
    """
    check_required(raw)
    for name, dtype in OPTIONAL_FIELDS.items():
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast(dtype))
    df = (raw.withColumn("customer_id", parse_customer_id(F.col("customer_id")))
          .filter(F.col("customer_id").isNotNull()
                  & (F.col("quantity") > F.lit(min_quantity - 1))
                  & (F.col("price") > F.lit(min_price)))
          .withColumn("revenue", F.col("quantity") * F.col("price")))
    canonical = ["customer_id", "invoice", "stock_code", "description", "quantity",
                 "invoice_date", "price", "country", "revenue"]
    extra = [c for c in df.columns if c not in canonical]
    return df.select(*canonical, *extra)


def validate_upload(raw: DataFrame) -> DataFrame:
    """One row: raw and kept row counts, missing required fields, a pass flag."""
    absent = missing_fields(raw)
    if absent:
        counts = raw.agg(F.count(F.lit(1)).alias("raw_rows")).withColumn("kept_rows", F.lit(0).cast("bigint"))
    else:
        counts = raw.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(keep_condition()).alias("kept_rows"),
        )
    return counts.select(
        F.col("raw_rows").cast("bigint"),
        F.col("kept_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("kept_rows")).cast("bigint").alias("dropped_rows"),
        F.array(*[F.lit(a) for a in absent]).cast("array<string>").alias("missing_fields"),
        (F.lit(not absent) & (F.col("kept_rows") > 0)).alias("passed"),
    )


# Reference SQL (DuckDB) of the cleaning rule, used as the first step of the
# reports' reference statements: the cleaned lines of view ``invoice_lines``.
CLEANED_LINES_SQL = """
SELECT CAST(TRY_CAST(trim(customer_id) AS DECIMAL(38,10)) AS BIGINT) AS customer_id,
       invoice, stock_code, description, quantity, invoice_date, price, country,
       quantity * price AS revenue, source_file, loaded_at
FROM invoice_lines
WHERE TRY_CAST(trim(customer_id) AS DECIMAL(38,10)) IS NOT NULL AND quantity >= 1 AND price > 0
"""

VALIDATE_UPLOAD_SQL = """
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE TRY_CAST(trim(customer_id) AS DECIMAL(38,10)) IS NOT NULL
                        AND quantity >= 1 AND price > 0) AS kept_rows,
       count(*) - count(*) FILTER (WHERE TRY_CAST(trim(customer_id) AS DECIMAL(38,10)) IS NOT NULL
                        AND quantity >= 1 AND price > 0) AS dropped_rows,
       CAST([] AS VARCHAR[]) AS missing_fields,
       count(*) FILTER (WHERE TRY_CAST(trim(customer_id) AS DECIMAL(38,10)) IS NOT NULL
                        AND quantity >= 1 AND price > 0) > 0 AS passed
FROM invoice_lines
"""

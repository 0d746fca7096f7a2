"""CSV ingestion with header mapping, and the publishing jobs (rerun replaces, export counts rows)."""

from __future__ import annotations

import csv
import os
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillsight.plans import export, sales
from tillsight.plans.store import location
from tillsight.sources.invoices import clean_transactions, read_invoice_csv

# A made-up export in the usual retail layout, Latin-1 encoded, with a quoted comma.
CSV = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country,Channel\n"
    '489434,85048,"CAFÉ LIGHTS, 15CM",12,2009-12-01 07:45:00,6.95,13085.0,United Kingdom,till\n'
    "489435,22350,CAT BOWL,-2,2009-12-01 07:46:00,2.55,13085.0,United Kingdom,web\n"
    "489436,22351,DOG BOWL,3,2009-12-01 07:47:00,2.10,,France,web\n"
)


def test_csv_source_maps_headers_and_keeps_extra_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "lines.csv")
    with open(path, "w", encoding="ISO-8859-1") as fh:
        fh.write(CSV)
    raw = read_invoice_csv(spark, path)
    assert {"customer_id", "invoice", "stock_code", "quantity", "invoice_date", "price", "Channel"} <= set(raw.columns)
    cl = clean_transactions(raw).collect()
    assert len(cl) == 1
    row = cl[0]
    assert row.customer_id == 13085 and row.description == "CAFÉ LIGHTS, 15CM"
    assert abs(row.revenue - 12 * 6.95) < 1e-9 and row.Channel == "till"


def write_export(folder, name, columns, rows):
    with open(os.path.join(folder, name), "w", encoding="UTF-8", newline="") as fh:
        out = csv.writer(fh, lineterminator="\n")
        out.writerow(columns)
        out.writerows([row[c] for c in columns] for row in rows)


def test_csv_ingest_keeps_texts_whatever_the_order_of_columns(spark):
    # Made-up product texts that CSV readers like to damage.
    texts = ["plain", "a, b", 'say "hi"', "back\\slash \\", "two\nlines", "return\r\nand line", "  padded  ", "NA", "null", "é e\u0301", "", '"', "'", "#x"]
    rows = [{"Invoice": str(i), "StockCode": "A", "Description": text, "Quantity": "12.0", "InvoiceDate": "2024-01-02 03:04:05.678901",
             "Price": "0.1", "Customer ID": " 7.0 ", "Country": "", "loaded_at": "2024-01-03 00:00:00"} for i, text in enumerate(texts)]
    dropped = {**rows[0], "Invoice": "x", "Quantity": "-1"}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_export(folder, "a b.csv", list(rows[0]), [*rows[::2], dropped])
    write_export(folder, "c.csv", list(rows[0])[::-1], rows[1::2])
    for _ in range(2):
        got = {int(r.invoice): r for r in sales.csv_ingest(spark, folder).collect()}
        assert [got[i].description for i in range(len(texts))] == [text or None for text in texts]
    first = got[0]
    assert (first.customer_id, first.quantity, first.price, first.country) == (7, 12, 0.1, None)
    assert (first.invoice_date, first.loaded_at) == (datetime(2024, 1, 2, 3, 4, 5, 678901), datetime(2024, 1, 3))
    report = spark.read.parquet(location(spark, folder, "ingest_report")).first()
    assert tuple(report) == (len(texts) + 1, len(texts))
    write_export(folder, "d.csv", ["Invoice", "Quantity", "Price", "Customer ID"], rows)
    with pytest.raises(ValueError, match="d.csv lacks required fields: \\['invoice_date'\\]"):
        sales.csv_ingest(spark, folder)


def test_ingest_publishes_and_replaces(spark, sf001):
    first = sales.ingest_transactions(spark, sf001).count()
    second = sales.ingest_transactions(spark, sf001).count()
    assert first == second
    summary = spark.read.parquet(location(spark, sf001, "transactions_summary")).first()
    tx = spark.read.parquet(location(spark, sf001, "transactions"))
    assert summary.n_customers == tx.select("customer_id").distinct().count()
    report = spark.read.parquet(location(spark, sf001, "ingest_report")).first()
    assert report.kept_rows == first


def test_export_builds_what_is_missing(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(data_root, "sf0.001", "invoice_lines.parquet"), folder)
    builders = {("invoice_lines",): [sales.ingest_transactions, sales.churn_snapshot_report, sales.cohort_retention],
                ("invoice_lines", "return_links"): [sales.net_sales]}
    out = {r.table_name: r.rows for r in export.export_tables(spark, folder, builders).collect()}
    assert set(out) == {"rfm", "transactions_summary", "ingest_report", "churn_labels", "cohort_retention"}
    assert out["rfm"] == out["churn_labels"] == spark.read.parquet(location(spark, folder, "rfm")).count()


def test_cleaning_never_changes_other_columns(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "invoice_lines.parquet"))
    cl = clean_transactions(raw)
    kept = raw.filter(F.trim("customer_id").try_cast("decimal(38,10)").isNotNull()
                      & (F.col("quantity") >= 1) & (F.col("price") > 0))
    cols = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "country", "source_file",
            "loaded_at"]
    assert cl.select(*cols).exceptAll(kept.select(*cols)).count() == 0
    assert cl.count() == kept.count()

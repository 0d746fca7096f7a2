"""Stored tables under overlapping jobs and changed inputs; odd and empty rows in every source."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pandas as pd
from tillsight.operators.quality import null_profile
from tillsight.plans import store
from tillsight.session import TABLES_DIR_KEY, tables_root
from tillsight.sources.invoices import clean_transactions, read_invoice_csv

LINES = ("invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, price double, "
         "customer_id string, country string")


def test_overlapping_jobs_do_not_disturb_each_other(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input.parquet"))

    def job(k):
        return store.published(spark, str(tmp_path), "numbers", lambda: spark.range(1000).repartition(4)).count()

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(job, range(12))) == [1000] * 12
    before = store.read_published(spark, str(tmp_path), "numbers")
    store.publish(spark, str(tmp_path), "numbers", spark.range(5))
    assert before.count() == 1000 and store.read_published(spark, str(tmp_path), "numbers").count() == 5


def test_tables_go_to_the_warehouse_on_a_cluster_too():
    settings = {"spark.sql.warehouse.dir": "file:/mnt/shared/spark-warehouse/"}
    cluster = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="spark://head:7077"))
    assert tables_root(cluster) == "file:/mnt/shared/spark-warehouse"
    settings[TABLES_DIR_KEY] = "hdfs:///tables"
    assert tables_root(cluster) == "hdfs:///tables"


def test_changed_input_gives_new_tables_in_the_same_session(spark, tmp_path):
    folder = tmp_path / "input.parquet"

    def total():
        return store.published(spark, str(tmp_path), "total", lambda: spark.read.parquet(str(folder))).count()

    spark.range(3).write.parquet(str(folder))
    assert total() == 3
    spark.range(7).write.mode("overwrite").parquet(str(folder))
    assert total() == 7


def test_csv_quantities_and_long_ids(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
                    "1,10001,CUP,12.0,2024-01-02 10:00:00,2.5,50417.0,France\n"
                    "2,10001,CUP,3,1/2/2024 10:05,2.5,12345678901234567890,France\n"
                    "3,10001,CUP,many,2024-01-02 10:00:00,2.5,7,France\n")
    rows = clean_transactions(read_invoice_csv(spark, str(path))).collect()
    assert [(r.customer_id, r.quantity, r.revenue) for r in rows] == [(50417, 12, 30.0)]

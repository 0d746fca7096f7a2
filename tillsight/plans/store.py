"""Published tables: derived results written once per input and read by later jobs.

Jobs communicate through Parquet tables under the session's table root, the
way the nightly pipeline hands results from one step to the next. A table is
keyed by a fingerprint of the input tables (names, sizes, modification times)
and the library's table version, so a changed input never reuses a stale
result. Each write makes a version in a folder of its own, and readers take the
latest whose ``_SUCCESS`` marker exists: jobs that overlap or die don't harm each
other. Old versions stay; remove them when no job reads them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillsight.session import namespace_of, table_path

TABLE_VERSION = "5"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    fs, root = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()) if fs.exists(root) else []


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash of each input table's name, modification time, number of files and size, as they are now."""
    fs, hpath = _fs(spark, data_dir)
    digest = hashlib.sha1(TABLE_VERSION.encode())
    if fs.exists(hpath):
        for table in sorted(fs.listStatus(hpath), key=lambda t: t.getPath().getName()):
            size = fs.getContentSummary(table.getPath())
            digest.update(f"{table.getPath()}|{table.getModificationTime()}|{size.getFileCount()}|{size.getLength()}".encode())
    else:
        digest.update(data_dir.encode())
    return digest.hexdigest()[:12]


def dataset_namespace(spark: SparkSession, data_dir: str) -> str:
    """Folder name of the tables derived from one input folder."""
    return f"{namespace_of(data_dir)}-{input_fingerprint(spark, data_dir)}"


def _new_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder that no other job writes to; later versions sort after earlier ones."""
    folder = table_path(spark, name, dataset_namespace(spark, data_dir))
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex}"


def location(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Folder of the latest complete version of a table or model, or None."""
    fs, folder = _fs(spark, table_path(spark, name, dataset_namespace(spark, data_dir)))
    if not fs.exists(folder):
        return None
    versions = sorted((v.getPath().toString() for v in fs.listStatus(folder)), reverse=True)
    return next((v for v in versions if path_exists(spark, f"{v}/_SUCCESS")), None)


def published_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of all tables and models with a complete version for this input."""
    names = folders(spark, table_path(spark, "", dataset_namespace(spark, data_dir)).rstrip("/"))
    return [name for name in names if location(spark, data_dir, name)]


def publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the latest version of table ``name`` and read it back."""
    path = _new_version(spark, data_dir, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def publish_model(spark: SparkSession, data_dir: str, name: str, model: PipelineModel) -> None:
    """Save a fitted pipeline as the latest version of model ``name``."""
    path = _new_version(spark, data_dir, name)
    model.save(path)
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def published(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Table ``name`` for this input: read it if complete, else build and publish it."""
    found = read_published(spark, data_dir, name)
    return publish(spark, data_dir, name, build()) if found is None else found


def read_published(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Table ``name`` for this input if it has been published, else None."""
    path = location(spark, data_dir, name)
    return None if path is None else spark.read.parquet(path)

"""Session helpers: building a session, and the shared folders jobs write to.

Jobs that publish tables write them below a table root. On a cluster this is
a shared folder named by the session (``spark.tillsight.tables.dir``, else the
SQL warehouse folder). Lineage cuts use the session's ``spark.checkpoint.dir``;
a folder under the table root is set only when the session names none.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES_DIR_KEY = "spark.tillsight.tables.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tillsight", extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings every query relies on (zone-less times read in UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tables_root(spark: SparkSession) -> str:
    """Folder under which published tables live.

    A path doesn't tell whether machines share it (a mounted folder looks like a local one), so none is refused.
    """
    return (spark.conf.get(TABLES_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def table_path(spark: SparkSession, name: str, namespace: str | None = None) -> str:
    """Location of a published table; ``namespace`` separates data sets."""
    parts = [tables_root(spark)]
    if namespace:
        parts.append(namespace)
    parts.append(name)
    return "/".join(parts)


def namespace_of(data_dir: str) -> str:
    """Namespace for tables derived from one input folder: its base name."""
    return os.path.basename(os.path.normpath(data_dir)) or "default"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{tables_root(spark)}/_checkpoints/{uuid.uuid4().hex}"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""Session settings the jobs rely on.

Jobs that cut lineage or keep progress (checkpoints, streaming state, landing
folders) write below the shared folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the session and never
invented here, so every executor sees the same place.
"""

from __future__ import annotations

import tempfile
from contextlib import contextmanager
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session (``spark.checkpoint.dir``). Only in local mode, where
    the one machine is the whole cluster, a fresh temporary folder is taken
    when none is set; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoint-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the checkpoint root and read from there, in columns and compressed."""
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_partitions(df, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` holds rows for."""
    spark = df.sparkSession
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    spark.catalog.refreshTable(table)


def replace_partition(df, table: str, column: str, value) -> None:
    """Write ``df`` as the one partition of ``table`` in which ``column`` is ``value``, replacing it if it is there."""
    rows = df.withColumn(column, value)
    if df.sparkSession.catalog.tableExists(table):
        overwrite_partitions(rows, table)
    else:
        rows.write.format("parquet").partitionBy(column).saveAsTable(table)

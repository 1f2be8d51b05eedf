"""Keyed merge of a batch into a table: update matched keys, insert new ones.

The rule is "latest wins": for each key the row with the greatest ordering
tuple is kept. Merging is a union with the current rows followed by a
partially aggregated ``max_by`` per key, so re-merging a batch changes nothing
and the final table does not depend on how rows were split into batches.

When the table is partitioned, only the partitions the batch touches are read
and rewritten (dynamic partition overwrite); other partitions stay as they
are. The merged rows are saved in the session's shared checkpoint folder
before the write, since a table cannot be overwritten by a plan that
still reads it.

An unpartitioned table is a view over its current version. A merge writes a
new version and points the view to it in one step once the write is complete,
so a merge that fails at any point leaves the rows of the one before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import overwrite_partitions, saved


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple."""
    values = [c for c in rows.columns if c not in keys]
    won = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*[F.col(c) for c in order])).alias("_w")
    )
    return won.select(*keys, *[F.col("_w")[c].alias(c) for c in values])


VERSION = "strata.version"


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table that holds the current version of ``name``; None if ``name`` is no versioned table."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "VIEW":
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {name} ('{VERSION}')").first()
    return found["value"]


def switch_version(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as the next version of ``name``, then make it the current one; ``rows`` may read ``name``."""
    spark = rows.sparkSession
    before = current_version(spark, name)
    version = f"{name}_v{uuid.uuid4().hex[:10]}"
    rows.write.format("parquet").saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{VERSION}' = '{version}') AS SELECT * FROM {version}")
    if before:
        spark.sql(f"DROP TABLE IF EXISTS {before}")
    return spark.table(name)


def merge_latest(
    batch: DataFrame,
    table: str,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``table`` (created when missing) and return the table."""
    spark = batch.sparkSession
    exists = spark.catalog.tableExists(table)
    if not partition_by:
        rows = spark.table(table).unionByName(batch.select(*spark.table(table).columns)) if exists else batch
        return switch_version(latest_per_key(rows, keys, order), table)
    incoming = latest_per_key(batch, keys, order)
    if not exists:
        incoming.write.format("parquet").partitionBy(partition_by).saveAsTable(table)
        return spark.table(table)
    incoming = saved(incoming, "merge-batch")
    current = spark.table(table)
    touched = current.join(incoming.select(partition_by).distinct(), partition_by, "left_semi")
    merged = latest_per_key(touched.unionByName(incoming.select(*current.columns)), keys, order)
    overwrite_partitions(saved(merged, "merged"), table)
    return spark.table(table)

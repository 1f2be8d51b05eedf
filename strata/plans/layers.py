"""Layer tables of a run: stamped names, create-or-replace writes and drops.

A run writes its layers as ``<base>_<stamp>`` (raw), ``<base>_<stamp>_flat``
and ``<base>_<stamp>_stage``. The stamp is the run time written
``MMddyyyy_HH_mm_ss``; a caller may pass a run id instead, since two runs in
the same second would otherwise share names and the later would replace the
earlier.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.operators.upsert import current_version
from strata.session import session_setting

LAYERS = ("raw", "flat", "stage")


def run_stamp(run_time: datetime | None = None) -> str:
    """The run time written month, day, year, hour, minute, second."""
    return (run_time or datetime.now()).strftime("%m%d%Y_%H_%M_%S")


def layer_names(base: str, run_time: datetime | None = None, run_id: str | None = None) -> dict[str, str]:
    """Table names of the three layers of one run."""
    stamp = run_id if run_id is not None else run_stamp(run_time)
    raw = f"{base}_{stamp}"
    return {"raw": raw, "flat": f"{raw}_flat", "stage": f"{raw}_stage"}


def unique_name(base: str) -> str:
    """A table name of its own for one run: ``base`` plus a random suffix."""
    return f"{base}_{uuid.uuid4().hex[:10]}"


# Room for the distinct values of a column in one part of a Parquet file, so that long repeated ones are stored once.
_DISTINCT_VALUES = {"parquet.dictionary.page.size": str(64 << 20)}


def write_whole_values(df: DataFrame, name: str, repeated: bool = False) -> DataFrame:
    """:func:`write_table` for rows with large VARIANT values.

    Spark would split each value into columns, encode every field of every copy
    and put the values together again when they are read. Here they are kept
    whole. With ``repeated``, equal values are stored once and referred to.
    """
    with session_setting(df.sparkSession, "spark.sql.variant.inferShreddingSchema", "false"):
        return write_table(df, name, **(_DISTINCT_VALUES if repeated else {}))


def write_table(df: DataFrame, name: str, file_format: str = "parquet", **options: str) -> DataFrame:
    """Create or replace table ``name`` with ``df`` and return the table as written.

    Re-running under the same name replaces the content and schema; nothing
    is appended. The new content is written in full under a name of its own
    before the old table goes, so a write that fails leaves the old one as it
    was. The returned frame reads the table, not the input plan.
    """
    spark = df.sparkSession
    new = unique_name(f"{name}_new")
    df.write.format(file_format).options(**options).saveAsTable(new)
    drop_tables(spark, [name])
    spark.sql(f"ALTER TABLE {quote(new)} RENAME TO {quote(name)}")
    return spark.table(name)


def drop_tables(spark: SparkSession, names: list[str]) -> None:
    """Drop tables, and versioned tables with their current version, now (idempotent)."""
    for name in names:
        if version := current_version(spark, name):
            spark.sql(f"DROP VIEW {quote(name)}")
            name = version
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))

"""What the operators of this package share: table access, stored intermediate tables, running totals."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import work_folder

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Where the tables are that :func:`stored` wrote in this run.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    This cuts the lineage at a place that every executor can read, so a lost
    executor costs only its own running tasks. The folder goes when the
    application ends.
    """
    spark = df.sparkSession
    folder = work_folder(spark, purpose)
    df.write.parquet(folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    table = spark.read.schema(df.schema).parquet(folder)
    _FOLDERS[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what :func:`stored` wrote for ``tables``, and shuffle files that nothing refers to any more.

    Loops call it on the table of the step before, so that they need the disk of
    one step only. Spark deletes shuffle files when the JVM collects garbage.
    """
    context = tables[0].sparkSession.sparkContext
    for table in tables:
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    context._jvm.System.gc()


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold set aside for testing, by the checksum of its id as text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _sums_in_task(batches: Iterator[pa.RecordBatch], group: str, value: str) -> Iterator[pa.RecordBatch]:
    """Add to each row its task's number and the total of its group's earlier rows in this task."""
    task = TaskContext.get().partitionId()
    last, carried = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column(group).to_numpy(zero_copy_only=False)
        values = batch.column(value).to_numpy(zero_copy_only=False)
        before = np.cumsum(values) - values
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        before -= np.repeat(before[starts], np.diff(np.r_[starts, len(groups)]))
        if groups[0] == last:
            before[: starts[1] if len(starts) > 1 else None] += carried
        last, carried = groups[-1], int(before[-1] + values[-1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(groups), task, np.int32)), pa.array(before.astype(np.int64))],
            names=[*batch.schema.names, "_task", "_before"],
        )


def running_totals(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with the total of ``value`` over the earlier rows of its group, as column ``name``.

    ``group`` is an integer column and ``value`` a long column, both without
    nulls. The rows are dealt by ranges of (group, order), so a group of any
    size is spread over many tasks. Each task sums its own rows; one total per
    task and group is then added up and joined back.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField("_task", T.IntegerType()), T.StructField("_before", T.LongType())])
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    summed = stored(ranged.mapInArrow(lambda batches: _sums_in_task(batches, group, value), schema), "running-totals")
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (
        summed.groupBy(group, "_task")
        .agg(F.sum(value).alias("_total"))
        .select(group, "_task", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    # Stored, so that its size is known and the rows stay in place where it is small.
    tasks = stored(tasks, "task-totals")
    return (
        summed.join(tasks, [group, "_task"])
        .withColumn(name, F.col("_before") + F.col("_offset"))
        .drop("_task", "_before", "_offset")
    )

"""Reshaping documents into rows: sibling lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import blank_to_null


def zip_lists(df: DataFrame, list_cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per position of several equally long array columns.

    Fails the job when the arrays of a row differ in length.
    """
    sizes = [F.coalesce(F.size(c), F.lit(0)) for c in list_cols]
    same = F.lit(True)
    for s in sizes[1:]:
        same = same & (s == sizes[0])
    checked = df.select(
        *(keep or []),
        F.when(same, F.arrays_zip(*[F.col(c) for c in list_cols]))
        .otherwise(F.raise_error(F.lit("sibling lists differ in length")))
        .alias("_z"),
    )
    rows = checked.select(*(keep or []), F.posexplode("_z").alias("pos", "_r"))
    return rows.select(
        *(keep or []),
        F.col("pos").cast("int").alias("pos"),
        *[blank_to_null(F.col("_r")[c]).alias(c) for c in list_cols],
    )

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches, as columns ``node`` and ``component``.

    ``links`` holds two long columns ``a`` and ``b`` without nulls. Two steps
    repeat until nothing changes: every node points its larger neighbours to
    the smallest of its neighbours, then its smaller ones. A path halves in each
    round, and a component of any size stays a table of links, never one row.
    """
    links = stored(_oriented(links), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("b") > F.col("a"))
        links = stored(_to_smallest(_oriented(larger), F.lit(True)), "links")
    pointed = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pointed.union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _oriented(links: DataFrame) -> DataFrame:
    """Links from the larger node to the smaller one, each once."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, which) -> DataFrame:
    """Point the chosen neighbours of each node, and the node itself, to the node's smallest neighbour."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = links.where(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _oriented(moved.union(smallest.select("a", F.col("m").alias("b"))))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

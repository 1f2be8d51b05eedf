"""Turn a raw corpus into training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``docs`` is what
the stage before it kept, ``sf_dir`` the folder with the labels and the
benchmark. All stages but the last return the columns of ``docs``, whatever
they are; they need ``doc_id``, ``text`` and, for mixing, ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import WORD, stored, table, text_or_empty
from strata.llm.decontamination import find_passages
from strata.llm.mixing import mix_sources
from strata.llm.quality import GOOD, score_quality
from strata.llm.sharding import shard_rows
from strata.llm.similarity import group_similar

SHARDS = 8


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row``, so that no column of a stage can clash with its own."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; empty ones are judged like any other."""
    return score_quality(_whole(docs), table(spark, sf_dir, "labels")).where(F.col("score") >= GOOD).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies share four fifths of their five-word shingles. Documents without
    words have no copies and stay; of rows that repeat both id and text, one stays.
    """
    named = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text")).alias("id"))
    groups = group_similar(named.select("id", F.col("row.text").alias("text")))
    first = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("kept")).distinct()
    return named.join(first, named["id"].eqNullSafe(first["kept"]), "left_semi").dropDuplicates(["id"]).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    found = find_passages(_whole(docs), table(spark, sf_dir, "benchmark"))
    return found.where(F.size("found.hit_spans") == 0).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight: documents beyond the budget go, those of small sources repeat."""
    sized = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "source",
        F.xxhash64("text").alias("text"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
    )
    mixed = mix_sources(sized, ["doc_id", "text"])
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``: near equal bytes in each shard, equal texts together."""
    text = text_or_empty()
    sized = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot"))).alias("row"),
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.xxhash64(text).alias("_group"),
    )
    return shard_rows(sized, SHARDS, ["doc_id"]).select("row.*", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

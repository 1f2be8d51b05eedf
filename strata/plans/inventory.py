"""Inventories over documents of any shape: leaves, paths, tags and dotted keys.

These jobs shred each well-formed document once (``strata.operators.shred``)
and do all counting with Spark aggregations, which combine partial counts
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.reshape import zip_lists
from strata.operators.shred import dotted_rows, leaf_rows, path_summaries
from strata.plans.documents import all_landing, parse_kind
from strata.sources.landing import landing_table


def landed_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source``, ``doc_id``, ``xml`` of the files of the three landing tables; shredding skips broken ones."""
    return all_landing(spark, base_dir).select("source", "doc_id", "xml")


def xml_leaf_shred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every leaf value of every well-formed document with its full path and positions."""
    return leaf_rows(landed_docs(spark, base_dir))


def xml_schema_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every path seen per landing table: attribute or element, frequency, repetition, text."""
    s = path_summaries(landed_docs(spark, base_dir))
    return s.groupBy("source", "path").agg(
        F.first("kind").alias("kind"),
        F.countDistinct("doc_id").alias("n_docs"),
        F.sum("n_occurrences").alias("n_occurrences"),
        F.max("max_siblings").cast("int").alias("max_siblings"),
        F.max(F.col("has_text").cast("int")).cast("boolean").alias("has_text"),
    )


def xml_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elements per tag name per landing table, and how many files contain each."""
    s = path_summaries(landed_docs(spark, base_dir)).where(F.col("kind") == "element")
    per_doc = s.groupBy("source", "tag", "doc_id").agg(F.sum("n_occurrences").alias("n"))
    return per_doc.groupBy("source", "tag").agg(
        F.sum("n").alias("n_elements"), F.count(F.lit(1)).alias("n_docs")
    )


def flatten_dotted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each portfolio document collapsed into dotted keys from the root tag, stopping at lists."""
    return dotted_rows(landing_table(spark, base_dir, "stock_docs"))


def zip_sibling_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair the authors and the titles of each catalog by position.

    Each list holds the elements that the catalog really has, so one that lacks
    an author or a title has lists of different lengths. That fails the job:
    paired on, every book after the gap would get another one's author.
    """
    parsed = parse_kind(landing_table(spark, base_dir, "book_docs"), "books").where(F.col("doc.ok"))
    lists = parsed.select("doc_id", *(F.array_compact(F.col(f"doc.root.book.{f}")).alias(f) for f in ("author", "title")))
    return zip_lists(lists, ["author", "title"], keep=["doc_id"])

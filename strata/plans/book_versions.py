"""The books' whole history as a versioned table, and current books written back out as XML catalogs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.upsert import merge_latest
from strata.plans import schemas
from strata.plans.documents import book_fields, book_records
from strata.plans.layers import drop_tables, unique_name, write_table
from strata.plans.merges import arrival_batches, books_upsert
from strata.session import checkpoint_root, overwrite_partitions
from strata.sources.landing import landing_table, xml_files
from strata.streaming.jobs import book_rows_for_merge

#: Partitions of the history tables; a batch rewrites only those that its books are in.
PARTS = 16
VERSION_COLUMNS = ("book_id", "version_no", "valid_from", "valid_to", "n_records", *schemas.BOOK_FIELDS)


# History -----------------------------------------------------------------------


def book_versions(records: DataFrame) -> DataFrame:
    """Runs of consecutive records of a book with equal content, each with the span in which it was current."""
    of_book = Window.partitionBy("book_id").orderBy("arrived_at", "doc_id", "book_pos")
    content = F.struct(*schemas.BOOK_FIELDS)
    opened = F.lag("_content").over(of_book).isNull() | ~F.col("_content").eqNullSafe(F.lag("_content").over(of_book))
    numbered = records.withColumn("_content", content).withColumn("_opened", opened.cast("int"))
    numbered = numbered.withColumn("version_no", F.sum("_opened").over(of_book).cast("int"))
    versions = numbered.groupBy("part", "book_id", "version_no").agg(
        F.min("arrived_at").alias("valid_from"), F.count("*").alias("n_records"), F.first("_content").alias("_content")
    )
    following = F.lead("valid_from").over(Window.partitionBy("book_id").orderBy("version_no"))
    return versions.withColumn("valid_to", following).select(*VERSION_COLUMNS[:5], "_content.*", "part")


def merge_history(batch: DataFrame, table: str) -> DataFrame:
    """Merge a batch of book records into the history ``table`` and return it.

    Every record is kept once in ``<table>_records``, and the versions of the books
    in the batch's partitions are derived from theirs. So a record that comes late
    splits the span that it falls into, spans that it makes equal are joined, and a
    batch merged again changes nothing, in whatever order batches come.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    rows = batch.withColumn("part", F.pmod(F.xxhash64("book_id"), F.lit(PARTS)).cast("int")).checkpoint(eager=True)
    order = ["arrived_at", "doc_id", "book_pos"]
    records = merge_latest(rows, f"{table}_records", ["part", "book_id", *order], order, partition_by="part")
    touched = records.join(F.broadcast(rows.select("part").distinct()), "part", "left_semi")
    versions = book_versions(touched)
    if spark.catalog.tableExists(table):
        overwrite_partitions(versions, table)
    else:
        versions.write.format("parquet").partitionBy("part").saveAsTable(table)
    return spark.table(table).select(*VERSION_COLUMNS)


def books_history(spark: SparkSession, base_dir: str, table: str | None = None, n_batches: int = 3) -> DataFrame:
    """Every version of every book, merged from the catalog files in the order in which they arrived."""
    table = table or unique_name("books_history")
    drop_tables(spark, [table, f"{table}_records"])
    for batch in arrival_batches(landing_table(spark, base_dir, "book_docs"), n_batches):
        merge_history(book_rows_for_merge(book_records(batch)), table)
    return spark.table(table).select(*VERSION_COLUMNS)


# Catalog export ------------------------------------------------------------------

# What would end markup or be changed by an XML reader if it stood there as it is.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;", "\n": "&#10;", "\t": "&#9;"}
IN_TEXT = ("&", "<", ">", "\r")


def escaped(text: Column, characters=tuple(ESCAPES)) -> Column:
    """Text as it stands in an XML attribute, or in an element if only the characters ``IN_TEXT`` are given."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(ESCAPES[character]))
    return text


def book_elements(books: DataFrame) -> DataFrame:
    """Each book as one XML element: its id as attribute, then a child for each field that is not null."""
    children = [F.concat(F.lit(f"<{f}>"), escaped(F.col(f), IN_TEXT), F.lit(f"</{f}>")) for f in schemas.BOOK_FIELDS]
    opened = F.concat(F.lit('<book id="'), escaped(F.col("book_id")), F.lit('">'))
    return books.select(F.concat(opened, F.concat_ws("", *children), F.lit("</book>")).alias("value"))


def export_catalogs(books: DataFrame, name: str) -> DataFrame:
    """Write books as XML catalogs to the table ``name``, whose files are the catalogs, and return them as landing rows.

    Each task writes one file. The new files take the place of an earlier export
    only once all are written, so an export that fails leaves those readable.
    """

    def enclosed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"value": ['<?xml version="1.0" encoding="UTF-8"?>', "<catalog>"]})
        yield from batches
        yield pa.RecordBatch.from_pydict({"value": ["</catalog>"]})

    written = write_table(book_elements(books).mapInArrow(enclosed, "value string"), name, "text")
    return xml_files(books.sparkSession, written.inputFiles())


def books_catalog_export(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The current books, read back from the catalog files that they were written to."""
    files = export_catalogs(books_upsert(spark, base_dir), table or unique_name("books_export"))
    return book_records(files).select(*book_fields(F.col("book")))

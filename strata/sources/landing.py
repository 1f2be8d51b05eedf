"""Landing tables and XML file sources.

A landing table has one row per XML file as it arrived: ``doc_id``,
``location``, ``path``, ``arrived_at`` and the whole text in ``xml``. Files on
a file system can be brought into the same shape with ``xml_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_COLUMNS = ("doc_id", "location", "path", "arrived_at", "xml")

# Session setting: number of tasks that a landing table is dealt out to.
SPREAD_SETTING = "strata.landing.tasks"

# Landing table of each document kind, and the source label used in reports.
SOURCES = {"meter": "meter_docs", "books": "book_docs", "stocks": "stock_docs"}


def landing_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing (or reference) table stored as Parquet under ``base_dir``.

    The session setting ``strata.landing.tasks`` deals the files of a landing
    table out to that many tasks. Compressed XML is small on disk but costly to
    parse, and Parquet splits only at row groups, so a table of a few files needs
    it to use all cores. It is unset by default: the rows stay where they are read.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    tasks = spark.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(tasks)) if tasks and "xml" in df.columns else df


def xml_files(
    spark: SparkSession, paths: str | list[str], location: str | None = None, name_filter: str | None = None
) -> DataFrame:
    """XML files of folders, globs or single paths in the shape of a landing table.

    With ``name_filter``, such as ``*.xml``, only files whose names match are read.

    Each file is one row and is never cut. ``path`` is the file's URI,
    ``arrived_at`` its modification time and ``doc_id`` a hash of both, so a file
    keeps its id as long as it is not changed.
    """
    files = spark.read.text(paths, wholetext=True, pathGlobFilter=name_filter).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("at"),
        F.col("value").alias("xml"),
    )
    return files.select(
        F.xxhash64("path", "at").alias("doc_id"),
        F.lit(location).cast("string").alias("location"),
        "path",
        F.to_timestamp_ntz(F.date_format("at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("arrived_at"),
        "xml",
    )


def location_files(spark: SparkSession, locations: DataFrame, location: str, name_filter: str | None = None) -> DataFrame:
    """The files of one named storage location, wherever its base URI points; its name matches in any case."""
    row = locations.where(F.lower("location") == location.lower()).select("location", "base_uri").first()
    if row is None:
        raise ValueError(f"no storage location is named {location}")
    return xml_files(spark, row.base_uri, row.location, name_filter)


def text_profile(docs: DataFrame) -> DataFrame:
    """Per file: size in code points and UTF-8 bytes, byte order mark, first start tag."""
    from strata.functions.xmldoc import first_start_tag

    xml = F.col("xml")
    return docs.select(
        "doc_id",
        "path",
        F.char_length(xml).cast("bigint").alias("n_chars"),
        F.octet_length(xml).cast("bigint").alias("n_bytes"),
        xml.startswith("\ufeff").alias("has_bom"),
        first_start_tag(xml).alias("root_tag"),
    )


def resolve_locations(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach the full URI of each file by its named storage location.

    The location name matches ``xml_locations.location`` ignoring case; the URI
    is the location's base URI followed directly by the file's path. Names are
    not trimmed or corrected, so an unknown name stays unresolved. The location
    list is a small, fixed reference table, so it is broadcast.
    """
    locs = locations.select(
        F.lower("location").alias("_loc_key"), F.col("base_uri")
    ).dropDuplicates(["_loc_key"])
    joined = docs.join(
        F.broadcast(locs), F.lower(docs["location"]) == locs["_loc_key"], "left"
    )
    uri = F.when(F.col("base_uri").isNotNull(), F.concat(F.col("base_uri"), F.col("path")))
    return joined.drop("_loc_key").withColumn("uri", uri).drop("base_uri")


def select_location(docs: DataFrame, location: str) -> DataFrame:
    """Files landed in one named location, matched ignoring case; NULL locations never match."""
    return docs.where(F.lower(F.col("location")) == location.lower())

"""Imports of XML whose shape nobody declared: raw tables of whole records, and one flat table for each kind of record."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.records import salvaged_records, whole_records
from strata.plans.layers import drop_tables, unique_name, write_table
from strata.session import session_setting
from strata.sources.landing import landing_table, location_files, xml_files

#: Landing tables whose broken files are salvaged, by the name that reports give them.
LANDED = ("meter_docs", "book_docs", "stock_docs", "portfolio_docs", "mixed_docs", "headend_docs")


def import_files(docs: DataFrame, table: str, rejects_table: str | None = None) -> DataFrame:
    """Write the whole records of XML files to the raw table ``table`` and return it.

    ``docs`` has the files in the shape of a landing table; all its columns but
    the text stay beside each record. A broken file fails the import, or, if a
    ``rejects_table`` is named, is listed there with its error while the others are
    loaded. Both tables are replaced, and only once all files are read: an import
    that fails leaves them as they were.
    """
    records = whole_records(docs)
    if rejects_table is None:
        message = F.concat(F.lit("not a well-formed XML file: "), F.coalesce("path", F.lit("?")), F.lit(", "), F.col("error"))
        sound = F.when(F.col("error").isNull(), True).otherwise(F.raise_error(message).cast("boolean"))
        return write_table(records.where(sound).drop("error"), table)
    spark, read = docs.sparkSession, unique_name(f"{table}_read")
    records.write.format("parquet").saveAsTable(read)
    try:
        found = spark.table(read)
        own = [c for c in docs.columns if c != "xml"]
        write_table(found.where("error IS NOT NULL").select(*own, "error"), rejects_table)
        return write_table(found.where("error IS NULL").drop("error"), table)
    finally:
        drop_tables(spark, [read])


def import_folder(spark: SparkSession, path: str, table: str, rejects_table: str | None = None) -> DataFrame:
    """Import all ``.xml`` files of a folder; see :func:`import_files`."""
    return import_files(xml_files(spark, path, name_filter="*.xml"), table, rejects_table)


def import_location(
    spark: SparkSession, locations: DataFrame, location: str, table: str, rejects_table: str | None = None
) -> DataFrame:
    """Import all ``.xml`` files of a named storage location; see :func:`import_files`."""
    return import_files(location_files(spark, locations, location, name_filter="*.xml"), table, rejects_table)


# One flat table for each kind of record --------------------------------------


class Part(NamedTuple):
    """What is known of one path below a record: an attribute or an element, and what it ever holds."""

    repeats: bool
    nested: bool
    text: bool


def record_parts(value, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], Part]]:
    """Each path in one record's JSON value with its part; items of a list share their path."""
    items = value if isinstance(value, list) else [value]
    for item in items:
        if not isinstance(item, dict):
            yield path, Part(isinstance(value, list), False, item is not None)
            continue
        yield path, Part(isinstance(value, list), True, "#text" in item)
        for key, member in item.items():
            if key != "#text":
                yield from record_parts(member, (*path, key))


def _merged(parts: dict, key: tuple, part: Part) -> None:
    parts[key] = Part(*map(max, parts[key], part)) if key in parts else part


def kind_parts(records: DataFrame) -> DataFrame:
    """Every path found in each kind of record, merged over all its records. Steps are joined by ``/``, which no name has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[tuple, Part] = {}
        for batch in batches:
            for root, tag, record in zip(*(column.to_pylist() for column in batch.columns)):
                for path, part in record_parts(json.loads(record)):
                    _merged(parts, (root, tag, "/".join(path)), part)
        rows = [(*key, *part) for key, part in parts.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], pa.string() if k < 3 else pa.bool_()) for k in range(6)],
            names=["root_tag", "record_tag", "path", *Part._fields],
        )

    schema = "root_tag string, record_tag string, path string, repeats boolean, nested boolean, text boolean"
    found = records.select("root_tag", "record_tag", "record").mapInArrow(find, schema)
    return found.groupBy("root_tag", "record_tag", "path").agg(*(F.bool_or(f).alias(f) for f in Part._fields))


class SameName(ValueError):
    """Two different paths of one kind of record would share a column."""


def column_paths(parts: dict[tuple[str, ...], Part]) -> dict[str, bool]:
    """The columns of one kind of record, by name, and whether each holds a list.

    A path that ever repeats under one parent is a list, with no columns below
    it. One that never has attributes or children is its text. Any other gives
    columns for these, and ``#text`` if it ever has text, as does the record itself.
    """
    columns: dict[str, bool] = {}

    def add(path: tuple[str, ...], repeats: bool) -> None:
        name = ".".join(path)
        if name in columns:
            raise SameName(f"two paths give the column {name!r}")
        columns[name] = repeats

    lists = {path for path, part in parts.items() if part.repeats}
    for path, part in sorted(parts.items()):
        if any(path[:k] in lists for k in range(len(path))):
            continue
        if part.repeats or path and not part.nested:
            add(path, part.repeats)
        elif part.text:
            add((*path, "#text"), False)
    return columns


def flat_values(value, columns: dict[str, bool], path: str = "") -> Iterator[tuple[str, object]]:
    """One record's value for each of ``columns`` that it has; items of lists are text, or JSON if they hold more."""
    if columns.get(path):
        items = value if isinstance(value, list) else [value]
        yield path, [v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False) for v in items]
    elif isinstance(value, dict):
        for key, member in value.items():
            yield from flat_values(member, columns, f"{path}.{key}" if path else key)
    elif value is not None:
        yield path if path in columns else f"{path}.#text".lstrip("."), value


def flat_records(records: DataFrame, columns: dict[str, bool]) -> DataFrame:
    """Records of one kind as a row each, with ``columns`` in place of the JSON in ``record``."""
    types = {name: pa.list_(pa.string()) if repeats else pa.string() for name, repeats in columns.items()}
    own = [c for c in records.columns if c != "record"]

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict(flat_values(json.loads(r), columns)) for r in batch.column("record").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), *(pa.array([r.get(n) for r in rows], t) for n, t in types.items())],
                names=[*own, *types],
            )

    added = [T.StructField(n, T.ArrayType(T.StringType()) if repeats else T.StringType()) for n, repeats in columns.items()]
    return records.mapInArrow(flatten, T.StructType([*records.drop("record").schema.fields, *added]))


def auto_tables(docs: DataFrame, base: str) -> DataFrame:
    """Write one flat table for each kind of record in XML files of any shape, and report their columns.

    Records that share ``root_tag`` and ``record_tag`` are one kind. The first pass
    merges the shape of all records of a kind, the second fills its table: the key
    columns ``_doc_id`` and ``_record_pos``, then one column for each field found,
    named by its path. Broken files give no rows. Tables are named after ``base``,
    the tags and a number, since tags may differ in case only; columns may too, so
    read them with ``spark.sql.caseSensitive`` on.

    The report, also written as ``<base>_columns``, has one row per column:
    ``root_tag``, ``record_tag``, ``table_name``, ``column_name``, the table's
    ``n_records`` and in how many of them the column is filled (``n_filled``).
    """
    spark, read = docs.sparkSession, unique_name(f"{base}_read")
    found = whole_records(docs.select("doc_id", "xml")).where("error IS NULL")
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("record_pos").alias("_record_pos"), "root_tag", "record_tag", "record")
    # One folder for each kind, so that filling a table reads no other records.
    found.write.format("parquet").partitionBy("root_tag", "record_tag").saveAsTable(read)
    kinds: dict[tuple[str, str], dict[tuple[str, ...], Part]] = {}
    for r in kind_parts(spark.table(read)).collect():
        path = tuple(r.path.split("/")) if r.path else ()
        kinds.setdefault((r.root_tag, r.record_tag), {})[path] = Part(r.repeats, r.nested, r.text)
    tables = {kind: column_paths(parts) for kind, parts in sorted(kinds.items())}

    report: list[Row] = []
    with session_setting(spark, "spark.sql.caseSensitive", "true"):
        for number, ((root, tag), columns) in enumerate(tables.items()):
            own = spark.table(read).where((F.col("root_tag") == root) & (F.col("record_tag") == tag)).drop("root_tag", "record_tag")
            name = re.sub(r"\W+", "_", f"{base}_{root}_{tag}_{number}".lower(), flags=re.ASCII)
            rows = write_table(flat_records(own, columns), name)
            filled = rows.agg(F.count("*"), *(F.count(F.col(f"`{c}`")) for c in columns)).first()
            report += [(root, tag, name, c, filled[0], n) for c, n in zip(columns, filled[1:])]
    drop_tables(spark, [read])
    schema = "root_tag string, record_tag string, table_name string, column_name string, n_records bigint, n_filled bigint"
    return write_table(spark.createDataFrame(report, schema).coalesce(1), f"{base}_columns")


def xml_auto_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of the flat tables made from the general drop folder, and how often it is filled."""
    return auto_tables(landing_table(spark, base_dir, "mixed_docs"), unique_name("auto")).drop("table_name")


# Broken files ------------------------------------------------------------------


def salvage(docs: DataFrame, table: str) -> DataFrame:
    """Write the whole records that broken files still hold to ``table`` and return it."""
    return write_table(salvaged_records(docs), table)


def xml_salvage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole records in the broken files of all landing tables."""
    docs = None
    for name in LANDED:
        own = landing_table(spark, base_dir, name).select(F.lit(name).alias("source"), "doc_id", "xml")
        docs = own if docs is None else docs.union(own)
    return salvage(docs, unique_name("salvaged")).drop("tag_pos", "root_tag", "n_values")


# Ship this module's code with the functions, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

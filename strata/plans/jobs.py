"""End-to-end layered jobs: landing files in, raw, flat and stage tables out.

A run names its tables from a base name and a stamp (``strata.plans.layers``)
and writes, in order:

* raw: one row per record, the record held as one semi-structured (VARIANT)
  value in the one-or-many view;
* flat: columns read from the raw layer by path; the meter's flat layer also keeps the interval-set subtrees;
* stage (meter only): the faithful three-way unnest and filter.

Broken files never reach a layer; they can be written to a quarantine table.
Results that outlive a dropped layer are read from a table that stays, or are
checkpointed into the session's shared checkpoint folder before the drop.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import SIGNED_DECIMAL, number_or_null
from strata.functions.values import render_json
from strata.plans import meter, schemas
from strata.plans.documents import book_records, stock_records
from strata.plans.layers import LAYERS, drop_tables, layer_names, table_exists, unique_name, write_whole_values, write_table
from strata.session import checkpoint_root
from strata.sources.landing import landing_table, select_location, xml_files


@dataclass
class RunReport:
    """What one run wrote: table names, row counts, the returned rows."""

    tables: dict[str, str]
    rows: dict[str, int] = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)
    result: DataFrame | None = None

    def layers(self, spark: SparkSession) -> DataFrame:
        """One row per layer: name, table, rows written and whether it still exists."""
        data = [
            (layer, name, self.rows.get(layer), table_exists(spark, name))
            for layer, name in self.tables.items()
        ]
        return spark.createDataFrame(
            data, "layer string, table_name string, n_rows bigint, exists boolean"
        )


def _landing(spark: SparkSession, files: str | list[str] | DataFrame, location: str | None) -> DataFrame:
    """Landing rows: a landing table as given, or the XML files of a path."""
    docs = files if isinstance(files, DataFrame) else xml_files(spark, files, location)
    return select_location(docs, location) if location else docs


def run_meter_job(
    spark: SparkSession,
    files: str | list[str] | DataFrame,
    base_table: str,
    location: str | None = None,
    run_time: datetime | None = None,
    run_id: str | None = None,
    limit: float = meter.DEFAULT_MEASURE_LIMIT,
    preview: int | None = 10,
    drop_intermediates: bool = True,
    stage_subtrees: bool = False,
    quarantine_table: str | None = None,
    fail_on_broken: bool = False,
    layers: tuple[str, ...] = LAYERS,
) -> RunReport:
    """Meter files to raw, flat and stage layers; returns measures read from stage.

    ``files`` is a landing table as a DataFrame, or the path of XML files (a
    folder, a glob or a list); ``location``, when given, keeps only files of that
    named storage location. A broken file is left out and listed in
    ``quarantine_table`` if one is named; ``fail_on_broken`` ends the run instead.

    The raw layer holds each Channel whole, with fields that no schema names. The
    other layers are read from it, so each file is parsed once. Raw and flat are
    dropped once stage is written; the returned rows are read from the stage
    table, which stays.

    Only the ``layers`` asked for are built.

    ``stage_subtrees`` copies the two interval-set subtrees onto every stage
    row, as the classic stage layer does. That copy is quadratic in the
    readings per channel (each of ~100 rows carries all ~100 readings), so it
    is off unless asked for; the flat layer holds the same subtrees once.
    """
    names = {layer: name for layer, name in layer_names(base_table, run_time, run_id).items() if layer in layers}
    docs = _landing(spark, files, location)
    parsed, shared = meter.parse_meter(docs, sets=False), unique_name(f"{base_table}_parsed")
    if quarantine_table or fail_on_broken:
        parsed = write_table(parsed, shared)
    try:
        if fail_on_broken and (broken := parsed.where(~F.col("doc.ok")).select("path", "doc.reason").first()):
            raise ValueError(f"{broken.path} is not a well-formed document: {broken.reason}")
        if quarantine_table:
            write_table(
                parsed.where(~F.col("doc.ok")).select(
                    "doc_id", "location", "path", "arrived_at", F.col("doc.reason").alias("reason")
                ),
                quarantine_table,
            )
    finally:
        drop_tables(spark, [shared])
    report = RunReport(tables=dict(names))
    channels = meter.raw(meter.channel_records(docs.select("doc_id", "xml")))
    build = {
        "raw": lambda: channels,
        "flat": lambda: meter.flat_layer(channels),
        "stage": lambda: meter.stage(channels, limit, subtrees=stage_subtrees),
    }
    for layer, name in names.items():
        written = write_whole_values(build[layer](), name, repeated=layer == "stage")
        report.rows[layer] = written.count()
        if layer == "raw":
            channels = written
    if "stage" not in names:
        return report
    if drop_intermediates:
        report.dropped = [name for layer, name in names.items() if layer != "stage"]
        drop_tables(spark, report.dropped)
    report.result = spark.table(names["stage"]).select(*meter.MEASURE_COLUMNS)
    if preview:
        report.result.show(preview)
    return report


def meter_handler(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Hosted-style handler: given a session, run the meter job and return its rows."""
    return run_meter_job(
        spark, landing_table(spark, base_dir, "meter_docs"), "meter_xml", location=location, preview=None
    ).result


def meter_measures(spark: SparkSession, base_dir: str, base_table: str = "meter_measures_run") -> DataFrame:
    """Flagship meter job over the whole landing table; measures from the stage layer."""
    return run_meter_job(spark, landing_table(spark, base_dir, "meter_docs"), base_table).result


def preview_limit(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the meter job's result, in no particular order."""
    return meter_measures(spark, base_dir, base_table="meter_preview_run").limit(n)


def meter_raw(spark: SparkSession, base_dir: str, base_table: str = "meter_raw_run") -> DataFrame:
    """Raw meter layer: each Channel record as one semi-structured value (as JSON text)."""
    report = run_meter_job(
        spark, landing_table(spark, base_dir, "meter_docs"), base_table, preview=None, layers=("raw",)
    )
    raw = spark.table(report.tables["raw"])
    return raw.select("doc_id", "channel_pos", F.to_json("channels_channel").alias("channels_channel"))


def meter_flat(spark: SparkSession, base_dir: str, base_table: str = "meter_flat_run") -> DataFrame:
    """Flat meter layer as written (the subtree columns are left out of these rows)."""
    report = run_meter_job(
        spark, landing_table(spark, base_dir, "meter_docs"), base_table, preview=None, layers=("flat",)
    )
    return spark.table(report.tables["flat"]).select(
        "doc_id",
        "channel_pos",
        "reading_startdate",
        "reading_enddate",
        "ch_timezone",
        "servicepointchannelid",
        "n_interval_sets",
        "n_readings",
    )


def meter_stage(spark: SparkSession, base_dir: str, base_table: str = "meter_stage_run") -> DataFrame:
    """Stage meter layer as written (subtree columns left out of these rows)."""
    report = run_meter_job(
        spark, landing_table(spark, base_dir, "meter_docs"), base_table, preview=None, stage_subtrees=True, layers=("stage",)
    )
    return spark.table(report.tables["stage"]).select(
        "doc_id",
        "reading_startdate",
        "reading_enddate",
        "ch_timezone",
        "servicepointchannelid",
        "the_measure",
        "mon_start",
        "mon_end",
    )


def run_stamped_layers(
    spark: SparkSession,
    base_dir: str,
    base_table: str = "meter_layers_run",
    run_time: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """The three tables one meter run writes, with their stamped names and row counts."""
    report = run_meter_job(
        spark, landing_table(spark, base_dir, "meter_docs"), base_table, run_time=run_time, run_id=run_id, preview=None
    )
    return report.layers(spark).select("layer", "table_name", "n_rows")


def drop_intermediates(spark: SparkSession, base_dir: str, base_table: str = "meter_drop_run") -> DataFrame:
    """After a meter run: which layers still exist, and the stage row count."""
    report = run_meter_job(spark, landing_table(spark, base_dir, "meter_docs"), base_table, preview=None)
    layers = report.layers(spark)
    return layers.select(
        "layer",
        "table_name",
        "exists",
        F.when(F.col("layer") == "stage", F.col("n_rows")).alias("stage_rows"),
    )


def table_overwrite(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """Write the flat meter rows to ``name`` twice, over an older table; read it back."""
    name = name or unique_name("meter_flat_current")
    docs = landing_table(spark, base_dir, "meter_docs")
    write_table(meter.quarantine(docs), name)
    chans = meter.channels(meter.parse_meter(docs))
    flat_rows = meter.flat(chans)
    write_table(flat_rows, name)
    return write_table(flat_rows, name)


# Books ---------------------------------------------------------------------


def _book_raw(records: DataFrame) -> DataFrame:
    return records.select(
        "doc_id",
        "book_pos",
        F.parse_json(render_json(F.col("book"), schemas.BOOK)).alias("catalog_book"),
    )


def run_books_job(
    spark: SparkSession,
    files: str | list[str] | DataFrame,
    base_table: str,
    location: str | None = None,
    run_time: datetime | None = None,
    run_id: str | None = None,
    preview: int | None = 12,
) -> RunReport:
    """Book catalogs to a raw layer and a flat layer of id, author, title and genre.

    The flat layer is read from the raw layer by path, uncast
    (``$['@id']``, ``$.author`` ...).
    """
    names = layer_names(base_table, run_time, run_id)
    names.pop("stage")
    report = RunReport(tables=dict(names))
    raw = write_table(_book_raw(book_records(_landing(spark, files, location))), names["raw"])
    report.rows["raw"] = raw.count()
    v = F.col("catalog_book")
    flat_rows = raw.select(
        "doc_id",
        "book_pos",
        F.try_variant_get(v, '$["@id"]', "string").alias("book_id"),
        F.try_variant_get(v, "$.author", "string").alias("author"),
        F.try_variant_get(v, "$.title", "string").alias("title"),
        F.try_variant_get(v, "$.genre", "string").alias("genre"),
    )
    flat_table = write_table(flat_rows, names["flat"])
    report.rows["flat"] = flat_table.count()
    report.result = flat_table
    if preview:
        flat_table.show(preview)
    return report


def books_flat(spark: SparkSession, base_dir: str, base_table: str = "books_run") -> DataFrame:
    """Books job over the whole catalog landing table."""
    return run_books_job(spark, landing_table(spark, base_dir, "book_docs"), base_table).result


def books_raw(spark: SparkSession, base_dir: str, base_table: str = "books_raw_run") -> DataFrame:
    """Raw books layer: each book as one semi-structured value (as JSON text)."""
    report = run_books_job(spark, landing_table(spark, base_dir, "book_docs"), base_table, preview=None)
    raw = spark.table(report.tables["raw"])
    return raw.select("doc_id", "book_pos", F.to_json("catalog_book").alias("catalog_book"))


def books_handler(spark: SparkSession, base_dir: str, location: str = "@CATALOG_DROP") -> DataFrame:
    """Hosted-style handler: author and description per book from one named location.

    Writes the raw layer, reads the two fields from it, checkpoints the result
    into the shared checkpoint folder, then drops the raw layer; the returned
    rows stay readable after the drop.
    """
    checkpoint_root(spark)
    names = layer_names("books_descriptions_run")
    raw = write_table(
        _book_raw(book_records(select_location(landing_table(spark, base_dir, "book_docs"), location))),
        names["raw"],
    )
    v = F.col("catalog_book")
    result = raw.select(
        "doc_id",
        "book_pos",
        F.try_variant_get(v, "$.author", "string").alias("author"),
        F.try_variant_get(v, "$.description", "string").alias("description"),
    ).checkpoint(eager=True)
    drop_tables(spark, [names["raw"]])
    return result


def books_descriptions(spark: SparkSession, base_dir: str, location: str = "@CATALOG_DROP") -> DataFrame:
    """Author and description per book of one named location, returned unsaved."""
    return books_handler(spark, base_dir, location)


# Stocks --------------------------------------------------------------------


def _stock_raw(records: DataFrame) -> DataFrame:
    return records.select(
        "doc_id",
        "stock_pos",
        F.col("namespace").alias("portfolio_namespace"),
        F.parse_json(render_json(F.col("stock"), schemas.STOCK)).alias("portfolio_stock"),
    )


def run_stock_job(
    spark: SparkSession,
    files: str | list[str] | DataFrame,
    base_table: str,
    location: str | None = None,
    run_time: datetime | None = None,
    run_id: str | None = None,
    preview: int | None = 12,
) -> RunReport:
    """Portfolio files to a raw layer and a flat layer of exchange, name and price.

    The price is the ``#text`` of the price object, so a price element
    without attributes (a bare string in the raw value) gives NULL, as in the
    classic stock job. It is a double when it is a signed decimal, else NULL.
    """
    names = layer_names(base_table, run_time, run_id)
    names.pop("stage")
    report = RunReport(tables=dict(names))
    raw = write_table(_stock_raw(stock_records(_landing(spark, files, location))), names["raw"])
    report.rows["raw"] = raw.count()
    v = F.col("portfolio_stock")
    flat_rows = raw.select(
        "doc_id",
        "stock_pos",
        F.try_variant_get(v, '$["@exchange"]', "string").alias("exchange"),
        F.try_variant_get(v, "$.name", "string").alias("name"),
        number_or_null(F.try_variant_get(v, '$.price["#text"]', "string"), SIGNED_DECIMAL).alias("price"),
    )
    flat_table = write_table(flat_rows, names["flat"])
    report.rows["flat"] = flat_table.count()
    report.result = flat_table
    if preview:
        flat_table.show(preview)
    return report


def stock_flat(spark: SparkSession, base_dir: str, base_table: str = "stock_run") -> DataFrame:
    """Stock job over the whole portfolio landing table."""
    return run_stock_job(spark, landing_table(spark, base_dir, "stock_docs"), base_table).result


def stock_raw(spark: SparkSession, base_dir: str, base_table: str = "stock_raw_run") -> DataFrame:
    """Raw stock layer: namespace attribute beside each stock as one semi-structured value."""
    report = run_stock_job(spark, landing_table(spark, base_dir, "stock_docs"), base_table, preview=None)
    raw = spark.table(report.tables["raw"])
    return raw.select(
        "doc_id", "stock_pos", "portfolio_namespace", F.to_json("portfolio_stock").alias("portfolio_stock")
    )

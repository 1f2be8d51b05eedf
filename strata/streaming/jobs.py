"""Incremental ingest of landing files with Structured Streaming.

A landing folder receives Parquet files of landing rows (``doc_id``,
``location``, ``path``, ``arrived_at``, ``xml``) in arrival order. Each job
reads the folder as a file stream and handles every micro-batch in
``foreachBatch`` with ordinary batch DataFrame code:

* sinks that append are written per batch id with dynamic partition
  overwrite, so a micro-batch replayed after a failure replaces its own output
  instead of adding to it;
* sinks that keep the latest row per key use the keyed merge of
  ``strata.operators.upsert``, which is idempotent.

Progress lives in the stream's checkpoint folder, so a stopped job resumes
with the next unprocessed file, without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.upsert import merge_latest
from strata.session import overwrite_partitions, replace_partition, saved
from strata.plans import meter
from strata.plans.documents import book_fields, book_records, parse_kind, stock_records, stock_symbol
from strata.functions.text import SIGNED_DECIMAL, blank_to_null, number_or_null, wall_clock

LANDING_SCHEMA = "doc_id bigint, location string, path string, arrived_at timestamp_ntz, xml string"


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of landing rows, oldest files first.

    ``max_files_per_trigger`` bounds a micro-batch; by default one takes all files that wait.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, one trigger at a time, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing a replayed batch."""
    replace_partition(rows, table, "batch_id", F.lit(batch_id).cast("bigint"))


def _quarantine_rows(batch: DataFrame, kind: str) -> DataFrame:
    return parse_kind(batch, kind).where(~F.col("doc.ok")).select(
        "doc_id", "location", "path", "arrived_at", F.col("doc.reason").alias("reason")
    )


# Meter ---------------------------------------------------------------------


def ingest_meter_batch(batch: DataFrame, batch_id: int, readings_table: str, quarantine_table: str, seen_table: str) -> None:
    """One micro-batch of meter files: quarantine broken files, drop exact
    re-deliveries, append readings of the rest."""
    spark = batch.sparkSession
    _append_batch(_quarantine_rows(batch, "meter"), quarantine_table, batch_id)
    keyed = batch.select(
        "*", F.sha2("xml", 256).alias("_h"), F.octet_length("xml").cast("bigint").alias("_n")
    )
    first_in_batch = keyed.groupBy("_h", "_n").agg(F.min(F.struct("arrived_at", "doc_id")).alias("_first"))
    if spark.catalog.tableExists(seen_table):
        earlier = spark.table(seen_table).where(F.col("batch_id") < batch_id).select("_h", "_n")
        first_in_batch = first_in_batch.join(earlier, ["_h", "_n"], "left_anti")
    firsts = first_in_batch.select("_h", "_n", F.col("_first.doc_id").alias("doc_id")).checkpoint(eager=True)
    fresh = keyed.join(firsts, ["_h", "_n", "doc_id"], "left_semi").drop("_h", "_n")
    rows = meter.readings(meter.channels(meter.parse_meter(fresh))).select(
        "doc_id",
        "channel_pos",
        "set_pos",
        "reading_pos",
        "servicepointchannelid",
        "reading_startdate",
        "mon_start",
        "mon_end",
        "value_text",
        "value",
        "status",
    )
    _append_batch(rows, readings_table, batch_id)
    _append_batch(firsts.select("_h", "_n"), seen_table, batch_id)


def meter_ingest_stream(
    spark: SparkSession, folder: str, readings_table: str, quarantine_table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the meter ingest over every file in ``folder``; returns the readings table."""
    seen = f"{readings_table}_seen"
    run_available(
        landing_stream(spark, folder, max_files_per_trigger),
        lambda df, bid: ingest_meter_batch(df, bid, readings_table, quarantine_table, seen),
        checkpoint,
    )
    return spark.table(readings_table).drop("batch_id")


def _occurrence_totals(chans: DataFrame) -> DataFrame:
    """Per channel occurrence: channel-day key, arrival order and reading totals."""
    ch = F.col("ch")
    values = F.flatten(
        F.transform(meter.channel_sets(ch), lambda s: F.transform(meter.set_readings(s), lambda r: number_or_null(r["@VALUE"])))
    )
    present = F.filter(values, lambda v: v.isNotNull())
    rows = chans.select(
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
        wall_clock(ch["@StartDate"]).alias("reading_startdate"),
        "arrived_at",
        "doc_id",
        (-F.col("channel_pos")).alias("neg_pos"),
        F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, v: a + v)).alias("total_kwh"),
        F.size(present).cast("bigint").alias("n_values"),
        (F.size(values) - F.size(present)).cast("bigint").alias("n_missing"),
        F.size(values).alias("n_readings"),
    ).where(F.col("servicepointchannelid").isNotNull() & F.col("reading_startdate").isNotNull())
    return rows.withColumn("day", F.to_date("reading_startdate"))


def daily_usage_batch(batch: DataFrame, batch_id: int, latest_table: str, usage_table: str) -> None:
    """Merge a micro-batch's channel-days into the latest-delivery table, then
    recompute the daily totals of the days it touched."""
    spark = batch.sparkSession
    occ = saved(_occurrence_totals(meter.channels(meter.parse_meter(batch))), "usage-batch")
    latest = merge_latest(
        occ, latest_table, ["servicepointchannelid", "reading_startdate"], ["arrived_at", "doc_id", "neg_pos"], partition_by="day"
    )
    touched = occ.select("day").distinct()
    days = latest.join(touched, "day", "left_semi").where(F.col("n_readings") > 0)
    usage = days.groupBy("servicepointchannelid", "day").agg(
        F.sum("total_kwh").alias("total_kwh"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_missing").alias("n_missing"),
    ).checkpoint(eager=True)
    if not spark.catalog.tableExists(usage_table):
        usage.select("servicepointchannelid", "total_kwh", "n_values", "n_missing", "day").write.mode(
            "overwrite"
        ).format("parquet").partitionBy("day").saveAsTable(usage_table)
        return
    overwrite_partitions(usage, usage_table)
    # A correction can leave a day without any reading, which no overwrite removes. There is a row for each such date.
    for emptied in touched.join(usage.select("day").distinct(), "day", "left_anti").collect():
        spark.sql(f"ALTER TABLE {usage_table} DROP IF EXISTS PARTITION (day = DATE'{emptied.day}')")


def meter_daily_usage_stream(spark: SparkSession, folder: str, usage_table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily energy per channel kept current as files land; late files update their day."""
    latest_table = f"{usage_table}_latest"
    run_available(
        landing_stream(spark, folder, max_files_per_trigger),
        lambda df, bid: daily_usage_batch(df, bid, latest_table, usage_table),
        checkpoint,
    )
    return spark.table(usage_table).select("servicepointchannelid", "day", "total_kwh", "n_values", "n_missing")


# Stocks and books ----------------------------------------------------------


def latest_price_batch(batch: DataFrame, batch_id: int, price_table: str, quarantine_table: str) -> None:
    """Quarantine broken portfolio files and upsert the latest price per symbol."""
    _append_batch(_quarantine_rows(batch, "stocks"), quarantine_table, batch_id)
    s = F.col("stock")
    priced = stock_records(batch).select(
        stock_symbol(s).alias("symbol"),
        number_or_null(blank_to_null(s["price"]["#text"]), SIGNED_DECIMAL).alias("price"),
        s["@exchange"].alias("exchange"),
        "doc_id",
        "arrived_at",
        "stock_pos",
    ).where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    merge_latest(priced, price_table, ["symbol"], ["arrived_at", "doc_id", "stock_pos"])


def stock_latest_stream(spark: SparkSession, folder: str, price_table: str, quarantine_table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest price per symbol, upserted as portfolio files land."""
    run_available(
        landing_stream(spark, folder, max_files_per_trigger),
        lambda df, bid: latest_price_batch(df, bid, price_table, quarantine_table),
        checkpoint,
    )
    return spark.table(price_table).select("symbol", "price", "exchange", "doc_id", "arrived_at")


def book_rows_for_merge(records: DataFrame) -> DataFrame:
    """Book records with an id, as merge rows (fields, file and position)."""
    b = F.col("book")
    return records.where(b["@id"].isNotNull()).select(*book_fields(b), "doc_id", "arrived_at", "book_pos")


def books_upsert_batch(batch: DataFrame, batch_id: int, books_table: str, quarantine_table: str) -> None:
    """Quarantine broken catalog files and merge their books into the books table."""
    _append_batch(_quarantine_rows(batch, "books"), quarantine_table, batch_id)
    merge_latest(book_rows_for_merge(book_records(batch)), books_table, ["book_id"], ["arrived_at", "doc_id", "book_pos"])


def books_upsert_stream(spark: SparkSession, folder: str, books_table: str, quarantine_table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Books table kept current as catalog files land; each book keeps its latest record."""
    from strata.plans.documents import BOOK_CURRENT_COLUMNS

    run_available(
        landing_stream(spark, folder, max_files_per_trigger),
        lambda df, bid: books_upsert_batch(df, bid, books_table, quarantine_table),
        checkpoint,
    )
    return spark.table(books_table).select(*BOOK_CURRENT_COLUMNS)

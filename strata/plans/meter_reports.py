"""Meter reports over the landing table: checks, corrections and usage.

Each public function takes ``(spark, base_dir)`` plus optional parameters and
returns a DataFrame; ``base_dir`` is the folder holding the landing tables.
Reports on usage are built from the latest delivery of each channel-day, so a
corrected file replaces the one it corrects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import number_or_null, trim_text, utc_instant, utc_offset_text, wall_clock
from strata.functions.values import follow, value_kind
from strata.functions.xmldoc import n_items, parse_documents
from strata.plans import meter, schemas
from strata.plans.layers import write_table
from strata.sources.landing import landing_table


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_table(spark, base_dir, "meter_docs")


def _channels(spark: SparkSession, base_dir: str, sets: bool = True, readings: bool = True) -> DataFrame:
    return meter.channels(meter.parse_meter(_docs(spark, base_dir), sets, readings))


def meter_readings(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Every reading of every channel and interval set, with positions, value and status.

    Fixes the losses of the classic stage query: a lone reading, two interval
    sets, values of 2 or more and status codes are all handled. When ``table``
    is given the rows are written there and read back.
    """
    rows = meter.readings(_channels(spark, base_dir)).select(*meter.READING_COLUMNS)
    if table:
        return write_table(rows, table)
    return rows


def meter_quarantine(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Files that are not well-formed XML with one root element, with the reason."""
    rows = meter.quarantine(_docs(spark, base_dir))
    if table:
        return write_table(rows, table)
    return rows


def meter_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared number of readings of each interval set against the readings it holds."""
    ch = F.col("ch")
    per_set = _channels(spark, base_dir).select(
        "doc_id",
        F.col("channel_pos").cast("int").alias("channel_pos"),
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
        F.posexplode(meter.channel_sets(ch)).alias("set_pos", "s"),
    )
    declared_text = F.col("s")["@NumberOfReadings"]
    t = trim_text(declared_text)
    declared = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))
    actual = F.size(meter.set_readings(F.col("s")))
    return per_set.select(
        "doc_id",
        "channel_pos",
        F.col("set_pos").cast("int").alias("set_pos"),
        "servicepointchannelid",
        declared_text.alias("declared_text"),
        declared.alias("declared"),
        actual.cast("int").alias("actual"),
        F.coalesce(declared != actual, F.lit(True)).alias("mismatch"),
    )


def meter_period_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interval sets whose period does not match their channel's start and end dates."""
    ch = F.col("ch")
    per_set = _channels(spark, base_dir, readings=False).select(
        "doc_id",
        F.col("channel_pos").cast("int").alias("channel_pos"),
        *meter.channel_header(ch),
        F.posexplode(_sets_without_readings(ch)).alias("set_pos", "s"),
    )
    period = meter.set_period(F.col("s"))
    rows = per_set.select(
        "doc_id",
        "channel_pos",
        F.col("set_pos").cast("int").alias("set_pos"),
        "servicepointchannelid",
        "reading_startdate",
        "reading_enddate",
        wall_clock(period["@StartTime"]).alias("mon_start"),
        wall_clock(period["@EndTime"]).alias("mon_end"),
    )
    same = (F.col("mon_start") == F.col("reading_startdate")) & (F.col("mon_end") == F.col("reading_enddate"))
    return rows.where(~F.coalesce(same, F.lit(False)))


def _sets_without_readings(ch):
    from pyspark.sql import types as T

    set_type = schemas.interval_set_type(readings=False)
    holder = T.StructType([T.StructField("ContiguousIntervalSet", T.ArrayType(set_type))])
    containers = F.coalesce(ch["ContiguousIntervalSets"], F.array().cast(T.ArrayType(holder)))
    return F.flatten(
        F.transform(containers, lambda c: F.coalesce(c["ContiguousIntervalSet"], F.array().cast(T.ArrayType(set_type))))
    )


def meter_periods_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel start and end as UTC instants, applying the written offset."""
    ch = F.col("ch")
    return _channels(spark, base_dir, sets=False).select(
        "doc_id",
        F.col("channel_pos").cast("int").alias("channel_pos"),
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
        ch["@TimeZone"].alias("tz_label"),
        utc_instant(ch["@StartDate"]).alias("start_utc"),
        utc_instant(ch["@EndDate"]).alias("end_utc"),
    )


def meter_timezone_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which UTC offsets each time zone label actually carries."""
    ch = F.col("ch")
    rows = _channels(spark, base_dir, sets=False).select(
        ch["@TimeZone"].alias("tz_label"),
        utc_offset_text(ch["@StartDate"]).alias("offset"),
        F.to_date(wall_clock(ch["@StartDate"])).alias("day"),
    )
    return rows.groupBy("tz_label", "offset").agg(
        F.count(F.lit(1)).alias("n_channels"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def meter_service_point_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service point and channel number of each channel id, and the channels per service point."""
    ch = F.col("ch")
    ids = _channels(spark, base_dir, sets=False).select(
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("spc")
    ).where(F.col("spc").isNotNull())
    cut = F.regexp_extract("spc", r"^(?s)(.*):([^:]*)$", 1)
    has_colon = F.col("spc").contains(":")
    split = ids.select(
        F.when(has_colon, cut).otherwise(F.col("spc")).alias("service_point"),
        F.when(has_colon, F.regexp_extract("spc", r"^(?s)(.*):([^:]*)$", 2)).alias("channel_no"),
    )
    return split.groupBy("service_point").agg(
        F.array_sort(F.collect_set("channel_no")).alias("channels"),
        F.count(F.lit(1)).alias("n_occurrences"),
    ).select(
        "service_point",
        "channels",
        F.size("channels").cast("int").alias("n_channels"),
        "n_occurrences",
    )


def meter_register_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of register channels (cumulative reads), which the stage query drops."""
    rows = meter.readings(_channels(spark, base_dir))
    is_register = F.lower(trim_text("is_register_text")) == "true"
    return rows.where(is_register).select(
        "doc_id",
        "channel_pos",
        "set_pos",
        "reading_pos",
        "servicepointchannelid",
        "reading_startdate",
        F.col("value").alias("register_value"),
        "status",
    )


def meter_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per status code, with how many have no value or one below 2."""
    rows = meter.readings(_channels(spark, base_dir))
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.count(F.when(F.col("value") < 2, 1)).alias("n_below_2"),
    )


def filter_compare(spark: SparkSession, base_dir: str, limit: float = meter.DEFAULT_MEASURE_LIMIT) -> DataFrame:
    """Readings whose numeric value is strictly below ``limit``; NULL values never pass."""
    rows = meter.readings(_channels(spark, base_dir))
    return rows.where(F.col("value").isNotNull() & (F.col("value") < F.lit(float(limit)))).select(
        "doc_id", "channel_pos", "set_pos", "reading_pos", "value"
    )


LATEST_COLUMNS = (
    "doc_id",
    "channel_pos",
    "set_pos",
    "reading_pos",
    "servicepointchannelid",
    "reading_startdate",
    "mon_start",
    "mon_end",
    "value",
    "status",
)


def meter_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the delivery that arrived last for each channel-day."""
    return meter.latest_readings(_channels(spark, base_dir)).select(*LATEST_COLUMNS)


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return meter.latest_readings(_channels(spark, base_dir))


def meter_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per channel from the latest delivery of each channel-day."""
    return daily_usage(_latest(spark, base_dir))


def daily_usage(latest_rows: DataFrame) -> DataFrame:
    """Sum, count and missing count of reading values per channel and day."""
    return latest_rows.groupBy(
        "servicepointchannelid", F.to_date("reading_startdate").alias("day")
    ).agg(
        F.sum("value").alias("total_kwh"),
        F.count("value").alias("n_values"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_missing"),
    )


def meter_channel_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage and value range of each channel over all its days."""
    rows = _latest(spark, base_dir).withColumn("day", F.to_date("reading_startdate"))
    return rows.groupBy("servicepointchannelid").agg(
        F.countDistinct("day").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def meter_top_channels(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` channels with the largest total energy; ties by channel id."""
    totals = (
        _latest(spark, base_dir)
        .where(F.col("value").isNotNull())
        .groupBy("servicepointchannelid")
        .agg(F.sum("value").alias("total_kwh"))
    )
    top = totals.orderBy(F.col("total_kwh").desc(), F.col("servicepointchannelid").asc()).limit(n)
    w = Window.orderBy(F.col("total_kwh").desc(), F.col("servicepointchannelid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "servicepointchannelid", "total_kwh")


def meter_value_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of values per channel.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so no channel's values are ever gathered in one place.
    """
    rows = _latest(spark, base_dir).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("servicepointchannelid").agg(
        F.count("value").alias("n_values"), q.alias("q")
    ).select(
        "servicepointchannelid",
        "n_values",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def meter_distinct_channels_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct channels delivered per arrival day (HyperLogLog++)."""
    parsed = meter.parse_meter(_docs(spark, base_dir), sets=False).where(F.col("doc.ok"))
    ids = parsed.select(
        F.to_date("arrived_at").alias("arrival_day"),
        F.explode_outer(
            F.transform(F.col("doc.root.Channel"), lambda c: F.get(c["ChannelID"], 0)["@ServicePointChannelID"])
        ).alias("spc"),
    )
    return ids.groupBy("arrival_day").agg(
        F.approx_count_distinct("spc", rsd).cast("double").alias("approx_channels")
    )


def meter_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, broken files, bytes and channels per location and arrival day."""
    docs = _docs(spark, base_dir).select(
        "location", F.to_date("arrived_at").alias("arrival_day"), F.octet_length("xml").alias("n_bytes"), "xml"
    )
    parsed = parse_documents(
        docs, schemas.METER_ROOT, schemas.meter_root_type(False, False), ["location", "arrival_day", "n_bytes"]
    )
    per_group = parsed.groupBy("location", "arrival_day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(~F.col("doc.ok"), 1)).alias("n_broken"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
        F.sum(F.when(F.col("doc.ok"), n_items(F.col("doc.root.Channel"))).otherwise(0)).cast("bigint").alias("n_channels"),
    )
    names = landing_table(spark, base_dir, "xml_locations").select(F.lower("location").alias("_k")).distinct()
    known = per_group.join(F.broadcast(names), F.lower(per_group["location"]) == names["_k"], "left")
    return known.select(
        "location",
        "arrival_day",
        "n_files",
        "n_broken",
        "n_bytes",
        "n_channels",
        F.when(F.col("location").isNotNull(), F.col("_k").isNotNull()).alias("known_location"),
    )


def meter_late_files(spark: SparkSession, base_dir: str, hours: float = 72.0) -> DataFrame:
    """Files that landed more than ``hours`` after the end of the period they report."""
    parsed = meter.parse_meter(_docs(spark, base_dir), sets=False).where(F.col("doc.ok"))
    period_end = F.array_max(F.transform(F.col("doc.root.Channel"), lambda c: wall_clock(c["@EndDate"])))
    rows = parsed.select("doc_id", "path", "arrived_at", period_end.alias("period_end")).where(
        F.col("period_end").isNotNull()
    )
    late = F.timestamp_diff("MICROSECOND", F.col("period_end"), F.col("arrived_at")) / F.lit(3_600_000_000.0)
    return rows.select("*", late.alias("lateness_hours")).where(F.col("lateness_hours") > F.lit(float(hours)))


# Meter files whose exact text arrived before, with the first delivery of it.
METER_REDELIVERIES_SQL = """
WITH ranked AS (
    SELECT doc_id, path, arrived_at, xml,
           first_value(doc_id) OVER w AS first_doc_id,
           first_value(arrived_at) OVER w AS first_arrived_at,
           row_number() OVER w AS rn
    FROM meter_docs
    WINDOW w AS (PARTITION BY xml ORDER BY arrived_at, doc_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT doc_id, path, arrived_at, first_doc_id, first_arrived_at FROM ranked WHERE rn > 1
"""


def meter_redeliveries(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Files whose exact text arrived before, with the first delivery of that text.

    Files are keyed by a SHA-256 digest and the byte length of their text. The
    first delivery per key is found with a partially aggregated ``min``, so a
    text repeated many times (an empty file, say) is combined map-side; the
    join back is left to adaptive execution, which splits a skewed key.
    With ``table`` the de-duplicated file list (all files but these) is written.
    """
    docs = _docs(spark, base_dir)
    keyed = docs.select(
        "doc_id",
        "location",
        "path",
        "arrived_at",
        F.sha2(F.col("xml"), 256).alias("_h"),
        F.octet_length("xml").alias("_n"),
    )
    first = keyed.groupBy("_h", "_n").agg(F.min(F.struct("arrived_at", "doc_id")).alias("_first"))
    joined = keyed.join(first, ["_h", "_n"])
    is_repeat = F.struct("arrived_at", "doc_id") != F.col("_first")
    repeats = joined.where(is_repeat).select(
        "doc_id",
        "path",
        "arrived_at",
        F.col("_first.doc_id").alias("first_doc_id"),
        F.col("_first.arrived_at").alias("first_arrived_at"),
    )
    if table:
        write_table(joined.where(~is_repeat).select("doc_id", "location", "path", "arrived_at"), table)
    return repeats


def meter_version_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel-days delivered more than once with different readings."""
    ch = F.col("ch")
    version = F.flatten(
        F.transform(
            meter.channel_sets(ch),
            lambda s, i: F.transform(
                meter.set_readings(s),
                lambda r, j: F.struct(i.alias("set_pos"), j.alias("reading_pos"), r["@VALUE"].alias("v"), r["@STATUSREF"].alias("st")),
            ),
        )
    )
    occ = _channels(spark, base_dir).select(
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
        wall_clock(ch["@StartDate"]).alias("reading_startdate"),
        "arrived_at",
        F.sha2(F.to_json(version), 256).alias("_version"),
    ).where(F.col("servicepointchannelid").isNotNull() & F.col("reading_startdate").isNotNull())
    agg = occ.groupBy("servicepointchannelid", "reading_startdate").agg(
        F.count(F.lit(1)).cast("int").alias("n_occurrences"),
        F.countDistinct("_version").cast("int").alias("n_versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "servicepointchannelid",
        "reading_startdate",
        F.to_date("reading_startdate").alias("day"),
        "n_occurrences",
        "n_versions",
        "first_arrived_at",
        "last_arrived_at",
    )


def meter_missing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days without any delivery between a channel's first and last delivered day."""
    return days_without_delivery(channel_days(_channels(spark, base_dir, sets=False)))


def channel_days(chans: DataFrame) -> DataFrame:
    """The days that each channel delivered, once each, with or without readings."""
    ch = F.col("ch")
    return (
        chans.select(
            F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
            F.to_date(wall_clock(ch["@StartDate"])).alias("day"),
        )
        .where(F.col("servicepointchannelid").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )


def days_without_delivery(days: DataFrame) -> DataFrame:
    """The dates between each channel's first and last day that it lacks.

    The calendar of each channel is generated from its first and last day, so
    its size is bounded by the span of days, not by the number of files.
    """
    span = days.groupBy("servicepointchannelid").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(
        "servicepointchannelid",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("missing_day"),
    )
    return calendar.join(
        days.withColumnRenamed("day", "missing_day"), ["servicepointchannelid", "missing_day"], "left_anti"
    )


def meter_zero_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive zero readings per channel-day (latest delivery).

    Each chosen delivery holds the whole channel-day, so the run is computed
    inside the row with an array fold: no window, no sort of a large group.
    """
    latest = meter.latest_channels(_channels(spark, base_dir))
    ch = F.col("ch")
    values = F.flatten(
        F.transform(meter.channel_sets(ch), lambda s: F.transform(meter.set_readings(s), lambda r: number_or_null(r["@VALUE"])))
    )
    init = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def fold(acc, v):
        cur = F.when(F.coalesce(v == 0, F.lit(False)), acc["cur"] + 1).otherwise(F.lit(0))
        return F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"))

    per = latest.select(
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
        F.to_date(wall_clock(ch["@StartDate"])).alias("day"),
        F.aggregate(values, init, fold)["best"].alias("run"),
        F.size(values).alias("n"),
    ).where(F.col("n") > 0)
    return per.groupBy("servicepointchannelid", "day").agg(
        F.max("run").cast("int").alias("longest_zero_run"),
        F.sum("n").cast("int").alias("n_readings"),
    )


def meter_reading_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with its own interval, the set's period split evenly by its declared count."""
    rows = meter.reading_intervals(meter.readings(_channels(spark, base_dir)))
    return rows.select(
        "doc_id",
        "channel_pos",
        "set_pos",
        "reading_pos",
        "servicepointchannelid",
        "interval_start",
        "interval_end",
        "value",
    )


def _latest_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return meter.reading_intervals(_latest(spark, base_dir))


def meter_hourly_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly energy per channel from the latest delivery of each channel-day."""
    return hourly_usage(_latest_intervals(spark, base_dir))


def hourly_usage(rows: DataFrame) -> DataFrame:
    """Sum and counts of reading values per channel and hour, each reading in the hour where its interval starts."""
    # Counted from the day's start: truncating a timestamp would pass through the session's time zone.
    hour_start = F.timestamp_add("HOUR", F.hour("interval_start"), F.to_date("interval_start").cast("timestamp_ntz"))
    return rows.groupBy("servicepointchannelid", hour_start.alias("hour_start")).agg(
        F.sum("value").alias("total_kwh"),
        F.count("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def meter_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reading per time-of-day slot across all channels and days."""
    rows = _latest_intervals(spark, base_dir)
    slot = (F.hour("interval_start") * 60 + F.minute("interval_start")).cast("int")
    return rows.groupBy(slot.alias("slot_minute")).agg(
        F.count("value").alias("n_values"), F.avg("value").alias("mean_value")
    )


def flatten_object(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry of each interval-set object, whatever the entry's type."""
    return meter.interval_set_entries(meter.channel_records(_docs(spark, base_dir).select("doc_id", "xml")))


def path_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values at key paths of up to four steps; NULL when a step misses or meets a list."""
    ctype = schemas.channel_type()
    ch = F.col("ch")
    s_path = ["ContiguousIntervalSets", "ContiguousIntervalSet"]
    channel_id, _ = follow(ch, ctype, ["ChannelID", "@ServicePointChannelID"])
    declared, _ = follow(ch, ctype, [*s_path, "@NumberOfReadings"])
    period_start, _ = follow(ch, ctype, [*s_path, "TimePerod", "@StartTime"])
    reading, reading_type = follow(ch, ctype, [*s_path, "Readings", "Reading"])
    return _channels(spark, base_dir).select(
        "doc_id",
        F.col("channel_pos").cast("int").alias("channel_pos"),
        channel_id.alias("channel_id"),
        declared.alias("declared"),
        period_start.alias("period_start"),
        value_kind(reading, reading_type).alias("reading_kind"),
    )

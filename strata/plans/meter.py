"""Interval meter files: parse, flatten, unnest and report.

The meter landing holds one XML file per row, root ``Channels``, one or more
``Channel`` records. Each channel has a start and end date, a time zone label,
a channel id and ``ContiguousIntervalSets`` holding interval sets, each with a
declared reading count, a period (spelled ``TimePerod`` or ``TimePeriod``) and
``Readings``.

Everything here is a narrow DataFrame transformation: the file is parsed once
by ``from_xml`` and the nested arrays are exploded with generators, so the
per-file work needs no shuffle. Jobs that pick one delivery per channel-day
shuffle once, on that key, with a partially aggregated ``max_by`` so a hot
channel is combined map-side rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import NUMBER_WITH_EXPONENT, number_or_null, trim_text, wall_clock
from strata.functions.xmldoc import n_items, parse_document, parse_documents
from strata.operators.records import whole_records
from strata.plans import schemas

DEFAULT_MEASURE_LIMIT = 2.0

LANDING_KEYS = ("doc_id", "location", "path", "arrived_at")


def parse_meter(docs: DataFrame, sets: bool = True, readings: bool = True) -> DataFrame:
    """Landing rows with a ``doc`` struct: verdict, root tag and typed root.

    ``sets`` / ``readings`` set to False skip those subtrees while parsing.
    """
    root_type = schemas.meter_root_type(sets, readings)
    return parse_documents(docs, schemas.METER_ROOT, root_type, LANDING_KEYS)


def parse_document_header(xml: Column | str) -> Column:
    """Verdict and typed root with channel headers only (no interval sets)."""
    return parse_document(xml, schemas.METER_ROOT, schemas.meter_root_type(False, False))


def quarantine(docs: DataFrame) -> DataFrame:
    """Files that are not well-formed XML with one root, with the reason."""
    checked = parse_meter(docs, sets=False)
    return checked.where(~F.col("doc.ok")).select(
        "doc_id", "location", "path", "arrived_at", F.col("doc.reason").alias("reason")
    )


def channels(parsed: DataFrame) -> DataFrame:
    """One row per Channel of each well-formed file: positions plus the typed ``ch``."""
    return parsed.where(F.col("doc.ok")).select(
        "doc_id",
        "location",
        "path",
        "arrived_at",
        F.posexplode(F.col("doc.root.Channel")).alias("channel_pos", "ch"),
    )


def _empty(dtype: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(dtype))


def channel_sets(ch: Column) -> Column:
    """All interval sets of a channel, in document order (empty when none)."""
    set_type = schemas.interval_set_type()
    containers = F.coalesce(ch["ContiguousIntervalSets"], _empty(T.StructType([T.StructField("ContiguousIntervalSet", T.ArrayType(set_type))])))
    return F.flatten(F.transform(containers, lambda c: F.coalesce(c["ContiguousIntervalSet"], _empty(set_type))))


def set_readings(s: Column) -> Column:
    """All Reading elements of an interval set, in document order (empty when none)."""
    holder = T.StructType([T.StructField("Reading", T.ArrayType(schemas.READING))])
    return F.flatten(
        F.transform(F.coalesce(s["Readings"], _empty(holder)), lambda r: F.coalesce(r["Reading"], _empty(schemas.READING)))
    )


def set_period(s: Column) -> Column:
    """The set's period element, under either spelling."""
    return F.coalesce(F.get(s["TimePerod"], 0), F.get(s["TimePeriod"], 0))


def channel_header(ch: Column) -> list[Column]:
    """Channel-level columns, timestamps as written wall-clock time."""
    return [
        wall_clock(ch["@StartDate"]).alias("reading_startdate"),
        wall_clock(ch["@EndDate"]).alias("reading_enddate"),
        ch["@TimeZone"].alias("ch_timezone"),
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
    ]


def flat(chans: DataFrame) -> DataFrame:
    """Per channel its dates, label, id and set and reading counts."""
    ch = F.col("ch")
    sets = channel_sets(ch)
    return chans.select(
        "doc_id",
        F.col("channel_pos").cast("int").alias("channel_pos"),
        *channel_header(ch),
        n_items(sets).cast("int").alias("n_interval_sets"),
        F.aggregate(sets, F.lit(0), lambda acc, s: acc + F.size(set_readings(s))).cast("int").alias("n_readings"),
    )


def readings(chans: DataFrame) -> DataFrame:
    """Every reading of every interval set of every channel, nothing filtered.

    Positions are 0-based: the channel in its file, the set in its channel,
    the reading in its set. A lone reading and both of two sets count.
    """
    ch = F.col("ch")
    keys = ["doc_id", "arrived_at", "channel_pos"]
    header = ["reading_startdate", "reading_enddate", "ch_timezone", "servicepointchannelid", "is_register_text"]
    # Values of a channel or a set are read before its unnest, so that its rows carry them and not the whole element.
    per_channel = chans.select(
        "doc_id",
        "arrived_at",
        F.col("channel_pos").cast("int").alias("channel_pos"),
        *channel_header(ch),
        ch["@IsRegister"].alias("is_register_text"),
        channel_sets(ch).alias("sets"),
    )
    s = F.col("s")
    period = set_period(s)
    per_set = per_channel.select(*keys, *header, F.posexplode("sets").alias("set_pos", "s")).select(
        *keys,
        *header,
        F.col("set_pos").cast("int").alias("set_pos"),
        wall_clock(period["@StartTime"]).alias("mon_start"),
        wall_clock(period["@EndTime"]).alias("mon_end"),
        s["@NumberOfReadings"].alias("declared_text"),
        set_readings(s).alias("rs"),
    )
    per_reading = per_set.select(*(c for c in per_set.columns if c != "rs"), F.posexplode("rs").alias("reading_pos", "r"))
    r = F.col("r")
    return per_reading.select(
        "doc_id",
        "arrived_at",
        "channel_pos",
        "set_pos",
        F.col("reading_pos").cast("int").alias("reading_pos"),
        "servicepointchannelid",
        "ch_timezone",
        "reading_startdate",
        "reading_enddate",
        "mon_start",
        "mon_end",
        "declared_text",
        "is_register_text",
        r["@VALUE"].alias("value_text"),
        number_or_null(r["@VALUE"]).alias("value"),
        r["@STATUSREF"].alias("status"),
    )


READING_COLUMNS = (
    "doc_id",
    "channel_pos",
    "set_pos",
    "reading_pos",
    "servicepointchannelid",
    "ch_timezone",
    "reading_startdate",
    "reading_enddate",
    "mon_start",
    "mon_end",
    "value_text",
    "value",
    "status",
)


def channel_records(docs: DataFrame) -> DataFrame:
    """Every Channel of each well-formed file, whole, as JSON in ``record``; see :mod:`strata.operators.records`."""
    channel = (F.col("root_tag") == schemas.METER_ROOT) & (F.col("record_tag") == schemas.METER_RECORD)
    return whole_records(docs).where(channel).withColumnRenamed("tag_pos", "channel_pos").drop("record_pos", "root_tag", "record_tag", "n_values", "error")


def _at(value: Column | str, *steps: str) -> Column:
    """The value at a path of keys as text; null if a step misses or meets a list."""
    return F.get_json_object(value, "$" + "".join(f"['{step}']" for step in steps))


def raw(records: DataFrame) -> DataFrame:
    """Raw layer: each of :func:`channel_records` as one VARIANT value. Rows of a raw layer stay as they are."""
    if "channels_channel" in records.columns:
        return records
    return records.select("doc_id", "channel_pos", F.parse_json("record").alias("channels_channel"))


def _get(value: Column | str, *steps: str | int, kind: str = "string") -> Column:
    """The part of a VARIANT at a path of keys and positions; null if a step misses or the part is of another kind."""
    return F.try_variant_get(value, "$" + "".join(f"[{step}]" if isinstance(step, int) else f'["{step}"]' for step in steps), kind)


def _elements(value: Column, tag: str) -> Column:
    """The child elements named ``tag``, which are one value or a list of several."""
    found = _get(value, tag, kind="variant")
    return F.when(found.isNull(), F.array().cast("array<variant>")).otherwise(F.coalesce(_get(found, kind="array<variant>"), F.array(found)))


def _record_header(channel: Column) -> list[Column]:
    """:func:`channel_header` of a whole record."""
    channel_id = [_get(channel, "ChannelID", *first, "@ServicePointChannelID") for first in ((), (0,))]
    return [
        wall_clock(_get(channel, "@StartDate")).alias("reading_startdate"),
        wall_clock(_get(channel, "@EndDate")).alias("reading_enddate"),
        _get(channel, "@TimeZone").alias("ch_timezone"),
        F.coalesce(*channel_id).alias("servicepointchannelid"),
    ]


SUBTREES = {
    "contig_interval_sets": ("ContiguousIntervalSets",),
    "contig_interval_set": ("ContiguousIntervalSets", "ContiguousIntervalSet"),
    "readings": ("ContiguousIntervalSets", "ContiguousIntervalSet", "Readings"),
    "reading": ("ContiguousIntervalSets", "ContiguousIntervalSet", "Readings", "Reading"),
}


def flat_layer(records: DataFrame) -> DataFrame:
    """Flat layer, from :func:`channel_records` or their raw layer: the columns of :func:`flat` and four subtrees.

    Each subtree is the VARIANT value that its path names, null past a list.
    """
    channel = F.col("channels_channel")
    sets = F.flatten(F.transform(_elements(channel, "ContiguousIntervalSets"), lambda s: _elements(s, "ContiguousIntervalSet")))
    n_readings = F.aggregate(
        sets, F.lit(0), lambda n, s: F.aggregate(_elements(s, "Readings"), n, lambda m, r: m + F.size(_elements(r, "Reading")))
    )
    # Almost every channel has one set with a list of readings. As only their number is wanted, they are read as
    # booleans, which gives a null for each instead of a copy.
    listed = _get(channel, *SUBTREES["reading"], kind="array<boolean>")
    return raw(records).select(
        "doc_id",
        "channel_pos",
        *_record_header(channel),
        F.when(listed.isNotNull(), 1).otherwise(F.size(sets)).alias("n_interval_sets"),
        F.when(listed.isNotNull(), F.size(listed)).otherwise(n_readings).alias("n_readings"),
        *(_get(channel, *path, kind="variant").alias(name) for name, path in SUBTREES.items()),
    )


def stage(records: DataFrame, limit: float = DEFAULT_MEASURE_LIMIT, subtrees: bool = False) -> DataFrame:
    """Classic stage layer (faithful to its definition, lossy on purpose), from :func:`channel_records` or their raw layer.

    The stage query unnests, per channel, (b) the entries of the interval-set
    value, (p) the items of the readings value and (q) the entries of each
    item, then keeps rows whose entry value is a number below ``limit`` and
    whose ``b`` entry has a readable period start. So:

    * the interval-set value must be a single object (two sets make the
      readings path NULL, so the channel is lost);
    * its ``b`` entries are all objects in it with a ``@StartTime``;
    * the readings value must be a list (a lone reading is an object whose
      entries are strings, which unnest to nothing);
    * every attribute of every reading that is a number below ``limit`` is a
      measure, so statuses 0 and 1 become measures and values of 2 or more
      are lost.

    The unnests take place within the channel's row; there is no join and no
    shuffle. ``subtrees`` adds the two interval-set subtrees to every row.
    """
    whole = F.col("channels_channel")
    copied = list(SUBTREES)[:2] if subtrees else []
    kept = ["doc_id", "reading_startdate", "reading_enddate", "ch_timezone", "servicepointchannelid", *copied]
    channel = raw(records).select(
        "doc_id",
        *_record_header(whole),
        *(_get(whole, *SUBTREES[name], kind="variant").alias(name) for name in copied),
        _get(whole, *SUBTREES["contig_interval_set"], kind="map<string,variant>").alias("entries"),
        _get(whole, *SUBTREES["reading"], kind="array<map<string,string>>").alias("items"),
    )
    periods = F.transform(
        F.map_values("entries"), lambda e: F.struct(wall_clock(_get(e, "@StartTime")).alias("mon_start"), wall_clock(_get(e, "@EndTime")).alias("mon_end"))
    )
    attributes = F.transform(F.array_compact("items"), lambda i: F.map_values(F.map_filter(i, lambda k, _: k.startswith("@"))))
    measures = F.transform(F.flatten(attributes), lambda v: number_or_null(v, NUMBER_WITH_EXPONENT))
    found = channel.select(
        *kept,
        F.filter(measures, lambda m: m < limit).alias("measures"),
        F.filter(periods, lambda b: b["mon_start"].isNotNull()).alias("periods"),
    )
    # One generator for all pairs, so that a row with its subtrees is copied once.
    pairs = F.transform(
        "periods", lambda b: F.transform("measures", lambda m: F.struct(m.alias("the_measure"), b["mon_start"].alias("mon_start"), b["mon_end"].alias("mon_end")))
    )
    return found.select(*kept, F.inline(F.flatten(pairs)))


def interval_set_entries(records: DataFrame) -> DataFrame:
    """Each entry of each interval set in :func:`channel_records`: its key, kind and JSON value, whatever it is."""
    outer = _at("record", "ContiguousIntervalSets")
    # Lists at both steps: an element that occurs once is put into a list of its own.
    outers = F.from_json(_as_list(outer), "array<string>")
    sets = F.flatten(F.transform(outers, lambda o: F.coalesce(F.from_json(_as_list(_at(o, "ContiguousIntervalSet")), "array<string>"), F.array())))
    per_set = records.select("doc_id", "channel_pos", F.posexplode(sets).alias("set_pos", "s"))
    entries = F.explode(F.from_json(F.when(F.col("s").startswith("{"), F.col("s")), "map<string,variant>")).alias("entry_key", "entry")
    kind = F.lower(F.regexp_extract(F.schema_of_variant("entry"), "^[A-Z]+", 0))
    named = F.when(kind == "array", "list").when(kind == "void", "null").otherwise(kind)
    return per_set.select("doc_id", "channel_pos", "set_pos", entries).select(
        "doc_id", "channel_pos", "set_pos", "entry_key", named.alias("entry_kind"), F.to_json("entry").alias("entry_json")
    )


def _as_list(value: Column) -> Column:
    return F.when(value.startswith("["), value).otherwise(F.concat(F.lit("["), value, F.lit("]")))


MEASURE_COLUMNS = ("ch_timezone", "servicepointchannelid", "the_measure", "mon_start", "mon_end")


def latest_channels(chans: DataFrame) -> DataFrame:
    """One Channel occurrence per channel-day: the delivery that arrived last.

    A channel-day is (servicepointchannelid, reading_startdate); occurrences
    with either NULL are left out. The winner has the greatest ``arrived_at``,
    then the greatest ``doc_id``, then the smallest ``channel_pos``.

    ``max_by`` is partially aggregated before the shuffle, so a feeder that
    appears in a large share of files is reduced map-side and only one
    candidate per map task and channel-day crosses the network.
    """
    ch = F.col("ch")
    keyed = chans.select(
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("_spc"),
        wall_clock(ch["@StartDate"]).alias("_start"),
        F.struct("arrived_at", "doc_id", (-F.col("channel_pos")).alias("neg_pos")).alias("_order"),
        F.struct("doc_id", "location", "path", "arrived_at", "channel_pos", "ch").alias("_occ"),
    ).where(F.col("_spc").isNotNull() & F.col("_start").isNotNull())
    won = keyed.groupBy("_spc", "_start").agg(F.max_by("_occ", "_order").alias("_w"))
    return won.select(
        F.col("_w.doc_id").alias("doc_id"),
        F.col("_w.location").alias("location"),
        F.col("_w.path").alias("path"),
        F.col("_w.arrived_at").alias("arrived_at"),
        F.col("_w.channel_pos").alias("channel_pos"),
        F.col("_w.ch").alias("ch"),
    )


def latest_readings(chans: DataFrame) -> DataFrame:
    """Readings of the latest delivery of each channel-day."""
    return readings(latest_channels(chans))


def with_slots(sets: DataFrame) -> DataFrame:
    """Sets whose period splits evenly by the declared number of readings, ``n_slots``, into slots of ``slot_us`` microseconds.

    A set qualifies when both period ends are known, the end is after the
    start and the declared count is a positive integer.
    """
    declared = trim_text("declared_text")
    n = F.when(declared.rlike(r"^[0-9]+$"), declared.try_cast("bigint"))
    span_us = F.timestamp_diff("MICROSECOND", F.col("mon_start"), F.col("mon_end"))
    split = sets.select("*", n.alias("n_slots"), span_us.alias("_span_us")).where("n_slots > 0 AND _span_us > 0")
    return split.withColumn("slot_us", F.floor(F.col("_span_us") / F.col("n_slots")).cast("bigint")).drop("_span_us")


def reading_intervals(rows: DataFrame) -> DataFrame:
    """Split each qualifying set's period evenly by its declared reading count.

    A set qualifies when both period ends are known, the end is after the
    start and the declared count is a positive integer n. The step is
    (end - start) / n truncated to whole microseconds; reading k covers
    [start + k * step, start + (k + 1) * step). Readings past n run on.
    """
    begin = F.timestamp_add("MICROSECOND", F.col("reading_pos") * F.col("slot_us"), F.col("mon_start"))
    return with_slots(rows).select(
        *rows.columns,
        begin.alias("interval_start"),
        F.timestamp_add("MICROSECOND", F.col("slot_us"), begin).alias("interval_end"),
    )

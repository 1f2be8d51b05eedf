"""Meter jobs against the brute-force reader, on hand-built odd channels."""

import json

import bruteforce
import xmltree
from conftest import landing
from pyspark.sql import functions as F

from strata.plans import meter

# Made-up meter files covering the shapes the stage query mishandles.
CHANNEL = (
    '<Channel StartDate="2026-03-08T00:00:00-05:00" EndDate="2026-03-09T00:00:00Z" TimeZone="US_East" IsRegister="{reg}">'
    '<ChannelID ServicePointChannelID="{spc}"/>{sets}</Channel>'
)


def sets(*sets):
    return "<ContiguousIntervalSets>" + "".join(sets) + "</ContiguousIntervalSets>"


def one_set(readings, tag="TimePerod", n="3"):
    rs = "".join(f'<Reading VALUE="{v}" STATUSREF="{s}"/>' for v, s in readings)
    return (
        f'<ContiguousIntervalSet NumberOfReadings="{n}"><{tag} StartTime="2026-03-08T00:00:00-05:00" '
        f'EndTime="2026-03-09T00:00:00-05:00"/><Readings>{rs}</Readings></ContiguousIntervalSet>'
    )


def doc(*chs):
    return '<?sml version="1.0"?>\n<Channels>' + "".join(chs) + "</Channels>"


DOCS = [
    (1, doc(CHANNEL.format(reg="false", spc="A:1", sets=sets(one_set([("0.5", "2"), ("2.5", "1"), ("x", "0")]))))),
    (2, doc(CHANNEL.format(reg="false", spc="B:1", sets=sets(one_set([("0.7", "2")]))))),
    (3, doc(CHANNEL.format(reg="false", spc="C:2", sets=sets(one_set([("1", "2"), ("0", "2")]), one_set([("0.1", "2")], tag="TimePeriod"))))),
    (4, doc(CHANNEL.format(reg="TRUE ", spc="D:1", sets="<ContiguousIntervalSets />"))),
    (5, doc(CHANNEL.format(reg="true", spc="E:1", sets=sets(one_set([("12345.6", "2"), ("", "")], tag="TimePeriod", n=""))),
            CHANNEL.format(reg="false", spc="A:1", sets=sets('<ContiguousIntervalSet NumberOfReadings="0"><Readings /></ContiguousIntervalSet>')))),
    (6, "<Channels><Channel/>"),
]


def test_readings_match_brute_force(spark):
    chans = meter.channels(meter.parse_meter(landing(spark, DOCS)))
    got = sorted(tuple(r) for r in meter.readings(chans).select(*meter.READING_COLUMNS).collect())
    expected = sorted(bruteforce.meter_readings(DOCS))
    assert got == expected


def test_stage_matches_brute_force(spark):
    got = sorted(tuple(r) for r in meter.stage(meter.channel_records(landing(spark, DOCS))).collect())
    assert got == sorted(bruteforce.meter_stage(DOCS))
    # Statuses 0 and 1 become measures, 2.5 is lost; a lone reading and two sets give nothing.
    assert sorted(r[5] for r in got if r[0] == 1) == [0.0, 0.5, 1.0]
    assert not [r for r in got if r[0] in (2, 3)]


def test_stage_takes_every_attribute_and_only_readable_starts(spark):
    whole = DOCS[0][1].replace('STATUSREF="1"/>', 'STATUSREF="1" EXTRA="0.25"/>')
    docs = [(1, whole), (2, whole.replace('StartTime="2026-03-08T00:00:00-05:00"', 'StartTime="unreadable"'))]
    got = sorted(tuple(r) for r in meter.stage(meter.channel_records(landing(spark, docs))).collect())
    assert got == sorted(bruteforce.meter_stage(docs)) and [r[5] for r in got] == [0.0, 0.25, 0.5, 1.0]


def test_entries_of_interval_sets_are_whole(spark):
    docs = [*DOCS, (7, DOCS[0][1].replace("<Readings>", "<Note>{a}</Note><Empty/><Extra k='1'/><Readings>"))]
    rows = meter.interval_set_entries(meter.channel_records(landing(spark, docs))).collect()
    got = {(r.doc_id, r.channel_pos, r.set_pos, r.entry_key): (r.entry_kind, json.loads(r.entry_json)) for r in rows}
    kinds = {str: "string", dict: "object", list: "list", type(None): "null"}
    assert got == {
        (doc_id, at, set_pos, key): (kinds[type(value)], value)
        for doc_id, xml in docs
        for _, at, ch in bruteforce.channels(doc_id, xml)
        for set_pos, s in enumerate(bruteforce.sets_of(ch))
        for key, value in (xmltree.value(s) or {}).items()
    }


def test_flat_counts(spark):
    chans = meter.channels(meter.parse_meter(landing(spark, DOCS)))
    got = {(r.doc_id, r.channel_pos): (r.n_interval_sets, r.n_readings) for r in meter.flat(chans).collect()}
    assert got == {(1, 0): (1, 3), (2, 0): (1, 1), (3, 0): (2, 3), (4, 0): (0, 0), (5, 0): (1, 2), (5, 1): (1, 0)}


def test_the_flat_layer_counts_every_element_and_keeps_subtrees(spark):
    empty = doc(CHANNEL.format(reg="false", spc="F:1", sets=sets("<ContiguousIntervalSet/>") + sets("<ContiguousIntervalSet/>", one_set([("1", "2")]))))
    docs = landing(spark, [*DOCS, (7, empty)])
    layer = meter.flat_layer(meter.channel_records(docs))
    flat = meter.flat(meter.channels(meter.parse_meter(docs)))
    assert sorted(map(str, layer.select(*flat.columns).collect())) == sorted(map(str, flat.collect()))
    got = {(r[0], r[1]): r[2:] for r in layer.selectExpr("doc_id", "channel_pos", "to_json(contig_interval_set)", "to_json(reading)").collect()}
    assert json.loads(got[2, 0][1]) == {"@VALUE": "0.7", "@STATUSREF": "2"}
    # Two sets are a list, past which a path leads nowhere.
    assert len(json.loads(got[3, 0][0])) == 2 and got[3, 0][1] is None


def test_latest_version_prefers_last_arrival(spark):
    chans = meter.channels(meter.parse_meter(landing(spark, DOCS)))
    latest = meter.latest_channels(chans).select("doc_id", "channel_pos").collect()
    # Channel A:1 of 2026-03-08 arrives in files 1 and 5; file 5 arrives later.
    assert sorted(tuple(r) for r in latest) == [(2, 0), (3, 0), (4, 0), (5, 0), (5, 1)]


def test_intervals_split_declared_period(spark):
    chans = meter.channels(meter.parse_meter(landing(spark, DOCS)))
    rows = meter.reading_intervals(meter.readings(chans)).where(F.col("doc_id") == 1).orderBy("reading_pos").collect()
    starts = [r.interval_start.strftime("%H:%M") for r in rows]
    assert starts == ["00:00", "08:00", "16:00"]
    assert rows[-1].interval_end.strftime("%d %H:%M") == "09 00:00"


def test_readings_of_any_kind_are_counted(spark):
    """Lists with texts, nulls and lists among the readings, as well as lone readings; the values are made up."""
    counts = {'[1, "a", null, {"x": 1}, [2]]': 5, '["true", true]': 2, "[]": 0, '{"@VALUE": "1"}': 1, '"text"': 1}
    record = '{{"ContiguousIntervalSets": {{"ContiguousIntervalSet": {{"Readings": {{"Reading": {}}}}}}}}}'
    records = spark.createDataFrame([(k, 0, record.format(r)) for k, r in enumerate(counts)], "doc_id long, channel_pos int, record string")
    found = {r.doc_id: r.n_readings for r in meter.flat_layer(meter.raw(records)).select("doc_id", "n_readings").collect()}
    assert found == dict(enumerate(counts.values()))

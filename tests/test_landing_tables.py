"""Jobs over the odd-rows landing tables, checked against brute force and SQL."""

import json

import duckdb
import pyarrow.parquet as pq
import pytest
import bruteforce
import xmltree
from pyspark.sql import functions as F

from strata.plans import documents, jobs, meter, meter_reports, schemas
from strata.sources.landing import landing_table


def _docs(data_dir, table):
    t = pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", "xml"]).to_pydict()
    return list(zip(t["doc_id"], t["xml"]))


def test_meter_readings_whole_table(spark, data_dir):
    got = sorted(tuple(r) for r in meter_reports.meter_readings(spark, data_dir).collect())
    assert got == sorted(bruteforce.meter_readings(_docs(data_dir, "meter_docs")))


def test_meter_stage_whole_table(spark, data_dir):
    records = meter.channel_records(landing_table(spark, data_dir, "meter_docs"))
    got = sorted(tuple(r) for r in meter.stage(records).collect())
    assert got == sorted(bruteforce.meter_stage(_docs(data_dir, "meter_docs")))


def test_meter_raw_json_is_the_one_or_many_value(spark, data_dir):
    rows = meter_reports._channels(spark, data_dir).select(
        "doc_id", "channel_pos", jobs.render_json(F.col("ch"), schemas.channel_type()).alias("j")
    )
    got = {(r.doc_id, r.channel_pos): json.loads(r.j) for r in rows.collect()}
    expected = {
        (doc_id, pos): xmltree.value(ch)
        for doc_id, xml in _docs(data_dir, "meter_docs")
        for _, pos, ch in bruteforce.channels(doc_id, xml)
    }
    assert got == expected


def test_books_fields_whole_table(spark, data_dir):
    got = sorted(tuple(r) for r in documents.xml_file_scan(spark, data_dir).collect())
    expected = []
    for doc_id, xml in _docs(data_dir, "book_docs"):
        root = xmltree.parse(xml)
        if root is None or root.tag != "catalog":
            continue
        for pos, b in enumerate(root.kids("book")):
            fields = []
            for f in schemas.BOOK_FIELDS:
                kids = b.kids(f)
                t = kids[-1].text.strip() if kids else ""
                fields.append(t or None)
            expected.append((doc_id, pos, b.attrs.get("id"), *fields))
    assert got == sorted(expected)


def test_stock_price_needs_attributes(spark, data_dir):
    got = {(r.doc_id, r.stock_pos): r.price for r in jobs.stock_flat(spark, data_dir).collect()}
    for doc_id, xml in _docs(data_dir, "stock_docs"):
        root = xmltree.parse(xml)
        if root is None:
            continue
        for pos, s in enumerate(root.kids("stock")):
            p = s.kids("price")
            text = p[0].text.strip() if p else None
            expected = float(text) if p and p[0].attrs and text and bruteforce.re.match(r"^[+-]?[0-9]+(\.[0-9]+)?$", text) else None
            assert got[(doc_id, pos)] == expected


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("meter_docs", "book_docs", "stock_docs", "xml_locations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize(
    "job, sql",
    [
        (documents.xml_location_scan, documents.XML_LOCATION_SCAN_SQL),
        (meter_reports.meter_redeliveries, meter_reports.METER_REDELIVERIES_SQL),
    ],
)
def test_against_sql(spark, data_dir, job, sql):
    got = sorted(tuple(r) for r in job(spark, data_dir).collect())
    expected = sorted(tuple(r) for r in _duck(data_dir).execute(sql).fetchall())
    assert got == expected


def test_quarantine_matches_expat(spark, data_dir):
    got = {(r.source, r.doc_id) for r in documents.xml_quarantine(spark, data_dir).collect()}
    expected = set()
    for source, table in (("meter", "meter_docs"), ("books", "book_docs"), ("stocks", "stock_docs")):
        expected |= {(source, d) for d, x in _docs(data_dir, table) if xmltree.parse(x) is None}
    assert got == expected


def test_latest_version_rule(spark, data_dir):
    got = meter_reports.meter_latest_version(spark, data_dir)
    chosen = {(r.doc_id, r.channel_pos) for r in got.select("doc_id", "channel_pos").distinct().collect()}
    t = pq.read_table(f"{data_dir}/meter_docs.parquet", columns=["doc_id", "arrived_at", "xml"]).to_pydict()
    best = {}
    for doc_id, arrived, xml in zip(t["doc_id"], t["arrived_at"], t["xml"]):
        for _, pos, ch in bruteforce.channels(doc_id, xml):
            key = (bruteforce.channel_id(ch), bruteforce.wall(ch.attrs.get("StartDate")))
            if None in key:
                continue
            order = (arrived, doc_id, -pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, (doc_id, pos), bool(any(bruteforce.readings_of(s) for s in bruteforce.sets_of(ch))))
    assert chosen == {v[1] for v in best.values() if v[2]}

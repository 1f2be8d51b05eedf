"""Well-formedness verdicts and typed parsing of single documents."""

import pytest
import xmltree
from conftest import landing
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.functions.xmldoc import first_start_tag, parse_document
from strata.operators.records import document_summaries
from strata.plans import documents, inventory, schemas

# Made-up documents, several deliberately broken.
CASES = [
    '<?xml version="1.0"?>\n<Channels><Channel StartDate="x"/></Channels>',
    '<?sml version="1.0"?>\n<?xml:stylesheet type="text/xsl" href="m.xml"?>\n<Channels><Channel/></Channels>',
    '\ufeff<?xml version="1.0" encoding="UTF-8"?><Channels/>',
    "<!-- lead --><Channels><!-- c --><Channel/></Channels><!-- tail --><?pi x?>\n",
    "\t<Channels>\n<Channel/>\n</Channels>\n\n",
    '<Channels><Channel A="1"><X>t</X></Chan',
    "<Channels><Channel/>",
    "<Channels><Channel/></Channels>\n<Channels><Channel/></Channels>",
    "<Channels/><Other/>",
    "<Other/><Channels/>",
    "<Channels/>junk",
    "junk<Channels/>",
    "",
    "   \n ",
    "<Channels><Channel></X></Channels>",
    "<Foo><Bar/></Foo>",
    '  <?xml version="1.0"?><Channels/>',
    "<Channels><Channel A='&lt;&amp;'><![CDATA[<x>]]></Channel></Channels>",
    "<Foo/><Foo/>",
    "<Foo/><Bar/>",
    "<channels><Channel/></channels>",
    "<Channels/><channels/>",
    "<!DOCTYPE Channels><Channels/>",
    '<?xml version="1.0"?>\n<!-- c --><!DOCTYPE Channels SYSTEM "none.dtd" [<!ELEMENT Channels ANY>]>\n<Channels><Channel/></Channels>',
    "<Channels/><!DOCTYPE Channels>",
    f"<Channels><Channel/></Channels><!-- {'long ' * 60}</x-->",
    f"<Channels><Channel/></Channels><?pi {'long ' * 60}</x?>",
    f"<Channels><Channel/><!-- {'long ' * 60}</Channels>-->",
]


def test_verdict_matches_expat(spark):
    docs = landing(spark, list(enumerate(CASES)))
    got = {
        r.doc_id: (r.ok, r.reason)
        for r in docs.select("doc_id", parse_document("xml", "Channels", schemas.meter_root_type(False, False)).alias("d"))
        .select("doc_id", "d.ok", "d.reason")
        .collect()
    }
    for i, text in enumerate(CASES):
        expected = xmltree.parse(text) is not None
        assert got[i][0] == expected, (i, text)
        if not expected:
            assert got[i][1] == ("empty" if text.strip() == "" else "malformed"), (i, text)


def test_first_start_tag_on_truncated_text(spark):
    docs = landing(spark, [(1, '<?xml version="1.0"?>\n<Channels a=">"><Chan'), (2, "<!-- c -->"), (3, '<Channels a="x')])
    got = dict(docs.select("doc_id", first_start_tag("xml").alias("t")).collect())
    assert got == {1: "Channels", 2: None, 3: None}


def test_leaves_stay_strings(spark):
    xml = "<catalog><book id='007'><price>0123E0004</price><genre/><title> A \n B </title></book></catalog>"
    docs = landing(spark, [(1, xml)])
    row = docs.select(parse_document("xml", "catalog", schemas.BOOK_ROOT_TYPE).alias("d")).select(
        F.col("d.root.book")[0].alias("b")
    ).first()
    assert row.b["@id"] == "007"
    assert row.b["price"] == "0123E0004"
    assert row.b["genre"] == ""
    assert row.b["author"] is None
    assert row.b["title"] == " A \n B "


def test_scan_takes_any_root_and_names_as_written(spark):
    files = [
        (1, "<library><book id='007'><title x='1'>A &amp; B</title><price>12E3</price></book><Book/><book><title>x</title><title> y </title></book></library>"),
        (2, "<catalog><shelf><book/></shelf></catalog>"),
        (3, "<catalog><book>"),
    ]
    docs = landing(spark, files)
    found = documents.scan_records(docs, "book", ["id"], ["title", "price"], rejects_table="scan_rejects")
    assert sorted(map(tuple, found.collect())) == [(1, 0, "007", "A & B", "12E3"), (1, 1, None, "y", None)]
    assert [r.doc_id for r in spark.table("scan_rejects").collect()] == [3]
    with pytest.raises(PySparkException, match="f3.xml"):
        documents.scan_records(docs, "book", ["id"], ["title"], fail_on_broken=True).collect()
    summaries = {r.doc_id: (r.root_tag, r.children) for r in document_summaries(docs.select("doc_id", "xml")).collect()}
    assert summaries == {1: ("library", '{"book":2,"Book":1}'), 2: ("catalog", '{"shelf":1}'), 3: (None, None)}


def test_sibling_lists_of_different_lengths_fail(spark, tmp_path):
    book = "<book><author>a{0}</author><title>t{0}</title></book>"
    landing(spark, [(1, f"<catalog>{book.format(1)}{book.format(2)}</catalog>")]).write.parquet(f"{tmp_path}/even/book_docs.parquet")
    landing(spark, [(1, f"<catalog>{book.format(1)}<book><title>t2</title></book></catalog>")]).write.parquet(f"{tmp_path}/odd/book_docs.parquet")
    assert sorted(map(tuple, inventory.zip_sibling_lists(spark, f"{tmp_path}/even").collect())) == [(1, 0, "a1", "t1"), (1, 1, "a2", "t2")]
    with pytest.raises(PySparkException, match="differ in length"):
        inventory.zip_sibling_lists(spark, f"{tmp_path}/odd").collect()

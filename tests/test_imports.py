"""Imports of XML of any shape against a plain tree reader."""

import json

import pytest
import xmltree
from conftest import landing
from pyspark.errors import PySparkException

from strata.plans import imports
from strata.plans.imports import SameName, auto_tables, import_files, import_folder, import_location, salvage
from strata.session import session_setting
from strata.sources.landing import landing_table

#: Files made up for these tests.
FILES = {
    1: '\ufeff<?xml version="1.0"?><?sml a?><!DOCTYPE r [<!ENTITY me "A &amp; B"><!ENTITY deep "&me;!">]>'
    '<r x="1"><!-- c --><a k="&me;">&deep;<b/> t <![CDATA[<c>]]></a><A>007</A><a/>text<a> </a></r>',
    2: "<r><a><b>1</b><b i='2'/></a><a>plain</a></r>",
    3: "<n:Box xmlns:n='u'><n:i n:q=''>\n <n:j><n:k>x</n:k></n:j></n:i><n:i><n:j z='1'>y</n:j></n:i></n:Box>",
    4: "<alone/>",
    5: "<r><a>whole</a><b><c>1</c></b><a>cut",
    6: "<r><a>1</a></r>\n<!-- next -->\n<?xml version='1.0'?><q><a>2</a><a>3</a></q> junk <z><a>4</a></z>",
    7: "",
    8: "<r><a>&unknown;</a></r>",
    9: "<r><a>1</a><a i='1' i='2'/></r>",
    10: None,
    11: "<r><a>" + "long text " * 50_000 + "</a></r>",
}
SOUND = (1, 2, 3, 4, 11)


def n_values(node: xmltree.Node) -> int:
    return len(node.attrs) + bool(node.text.strip()) + sum(map(n_values, node.children))


def expected_records(files: dict) -> dict:
    roots = {i: xmltree.parse(text) for i, text in files.items()}
    return {
        (i, k): (root.tag, node.tag, xmltree.value(node), n_values(node))
        for i, root in roots.items()
        if root
        for k, node in enumerate(root.children)
    }


def found_records(table) -> dict:
    return {(r.doc_id, r.record_pos): (r.root_tag, r.record_tag, json.loads(r.record), r.n_values) for r in table.collect()}


def test_records_are_kept_whole_and_broken_files_listed(spark):
    docs = landing(spark, FILES.items())
    table = import_files(docs, "import_whole", "import_rejects")
    assert found_records(table) == expected_records(FILES)
    assert found_records(table)[1, 0][2] == {"@k": "A & B", "b": None, "#text": "A & B! t <c>"}
    rejects = {r.doc_id: r.error for r in spark.table("import_rejects").collect()}
    assert set(rejects) == set(FILES) - set(SOUND) and all(rejects.values())
    # By default a broken file fails the import, and the earlier table stays.
    with pytest.raises(PySparkException, match="f5.xml"):
        import_files(docs.where("doc_id IN (1, 5)"), "import_whole")
    assert found_records(spark.table("import_whole")) == expected_records(FILES)
    assert import_files(docs.limit(0), "import_whole").count() == 0


def test_folders_and_locations_are_read_by_file(spark, tmp_path):
    for i in SOUND:
        (tmp_path / f"{i}.xml").write_text(FILES[i], encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not XML")
    places = spark.createDataFrame([("@DROP", f"{tmp_path}/")], "location string, base_uri string")
    for table in (import_folder(spark, str(tmp_path), "import_path"), import_location(spark, places, "@drop", "import_place")):
        named = {(int(r.path.split("/")[-1][:-4]), r.record_pos): json.loads(r.record) for r in table.collect()}
        assert named == {k: v[2] for k, v in expected_records(FILES).items()}


def expected_columns(files: dict) -> dict:
    """Columns of each kind of record and how often they are filled, by looking at all nodes of a kind at once."""
    kinds: dict = {}
    for root in filter(None, map(xmltree.parse, files.values())):
        for node in root.children:
            kinds.setdefault((root.tag, node.tag), []).append(node)
    found = {}

    def columns(name: str, of_record: list[list], record: bool) -> dict:
        """``of_record`` has, for each record, the elements at one path below it."""
        nodes = [n for own in of_record for n in own]
        if any(len(own) > 1 for own in of_record):
            return {name: sum(bool(own) for own in of_record)}
        text = sum(bool(n.text.strip()) for n in nodes)
        if not record and not any(n.attrs or n.children for n in nodes):
            return {name: text}
        before = "" if record else f"{name}."
        out = {f"{before}#text": text} if text else {}
        for key in {k for n in nodes for k in n.attrs}:
            out[f"{before}@{key}"] = sum(key in n.attrs for n in nodes)
        for tag in {c.tag for n in nodes for c in n.children}:
            out |= columns(f"{before}{tag}", [[c for n in own for c in n.kids(tag)] for own in of_record], False)
        return out

    for kind, nodes in kinds.items():
        found |= {(*kind, c): (len(nodes), n) for c, n in columns("", [[n] for n in nodes], True).items()}
    return found


def test_each_kind_of_record_gets_a_table_of_its_own(spark, data_dir):
    made = {**FILES, 20: "<r><a><b>1</b></a><A><b/></A></r>", 21: "<r><a><b>1</b><B>2</B></a></r>"}
    mixed = landing_table(spark, data_dir, "mixed_docs")
    for name, docs in (("auto_made", landing(spark, made.items())), ("auto_mixed", mixed)):
        texts = {i: r.xml for i, r in enumerate(docs.select("xml").collect())}
        report = auto_tables(docs, name).collect()
        assert {(r.root_tag, r.record_tag, r.column_name): (r.n_records, r.n_filled) for r in report} == expected_columns(texts)
    with session_setting(spark, "spark.sql.caseSensitive", "true"):
        table = next(r.table_name for r in spark.table("auto_made_columns").collect() if (r.root_tag, r.record_tag) == ("r", "a"))
        rows = {(r["_doc_id"], r["_record_pos"]): r.asDict() for r in spark.table(table).collect()}
    assert rows[2, 0]["b"] == ["1", '{"@i": "2"}'] and rows[2, 0]["#text"] is None
    assert rows[2, 1]["#text"] == "plain" and rows[2, 1]["b"] is None
    assert rows[1, 0]["b"] == [None] and rows[1, 0]["@k"] == "A & B" and rows[21, 0]["B"] == "2"


def test_paths_that_share_a_column_name_fail(spark):
    with pytest.raises(SameName, match="a.b"):
        auto_tables(landing(spark, [(1, "<r><x><a><b>1</b></a><a.b>2</a.b></x></r>")]), "auto_same")


def test_salvage_keeps_what_ended_before_the_fault(spark):
    table = salvage(landing(spark, FILES.items()), "salvaged")
    found = {(r.doc_id, r.document_pos, r.record_pos): (r.record_tag, json.loads(r.record)) for r in table.collect()}
    assert found == {
        (5, 0, 0): ("a", "whole"),
        (5, 0, 1): ("b", {"c": "1"}),
        (6, 0, 0): ("a", "1"),
        (6, 1, 0): ("a", "2"),
        (6, 1, 1): ("a", "3"),
        (9, 0, 0): ("a", "1"),
    }


def test_salvage_of_landing_tables(spark, data_dir):
    found = imports.xml_salvage(spark, data_dir)
    assert found.columns == ["source", "doc_id", "document_pos", "record_pos", "record_tag", "record"]
    assert found.count() == found.select("source", "doc_id", "document_pos", "record_pos").distinct().count()

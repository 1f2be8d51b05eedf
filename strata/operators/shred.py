"""Shred whole documents of any shape, to any depth.

Typed parsing needs a schema. Inventory jobs (every leaf with its path, every
path seen, every tag) must work on documents of unknown shape, so they read
each document once with the standard library's expat parser inside Spark's
tasks. Spark partitions the documents across tasks and does all grouping; the
Python side only turns one document into rows.

Paths are element tags from the root joined by ``/`` (prefixes kept), ending in
``@name`` for an attribute or ``#text`` for text. Index paths give, for each
element on the path, its 0-based position among same-tag siblings.
"""

from __future__ import annotations

import json
import xml.parsers.expat
from collections.abc import Iterator

import pandas as pd
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.records import rows_of_documents

LEAF_COLUMNS = "path string, index_path string, value string"

PATH_COLUMNS = "path string, tag string, kind string, n_occurrences bigint, max_siblings int, has_text boolean"

DOTTED_SCHEMA = "doc_id bigint, key string, key_pos int, value string"


class _Element:
    __slots__ = ("tag", "path", "index_path", "counts", "text")

    def __init__(self, tag: str, path: str, index_path: str):
        self.tag = tag
        self.path = path
        self.index_path = index_path
        self.counts: dict[str, int] = {}
        self.text: list[str] = []


def _walk(text: str, on_element, on_attribute, on_end) -> bool:
    """Drive expat over one document; False when it is not well-formed."""
    stack: list[_Element] = []
    p = xml.parsers.expat.ParserCreate()
    p.buffer_text = True

    def start(tag, attrs):
        if stack:
            parent = stack[-1]
            i = parent.counts.get(tag, 0)
            parent.counts[tag] = i + 1
            el = _Element(tag, f"{parent.path}/{tag}", f"{parent.index_path}/{i}")
        else:
            i = 0
            el = _Element(tag, tag, "0")
        on_element(el, i)
        for k, v in attrs.items():
            on_attribute(el, k, v)
        stack.append(el)

    def end(tag):
        on_end(stack.pop())

    def chars(data):
        if stack:
            stack[-1].text.append(data)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    p.ordered_attributes = False
    try:
        p.Parse(text[1:] if text.startswith("\ufeff") else text, True)
    except xml.parsers.expat.ExpatError:
        return False
    return True


def _leaves(text: str) -> list[tuple]:
    rows: list[tuple] = []

    def on_attribute(el, k, v):
        rows.append((f"{el.path}/@{k}", el.index_path, v))

    def on_end(el):
        t = "".join(el.text).strip()
        if t:
            rows.append((f"{el.path}/#text", el.index_path, t))

    return rows if _walk(text, lambda el, i: None, on_attribute, on_end) else []


def _paths(text: str) -> list[tuple]:
    summary: dict[tuple[str, str], list] = {}

    def on_element(el, i):
        s = summary.setdefault((el.path, "element"), [el.tag, 0, 0, False])
        s[1] += 1
        s[2] = max(s[2], i + 1)

    def on_attribute(el, k, v):
        s = summary.setdefault((f"{el.path}/@{k}", "attribute"), [None, 0, None, False])
        s[1] += 1
        if v != "":
            s[3] = True

    def on_end(el):
        if "".join(el.text).strip():
            summary[(el.path, "element")][3] = True

    if not _walk(text, on_element, on_attribute, on_end):
        return []
    return [(path, tag, kind, n, siblings, has_text) for (path, kind), (tag, n, siblings, has_text) in summary.items()]


def leaf_rows(docs: DataFrame) -> DataFrame:
    """One row per leaf (attribute, or element with non-blank text) of each document.

    ``docs`` has ``source``, ``doc_id`` and ``xml``; pass well-formed files.
    """
    return rows_of_documents(docs.select("source", "doc_id", "xml"), LEAF_COLUMNS, _leaves)


def path_summaries(docs: DataFrame) -> DataFrame:
    """Per document and path: occurrences, greatest same-tag sibling count, text seen.

    Summarising inside the task keeps the shuffle small: a document with a
    thousand readings yields a handful of rows, not thousands.
    """
    return rows_of_documents(docs.select("source", "doc_id", "xml"), PATH_COLUMNS, _paths)


# Dotted flattening ---------------------------------------------------------


def document_value(text: str):
    """The document as ``{root_tag: value}`` in the one-or-many view, or None if broken.

    Attributes come first as ``@name`` keys, then children in document order
    (a repeated tag becomes one list at the place of its first occurrence),
    then ``#text`` when the element also has attributes or children.
    """
    stack: list[tuple[str, dict, list, list]] = []
    result: list = []

    def start(tag, attrs):
        stack.append((tag, {"@" + k: v for k, v in attrs.items()}, [], []))

    def end(tag):
        tag, attrs, children, text = stack.pop()
        value: dict = dict(attrs)
        for ctag, cval in children:
            if ctag in value and ctag not in attrs:
                prev = value[ctag]
                if isinstance(prev, _Many):
                    prev.append(cval)
                else:
                    value[ctag] = _Many([prev, cval])
            else:
                value[ctag] = cval
        t = "".join(text).strip()
        if not value:
            out = t if t else None
        else:
            if t:
                value["#text"] = t
            out = {k: (list(v) if isinstance(v, _Many) else v) for k, v in value.items()}
        if stack:
            stack[-1][2].append((tag, out))
        else:
            result.append({tag: out})

    def chars(data):
        if stack:
            stack[-1][3].append(data)

    p = xml.parsers.expat.ParserCreate()
    p.buffer_text = True
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(text[1:] if text.startswith("\ufeff") else text, True)
    except xml.parsers.expat.ExpatError:
        return None
    return result[0] if len(result) == 1 else None


class _Many(list):
    """Marks a list made from repeated sibling tags."""


class KeyCollision(ValueError):
    """Two different paths flatten to the same dotted key."""


def flatten_value(value: dict, sep: str = ".") -> list[tuple[str, object]]:
    """Collapse nested objects into dotted keys, depth first; strings, nulls and lists end a key."""
    out: list[tuple[str, object]] = []
    seen: set[str] = set()

    def walk(prefix: str, obj: dict):
        for k, v in obj.items():
            key = f"{prefix}{sep}{k}" if prefix else k
            if isinstance(v, dict):
                walk(key, v)
            else:
                if key in seen:
                    raise KeyCollision(f"two paths flatten to the key {key!r}")
                seen.add(key)
                out.append((key, v))

    walk("", value)
    return out


def _dotted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"doc_id": [], "key": [], "key_pos": [], "value": []}
        for doc_id, text in zip(pdf["doc_id"], pdf["xml"]):
            value = document_value(text) if text is not None else None
            if value is None:
                continue
            for pos, (key, v) in enumerate(flatten_value(value)):
                out["doc_id"].append(doc_id)
                out["key"].append(key)
                out["key_pos"].append(pos)
                out["value"].append(json.dumps(v, ensure_ascii=False))
        yield pd.DataFrame(out).astype({"key_pos": "int32"})


def dotted_rows(docs: DataFrame) -> DataFrame:
    """One row per dotted key of each document: ``doc_id``, ``key``, ``key_pos``, JSON ``value``.

    Fails the job when two different paths of a document flatten to one key.
    """
    return docs.select("doc_id", "xml").mapInPandas(_dotted, DOTTED_SCHEMA)


def tag_of(path: str):
    """Spark expression: the last step of an element path."""
    return F.regexp_extract(F.col(path), r"([^/]+)$", 1)


# Ship this module's code with the functions, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

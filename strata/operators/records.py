"""Read XML of any shape as whole records: every element directly under a root, with nothing left out.

Typed parsing keeps the fields that a schema names. Landing raw data must keep
the others too, so these readers take each document through expat once, inside
``mapInArrow``. Spark deals the documents out to tasks; Python turns one document
into its records.

A record is a JSON value with string leaves: attributes under ``@`` plus their
name, child elements under their tag (a list when it repeats), and an element's
own text under ``#text`` if it has attributes or children, else in its place.
Text is trimmed at both ends, and text around children is joined in order. An
element without any of these is null. Entities that the document declares itself
are replaced by their text; nothing outside of it is ever read.
"""

from __future__ import annotations

import sys
import xml.parsers.expat
from collections.abc import Iterator
from json.encoder import encode_basestring as quoted
from xml.parsers.expat import errors

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows that are passed on at once.
ROWS = 5_000

RECORD_COLUMNS = "record_pos int, tag_pos int, root_tag string, record_tag string, record string, n_values int"

# Where a complete document ends and the next one of the same file begins.
_NEXT_DOCUMENT = {errors.codes[errors.XML_ERROR_JUNK_AFTER_DOC_ELEMENT], errors.codes[errors.XML_ERROR_MISPLACED_XML_PI]}


class _Element:
    """An element that is still open: its finished members as JSON and the pieces of its text."""

    __slots__ = ("tag", "members", "children", "text", "n_values")

    def __init__(self, tag: str, members: list[str]):
        self.tag = tag
        self.members = members
        self.children: dict[str, list[str]] | None = None
        self.text: list[str] | None = None
        self.n_values = len(members)

    def json(self) -> str:
        members = self.members
        text = "".join(self.text).strip() if self.text else ""
        if self.children:
            # Names of XML hold nothing that JSON escapes.
            members += [f'"{t}":{v[0] if len(v) == 1 else f"[{','.join(v)}]"}' for t, v in self.children.items()]
        if text:
            self.n_values += 1
            if not members:
                return quoted(text)
            members.append(f'"#text":{quoted(text)}')
        return f"{{{','.join(members)}}}" if members else "null"


class _Document:
    """The records of one document, as far as it is well-formed, and the fault that ended it."""

    def __init__(self, content: bytes):
        self.records: list[tuple] = []
        self.root: str | None = None
        self.closed = False
        self.fault: xml.parsers.expat.ExpatError | None = None
        self._open: list[_Element] = []
        self.seen: dict[str, int] = {}
        parser = xml.parsers.expat.ParserCreate("utf-8")
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = self._start, self._end
        parser.CharacterDataHandler = self._characters
        try:
            parser.Parse(content, True)
        except xml.parsers.expat.ExpatError as fault:
            self.fault = fault
            self.fault_at = parser.ErrorByteIndex

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if self.root is None:
            self.root = tag
        self._open.append(_Element(tag, [f'"@{name}":{quoted(value)}' for name, value in attributes.items()]))

    def _characters(self, text: str) -> None:
        element = self._open[-1]
        if element.text is None:
            element.text = [text]
        else:
            element.text.append(text)

    def _end(self, tag: str) -> None:
        element = self._open.pop()
        if not self._open:
            self.closed = True
            return
        value = element.json()
        if len(self._open) == 1:
            at = self.seen[tag] = self.seen.get(tag, -1) + 1
            self.records.append((len(self.records), at, self.root, tag, value, element.n_values))
            return
        parent = self._open[-1]
        if parent.children is None:
            parent.children = {tag: [value]}
        elif tag in parent.children:
            parent.children[tag].append(value)
        else:
            parent.children[tag] = [value]
        parent.n_values += element.n_values


def _content(text: str) -> bytes:
    return text.removeprefix("\ufeff").encode()


_ARROW = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.BooleanType(): pa.bool_(), T.StringType(): pa.string()}


def rows_of_documents(docs: DataFrame, added: str, records_of) -> DataFrame:
    """One row for each tuple that ``records_of`` finds in a document's text, after the document's other columns.

    A task holds the rows of one document and at most ``ROWS`` more, however many
    documents Spark hands over at once.
    """
    at = docs.columns.index("xml")
    schema = T.StructType([*docs.drop("xml").schema.fields, *T.StructType.fromDDL(added).fields])
    new = [(f.name, _ARROW[f.dataType]) for f in T.StructType.fromDDL(added)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [i for i in range(batch.num_columns) if i != at]
            source, rows = [], []

            def passed_on() -> pa.RecordBatch:
                own = [batch.column(i).take(pa.array(source, pa.int64())) for i in kept]
                found = [pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(new)]
                return pa.RecordBatch.from_arrays([*own, *found], names=[*(batch.schema.names[i] for i in kept), *(n for n, _ in new)])

            for i, text in enumerate(batch.column(at)):
                found = records_of(text.as_py() or "")
                source += [i] * len(found)
                rows += found
                if len(rows) >= ROWS:
                    yield passed_on()
                    source, rows = [], []
            yield passed_on()

    return docs.mapInArrow(read, schema)


def whole_records(docs: DataFrame) -> DataFrame:
    """The records of each document in the column ``xml``, which they replace; other columns stay.

    A row has the record's position among all elements under the root
    (``record_pos``) and among those of its tag (``tag_pos``), both from 0,
    ``root_tag`` and ``record_tag`` as written, the ``record`` as JSON, and
    ``n_values``, its attributes and non-blank texts at any depth. A document that
    is not well-formed, null or empty gives one row with its ``error`` and no
    record.
    """

    def read(text: str) -> list[tuple]:
        document = _Document(_content(text))
        if document.fault is None:
            return [(*r, None) for r in document.records]
        return [(None,) * 6 + (str(document.fault),)]

    return rows_of_documents(docs, f"{RECORD_COLUMNS}, error string", read)


def document_summaries(docs: DataFrame) -> DataFrame:
    """For each document in the column ``xml``, which they replace: its ``error`` or ``root_tag``, and ``children``.

    ``children`` counts the elements directly under the root by tag, as a JSON object.
    """

    def read(text: str) -> list[tuple]:
        document = _Document(_content(text))
        if document.fault is not None:
            return [(str(document.fault), None, None)]
        counts = ",".join(f"{quoted(tag)}:{last + 1}" for tag, last in document.seen.items())
        return [(None, document.root, f"{{{counts}}}")]

    return rows_of_documents(docs, "error string, root_tag string, children string", read)


def salvaged_records(docs: DataFrame) -> DataFrame:
    """The whole records that broken documents in the column ``xml`` still hold; well-formed ones give no rows.

    A broken text is read as documents that follow each other (``document_pos``),
    up to the first fault. Records that ended before it are kept as they are; a
    record that is cut off or faulty is not repaired. The other columns are those
    of :func:`whole_records`.
    """

    def read(text: str) -> list[tuple]:
        content, found, position = _content(text), [], 0
        while True:
            document = _Document(content)
            if document.fault is None and not position:
                return []
            found += [(position, *r) for r in document.records]
            follows = document.closed and document.fault is not None and document.fault.code in _NEXT_DOCUMENT
            if not follows or not document.fault_at:
                return found
            content, position = content[document.fault_at :], position + 1

    return rows_of_documents(docs, f"document_pos int, {RECORD_COLUMNS}", read)


# Ship this module's code with the functions, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Whole-document checks and typed parsing of XML text columns.

A landing row holds one XML file as text. ``parse_document`` turns that text
into a struct with a well-formedness verdict, the root tag and the typed root
element, using one call of Spark's built-in ``from_xml`` plus anchored regular
expressions. Nothing leaves the JVM.

How the verdict is reached:

* The XML declaration (and a leading byte order mark) is cut off and the rest
  of the file is wrapped in a synthetic element. ``from_xml`` then parses the
  whole content, so truncation, bad syntax and junk anywhere in the file mark
  the row corrupt. Comments and processing instructions (``<?sml ...?>``,
  ``<?xml:stylesheet ...?>``) are legal inside the wrapper and are ignored.
* The first start tag after leading comments and processing instructions is
  the root; the last tag before trailing ones must close that same root.
* The wrapper's typed content counts the top-level elements: those with the
  expected root name and, through the parser's wildcard column, all others. A
  second root is caught whatever its name.
* A document type declaration is cut off with the XML declaration. Entities that
  it declares are not expanded, so a file that uses them counts as malformed.

Parsing options keep every leaf a string: no type inference, attribute values
exactly as written and element text untrimmed (callers trim).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRAPPER_TAG = "xml_document_wrapper_"

CORRUPT_FIELD = "_corrupt_record"

# Where the parser puts elements that the schema does not name.
OTHER_FIELD = "xs_any"

XML_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "wildcardColName": OTHER_FIELD,
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "false",
}

# A leading byte order mark and the XML declaration (only legal at the very start).
_DECLARATION = r"^\uFEFF?(?:<\?xml\s(?s:.*?)\?>)?"

# White space, comments and processing instructions, taken possessively.
_MISC = r"(?:\s|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)*+"
_MISC_WITH_DOCTYPE = r"(?:\s|<!--(?s:.*?)-->|<\?(?s:.*?)\?>|<!DOCTYPE(?:[^\[>]|\[(?s:.*?)\])*+>)*+"

# Leading misc, kept as a group, and a document type declaration after it.
_DOCTYPE = "^(" + _MISC + r")<!DOCTYPE(?:[^\[\]>\"']|\"[^\"]*\"|'[^']*'|\[(?s:.*?)\](?=\s*>))*+>"

# First start tag of a body, once leading misc is skipped.
_FIRST_TAG = "^" + _MISC + r"<([^\s/>!?]+)"

# First complete start tag of a raw file, after BOM, declaration and misc.
_FIRST_COMPLETE_START_TAG = (
    r"^\uFEFF?" + _MISC_WITH_DOCTYPE + r"<([^\s/>!?]+)(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"
)

# On the reversed body: trailing misc (reversed), then the last tag's inside.
_LAST_TAG_REVERSED = r"^(?:\s|>--(?s:.*?)--!<|>\?(?s:.*?)\?<)*+>([^<]*)<"

# Characters at the end of a file in which its last tag is looked for first.
_END = 200

_BLANK = r"^\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_declaration(xml: Column | str) -> Column:
    """The document text without a leading BOM, XML declaration and document type declaration."""
    body = F.regexp_replace(_c(xml), _DECLARATION, "")
    return F.when(body.contains("<!DOCTYPE"), F.regexp_replace(body, _DOCTYPE, "$1")).otherwise(body)


def first_start_tag(xml: Column | str) -> Column:
    """Name of the first complete element start tag of a file, NULL if none.

    Works on truncated files too, as long as the start tag itself is complete.
    """
    name = F.regexp_extract(_c(xml), _FIRST_COMPLETE_START_TAG, 1)
    return F.when(name != "", name)


def n_items(arr: Column) -> Column:
    """Number of items of an array column, 0 when the array is NULL."""
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))


def is_blank(xml: Column | str) -> Column:
    """True when the text is empty or only white space."""
    return F.coalesce(_c(xml).rlike(_BLANK), F.lit(True))


def wrapped_schema(root_tag: str, root_type: T.DataType) -> T.StructType:
    """Schema of the wrapper: the expected root as a repeatable element, and all other elements."""
    return T.StructType(
        [
            T.StructField(root_tag, T.ArrayType(root_type), True),
            T.StructField(OTHER_FIELD, T.ArrayType(T.StringType()), True),
            T.StructField(CORRUPT_FIELD, T.StringType(), True),
        ]
    )


def _raw_parts(body: Column, blank: Column, root_tag: str, root_type: T.DataType) -> Column:
    """The expensive parts of the verdict on a document without its declaration: one ``from_xml`` and the anchored regexes."""
    # Nearly every last tag is short and near the end; only the others need the whole text turned round.
    near_end = _last_tag(F.right(body, F.lit(_END)))
    parsed = F.from_xml(
        F.concat(F.lit(f"<{WRAPPER_TAG}>"), body, F.lit(f"</{WRAPPER_TAG}>")),
        wrapped_schema(root_tag, root_type),
        XML_OPTIONS,
    )
    return F.struct(
        parsed.alias("p"),
        F.regexp_extract(body, _FIRST_TAG, 1).alias("first"),
        F.when(near_end.rlike(r"^/[^\s/>?-]+$"), near_end).otherwise(_last_tag(body)).alias("last_inside"),
        blank.alias("blank"),
    )


def _last_tag(text: Column) -> Column:
    """The inside of the last tag before trailing comments and processing instructions."""
    return F.reverse(F.regexp_extract(F.reverse(text), _LAST_TAG_REVERSED, 1))


def _verdict(parts: Column, root_tag: str) -> Column:
    """Verdict, reason, root tag and typed root from the parsed parts."""
    parsed, first, last_inside = parts["p"], parts["first"], parts["last_inside"]
    closes_root = F.regexp_replace(last_inside, r"\s+$", "") == F.concat(F.lit("/"), first)
    self_closed_root = last_inside.endswith("/") & (
        F.regexp_extract(last_inside, r"^([^\s/]+)", 1) == first
    )
    n_roots = n_items(parsed[root_tag]) + n_items(parsed[OTHER_FIELD])
    ok = (
        parsed[CORRUPT_FIELD].isNull()
        & (first != "")
        & (closes_root | self_closed_root)
        & (n_roots == 1)
    )
    ok = F.coalesce(ok, F.lit(False))
    reason = F.when(ok, F.lit(None).cast("string")).when(parts["blank"], "empty").otherwise("malformed")
    return F.struct(
        ok.alias("ok"),
        reason.alias("reason"),
        F.when(ok, first).alias("root_tag"),
        F.when(ok & (first == root_tag), parsed[root_tag][0]).alias("root"),
    )


def parse_document(xml: Column | str, root_tag: str, root_type: T.DataType) -> Column:
    """Check and parse one XML document per row, as a single column expression.

    Returns a struct column with fields:

    * ``ok``: the text is a well-formed document with exactly one root element.
    * ``reason``: NULL when ok, ``'empty'`` for empty or blank text, else ``'malformed'``.
    * ``root_tag``: the root element's name when ok.
    * ``root``: the root element typed by ``root_type`` when ok and its name is
      ``root_tag``, else NULL.

    Prefer ``parse_documents`` in pipelines: as a plain expression the
    optimizer may inline the parse into each place that reads a field.
    """
    return _verdict(_raw_parts(strip_declaration(xml), is_blank(xml), root_tag, root_type), root_tag)


def parse_documents(
    df: DataFrame, root_tag: str, root_type: T.DataType, keep: list[str] | tuple[str, ...], xml: str = "xml", name: str = "doc"
) -> DataFrame:
    """``df``'s ``keep`` columns plus the ``parse_document`` struct as ``name``.

    The parse runs inside a one-row generator, which the optimizer treats as a
    barrier: filters on the verdict and reads of parsed fields stay above it,
    so each file is parsed exactly once.
    """
    bodies = df.select(*keep, strip_declaration(xml).alias("_body"), is_blank(xml).alias("_blank"))
    parts = bodies.select(*keep, F.inline(F.array(F.struct(_raw_parts(F.col("_body"), F.col("_blank"), root_tag, root_type).alias("_parts")))))
    return parts.select(*keep, _verdict(F.col("_parts"), root_tag).alias(name))

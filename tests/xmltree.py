"""A small, independent XML reader used as the brute-force check in tests.

It parses one document with the standard library's expat parser and builds a
plain tree, so the Spark jobs can be checked against straightforward Python.
"""

from __future__ import annotations

import xml.parsers.expat
from dataclasses import dataclass, field


@dataclass
class Node:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)
    text_parts: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.text_parts)

    def kids(self, tag: str) -> list:
        return [c for c in self.children if c.tag == tag]


def parse(text: str):
    """The root Node of a well-formed one-root document, else None."""
    if text is None:
        return None
    stack: list[Node] = []
    roots: list[Node] = []
    p = xml.parsers.expat.ParserCreate()

    def start(tag, attrs):
        n = Node(tag, dict(attrs))
        if stack:
            stack[-1].children.append(n)
        else:
            roots.append(n)
        stack.append(n)

    def end(tag):
        stack.pop()

    def chars(data):
        if stack:
            stack[-1].text_parts.append(data)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    p.buffer_text = True
    try:
        p.Parse(text[1:] if text.startswith("\ufeff") else text, True)
    except xml.parsers.expat.ExpatError:
        return None
    if len(roots) != 1:
        return None
    return roots[0]


def value(node: Node):
    """The one-or-many dictionary view of an element."""
    d = {}
    for k, v in node.attrs.items():
        d["@" + k] = v
    groups: dict[str, list] = {}
    for c in node.children:
        groups.setdefault(c.tag, []).append(value(c))
    for k, vs in groups.items():
        d[k] = vs[0] if len(vs) == 1 else vs
    text = node.text.strip()
    if not d:
        return text if text else None
    if text:
        d["#text"] = text
    return d

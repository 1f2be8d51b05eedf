"""The main text of one HTML page, and hashes of its element subtrees."""

from __future__ import annotations

import re
from collections.abc import Set
from html import unescape

import xxhash

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a run of text before and after them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead title tr ul".split()
)
#: Elements that are never part of an article.
NEVER = frozenset(
    "head script style noscript template svg math canvas iframe object nav aside footer form button select textarea "
    "input label menu dialog audio video search".split()
)
#: Words in a class, id or role that mark such elements.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar footer notice notices cookie cookies consent gdpr popup modal comment comments reply "
    "replies disqus share sharing social newsletter subscribe signup login related recommended pagination pager skip "
    "complementary contentinfo search".split()
)
#: Marks of a page's head; inside an article they mark its own title.
HEADS = frozenset("header masthead topbar".split())
#: Elements that can be a site's template as a whole.
CONTAINERS = frozenset("div section ul ol dl table header figure details center".split())
#: Elements whose start ends an open paragraph.
ENDS_P = BLOCKS - {"html", "body", "caption", "tbody", "td", "tfoot", "th", "thead", "tr", "title"}
#: Elements that end an open one of the same kind, and what they never reach beyond.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements that hold paragraphs of their own.
HOLDS_P = frozenset("article div section td th li dd aside blockquote button".split())
#: Marks of an article element that is a reader's comment.
REPLIES = frozenset("comment comments reply replies".split())
PARTS = re.compile(r"[a-z]+")



#: Comments, elements whose content is no markup, declarations, and tags.
TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)"""
    r"""|<(script|style|title|textarea|iframe|noembed|noframes|xmp)\b[^>]*>(?:.*?</\1\s*>|.*)"""
    r"""|<[!?][^>]*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


class Element:
    """One element: what encloses it, what it is, and what it holds."""

    __slots__ = ("parent", "tag", "marked", "by_name", "reply", "inside", "prose", "title", "main", "content", "digest")

    def __init__(self, parent: int, tag: str, marked: bool = False, by_name: bool = False, reply: bool = False, inside: bool = False):
        self.parent, self.tag, self.marked, self.by_name, self.reply, self.inside = parent, tag, marked, by_name, reply, inside
        self.prose, self.title, self.main = tag == "p", tag == "h1", tag in ("article", "main")
        self.content: list[str] = [tag]
        self.digest = 0


class Page:
    """A page as a flat list of elements, parents first, and its pieces of text in order."""

    def __init__(self, html: str):
        self.elements = [Element(0, "")]
        self.open = [0]
        self.pieces: list[tuple[int, str | None]] = []
        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at:
                self._text(html[at : token.start()])
            at = token.end()
            if name := token[3]:
                if token[2]:
                    self._end_tag(name.lower())
                else:
                    self._start_tag(name.lower(), token[4])
        if at < len(html):
            self._text(html[at:])
        while len(self.open) > 1:
            self._end()
        for tag in ("main", "article"):
            self._free(tag)

    def _free(self, tag: str) -> None:
        """Unmark what encloses the longest element of this tag, if only names mark it and less text would stay without it.

        Pages wrap their article in elements named after what stands beside it,
        such as "content-sidebar-wrap". Readers' comments can be articles too, so
        those count only where there is no other.
        """
        if not any(e.tag == tag for e in self.elements):
            return
        lost, named, replies = ([False] * len(self.elements) for _ in range(3))
        for i, e in enumerate(self.elements[1:], 1):
            lost[i] = lost[e.parent] or e.marked and not e.by_name
            named[i] = named[e.parent] or e.marked and e.by_name
            replies[i] = replies[e.parent] or e.reply
        sizes = [0] * len(self.elements)
        for i, text in self.pieces:
            sizes[i] += len("".join(text.split())) if text else 0
        for i in range(len(self.elements) - 1, 0, -1):
            if not self.elements[i].marked:
                sizes[self.elements[i].parent] += sizes[i]
        found = [i for i, e in enumerate(self.elements) if e.tag == tag and not lost[i]]
        longest = max(found, key=lambda i: (not replies[i], sizes[i]), default=0)
        if named[longest] and sizes[longest] > sizes[0]:
            while longest:
                self.elements[longest].marked = False
                longest = self.elements[longest].parent

    def _text(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        self.pieces.append((self.open[-1], text))
        self.elements[self.open[-1]].content.append(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.pieces.append((self.open[-1], None))
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in VOID:
            return
        if tag in ENDS_P:
            self._close({"p"}, HOLDS_P)
        if tag in SIBLINGS:
            self._close(*SIBLINGS[tag])
        names = {w for v in NAMES.findall(attributes) for w in PARTS.findall(v.lower())} if "=" in attributes else frozenset()
        above = self.elements[self.open[-1]]
        by_tag = tag in NEVER or tag == "header" and not above.inside
        by_name = not names.isdisjoint(MARKS) or not above.inside and not names.isdisjoint(HEADS)
        reply = not names.isdisjoint(REPLIES) and tag not in ("html", "body", "main")
        if tag in ("html", "body", "main", "article"):
            by_tag, by_name = reply, False
        self.elements.append(Element(self.open[-1], tag, by_tag or by_name, not by_tag, reply, above.inside or tag == "article"))
        self.open.append(len(self.elements) - 1)

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.pieces.append((self.open[-1], None))
        self._close({tag}, frozenset() if tag in ("article", "main", "body", "html") else {"article"})

    def _close(self, tags: Set[str], stop: Set[str]) -> None:
        """End the innermost open element of these tags, unless one of ``stop`` encloses the place more closely."""
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.elements[self.open[depth]].tag
            if found in tags:
                while len(self.open) > depth:
                    self._end()
                return
            if found in stop:
                return

    def _end(self) -> None:
        element = self.elements[self.open.pop()]
        above = self.elements[self.open[-1]]
        element.digest = xxhash.xxh3_64_intdigest("\x00".join(element.content)) - 2**63
        element.content = []
        above.content.append(str(element.digest))
        above.prose |= element.prose
        above.title |= element.title
        above.main |= element.main

    def subtrees(self) -> list[int]:
        """Hashes of subtrees that may be the site's template: none that holds the article, its title or its prose."""
        dropped, found = [False] * len(self.elements), set()
        for i, e in enumerate(self.elements[1:], 1):
            dropped[i] = dropped[e.parent] or e.marked
            if e.tag in CONTAINERS and not (dropped[i] or e.main or e.title or e.inside and e.prose):
                found.add(e.digest)
        return sorted(found)

    def main_text(self, template: Set[int]) -> str:
        """The article's blocks, or the page's if it marks no article, without subtrees in ``template``."""
        dropped, level = [False] * len(self.elements), [0] * len(self.elements)
        for i, e in enumerate(self.elements[1:], 1):
            dropped[i] = dropped[e.parent] or e.marked or e.digest in template
            level[i] = max(level[e.parent], 2 if e.tag == "article" else 1 if e.tag == "main" else 0)
        wanted = max((n for n, d in zip(level, dropped) if not d), default=0)
        blocks, now = [], []
        for i, text in [*self.pieces, (0, None)]:
            if text is None:
                if block := " ".join("".join(now).split()):
                    blocks.append(block)
                now = []
            elif not dropped[i] and level[i] >= wanted:
                now.append(text)
        return "\n\n".join(blocks)

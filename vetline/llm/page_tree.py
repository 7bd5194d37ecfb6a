"""HTML pages as trees of block elements with their text blocks and numeric features."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

#: Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset(("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr "
                   # Formulas
                   "annotation annotation-xml math menclose merror mfenced mfrac mi mmultiscripts "
                   "mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
                   "msub msubsup msup mtable mtd mtext mtr munder munderover none semantics").split())
#: Elements whose content is not part of a page's readable text.
UNREAD = frozenset("script style noscript template head title svg canvas iframe object select "
                   "textarea button audio video annotation annotation-xml mphantom".split())
#: Elements that can stand in a page's head; any other one ends it, as does text.
IN_HEAD = frozenset("html head base link meta title noscript noframes style script template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the key's kind ends an open one of the same kind, up to these ancestors.
ENDS_PEER = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",),
             "td": ("tr", "table"), "th": ("tr", "table"), "p": ("td", "th", "table")}

#: What words in class, id and role attributes say about an element, and the tags that say it.
ROLES = {
    "main": "article main content post entry story body text prose",
    "menu": "nav navbar menu breadcrumb breadcrumbs navigation toolbar tabs pagination pager",
    "top": "header masthead topbar branding logo",
    "bottom": "footer copyright legal colophon contentinfo",
    "side": "aside sidebar widget widgets rail complementary secondary",
    "notice": "notice cookie cookies consent banner alert gdpr popup modal overlay toast privacy",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense",
    "form": "form login signup subscribe subscription newsletter search register",
    "talk": "comment comments reply replies discussion disqus respond thread feedback",
    "more": "related recommended recommendations share sharing social trending popular tags",
}
_ROLE_OF = {word: i for i, words in enumerate(ROLES.values()) for word in words.split()}
_KINDS = ({"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl", "dt", "dd"},
          {"table", "tr", "td", "th", "tbody", "thead"}, {"blockquote", "pre", "figure"})
_COMMENT_END = re.compile("--!?>")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """A block element: its parent's position, its roles and what it holds itself."""
    tag: str
    parent: int
    depth: int
    roles: np.ndarray
    inputs: int = 0
    links: int = 0  # characters of its own text inside links
    chars: int = 0
    blocks: list[int] = field(default_factory=list)


class PageTree(HTMLParser):
    """Parses a page leniently. `nodes` are its block elements in page order, the first a root
    of its own; `blocks` holds (node, text) with white space collapsed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, 0, np.zeros(len(ROLES), bool))]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("", 0)]  # tag and node of each open element
        self._places: dict[str, list[int]] = {}  # where `_open` holds each tag
        self._unread = 0
        self._text: list[str] = []
        self._link_chars = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            node = self.nodes[self._open[-1][1]]
            node.blocks.append(len(self.blocks))
            node.chars += len(text)
            node.links += min(self._link_chars, len(text))
            self.blocks.append((self._open[-1][1], text))
        self._text, self._link_chars = [], 0

    def _push(self, tag: str, node: int) -> None:
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node))

    def _pop_to(self, tag: str, limits: tuple[str, ...] = ()) -> None:
        """Ends the last open element of this tag and all inside it, unless one of `limits`
        has been opened since."""
        at = self._last(tag)
        if not at or any(self._last(other) > at for other in limits):
            return
        ended = [name for name, _ in self._open[at:]]
        if any(name not in INLINE for name in ended):
            self._end_block()
        for name in ended:
            self._places[name].pop()
            self._unread -= name in UNREAD
        del self._open[at:]

    def _last(self, tag: str) -> int:
        places = self._places.get(tag)
        return places[-1] if places else 0

    def parse_starttag(self, i: int) -> int:
        """Where the tag at `i` ends; without an end on the page it is text."""
        if self.rawdata.find(">", i) >= 0:
            return super().parse_starttag(i)
        self.handle_data("<")
        return i + 1

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Where the comment at `i` ends; an unclosed one takes the rest of the page."""
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Where the section at `i` ends; unknown ones are skipped like comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self._open[-1][0] == "head":
            self._pop_to("head")
        if tag in ("mtr", "mtd"):
            self._text.append(" ")
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            elif tag == "input":
                self.nodes[self._open[-1][1]].inputs += 1
            return
        if tag not in INLINE and tag not in UNREAD:
            if tag == "body":
                self._pop_to("head")
            self._pop_to("p", ENDS_PEER["p"])
            if tag in ENDS_PEER and tag != "p":
                self._pop_to(tag, ENDS_PEER[tag])
            self._end_block()
            parent = self._open[-1][1]
            roles = np.zeros(len(ROLES), bool)
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            words = [*map(str.lower, _WORD.findall(named)), *([tag] if tag != "body" else [])]
            roles[[_ROLE_OF[w] for w in words if w in _ROLE_OF]] = True
            self._push(tag, len(self.nodes))
            self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, roles))
        else:
            self._push(tag, self._open[-1][1])
            self._unread += tag in UNREAD

    def handle_endtag(self, tag: str) -> None:
        self._pop_to(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._pop_to("head")
        if not self._unread:
            self._text.append(data)
            if any(tag == "a" for tag, _ in self._open[-4:]):
                self._link_chars += len(data.strip())

    def features(self) -> np.ndarray:
        """One row per node: its roles and those of its ancestors, its kind, depth and siblings,
        and the density of text, links and inputs in its subtree."""
        nodes, count = self.nodes, len(self.nodes)
        parents = np.array([n.parent for n in nodes])
        own = np.array([n.roles for n in nodes])
        inherited = own.copy()
        totals = np.array([[n.chars, n.links, len(n.blocks), n.inputs, 1] for n in nodes], float)
        before = np.concatenate([[0], np.cumsum(totals[:-1, 0])])
        for i in range(1, count):
            inherited[i] |= inherited[parents[i]]
        for i in range(count - 1, 0, -1):
            totals[parents[i]] += totals[i]
        siblings, same, place = np.zeros(count), np.zeros(count), np.zeros(count)
        seen: dict[object, int] = {}
        for i in range(1, count):
            place[i] = seen.get(parents[i], 0)
            for key in (parents[i], (parents[i], nodes[i].tag)):
                seen[key] = seen.get(key, 0) + 1
        for i in range(1, count):
            siblings[i], same[i] = seen[parents[i]], seen[(parents[i], nodes[i].tag)]
        chars, links, blocks, inputs, tags = totals.T
        page = max(chars[0], 1.0)
        kinds = np.array([[n.tag in kind for kind in _KINDS] for n in nodes])
        return np.column_stack([
            own, inherited, kinds, [n.depth for n in nodes], place, siblings, same / (siblings + 1),
            np.log1p(chars), chars / page, links / np.maximum(chars, 1), np.log1p(chars / tags),
            np.log1p(chars / np.maximum(blocks, 1)), inputs, before / page]).astype(float)

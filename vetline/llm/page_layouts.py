"""Made-up pages in many layouts, with their main text, for training the page model.

Real labelled pages can be used instead or as well: training takes any (html, text) rows.
"""

from __future__ import annotations

import random
from html import escape

_SYLLABLES = "ba do ke li mo nu pa ri so ta ve zi en or ul ash ter ing".split()
_WRAPPERS = ("", "wrap", "container", "row", "page", "col", "inner", "site")


class PageWriter:
    """Writes one page at a time from a random generator."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.main: list[str] = []

    def words(self, least: int, most: int) -> str:
        rng = self.rng
        words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
                 for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice([".", ".", "", "!", "?", ":"])

    def _element(self, tag: str, body: str, name: str = "") -> str:
        attribute = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{body}</{tag}>"

    def _pick(self, *options: tuple[str, str]) -> tuple[str, str]:
        return self.rng.choice(options)

    def links(self, least: int = 3, most: int = 9) -> str:
        items = [f'<a href="/{i}">{escape(self.words(1, 4))}</a>'
                 for i in range(self.rng.randint(least, most))]
        if self.rng.random() < 0.7:
            return "<ul>" + "".join(f"<li>{a}</li>" for a in items) + "</ul>"
        return self.rng.choice([" | ", " ", "<br>"]).join(items)

    def prose(self, most: int = 4) -> str:
        return self.rng.choice(["", "\n"]).join(
            f"<p>{escape(self.words(1, 50))}</p>" if self.rng.random() < 0.7
            else f"<div>{escape(self.words(1, 30))}</div>"
            for _ in range(self.rng.randint(1, most)))

    def extra(self, kind: str) -> str:
        """A part of the page that is not main text."""
        pick = self._pick
        text = escape(self.words(2, 40))
        if kind == "menu":
            return self._element(*self._swap(pick(("nav", ""), ("div", "menu"), ("ul", "navbar"),
                                                  ("div", "breadcrumbs")), self.links()))
        if kind == "top":
            body = f"<h1>{text}</h1>" if self.rng.random() < 0.3 else f"<p>{text}</p>"
            return self._element(*self._swap(pick(("header", ""), ("div", "header"),
                                                  ("div", "site-header masthead")), body))
        if kind == "bottom":
            body = "&copy; " + (text if self.rng.random() < 0.5 else self.prose(2) + self.links())
            return self._element(*self._swap(pick(("footer", ""), ("div", "footer"),
                                                  ("div", "site-footer")), body))
        if kind == "side":
            body = f"<h3>{escape(self.words(1, 3))}</h3>" + self.rng.choice(
                [self.links(), self.prose()])
            return self._element(*self._swap(pick(("aside", ""), ("div", "sidebar"),
                                                  ("div", "widget"), ("aside", "right")), body))
        if kind == "notice":
            return self._element(*self._swap(pick(("div", "cookie-notice"), ("div", "banner"),
                                                  ("section", "alert"), ("div", "consent"),
                                                  ("div", "notice")), self.prose(2)))
        if kind == "advert":
            body = self.rng.choice([text, self.prose(2), f'<a href="/x">{text}</a>'])
            return self._element(*self._swap(pick(("div", "ad"), ("div", "advert"), ("aside", "ads"),
                                                  ("div", "sponsored"), ("p", "promo")), body))
        if kind == "form":
            body = f'<label>{text}</label><input name="q"><input type="submit">' + self.rng.choice(
                ["", self.prose(1)])
            return self._element(*self._swap(pick(("form", ""), ("form", "search"),
                                                  ("div", "newsletter")), body))
        if kind == "talk":
            body = f"<h3>{escape(self.words(1, 3))}</h3>" + "".join(
                self._element(self.rng.choice(["div", "li", "article"]), self.prose(3),
                              self.rng.choice(["comment", "reply", ""]))
                for _ in range(self.rng.randint(1, 6)))
            return self._element(*self._swap(pick(("section", "comments"), ("div", "comments"),
                                                  ("div", "discussion"), ("ol", "comment-list")), body))
        return self._element(*self._swap(pick(("div", "related"), ("div", "share"),
                                              ("section", "recommended")), self.links()))

    @staticmethod
    def _swap(element: tuple[str, str], body: str) -> tuple[str, str, str]:
        return element[0], body, element[1]

    def article(self) -> str:
        """The main text, with some foreign parts inside."""
        rng, parts = self.rng, []

        def keep(text: str) -> str:
            self.main.append(" ".join(text.split()))
            return escape(text)

        title = f"<h1>{keep(self.words(2, 12))}</h1>"
        parts.append(f"<header>{title}</header>" if rng.random() < 0.15 else title)
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            if kind < 0.75:
                text = keep(self.words(1, rng.choice([3, 20, 120])))
                first, _, rest = text.partition(" ")
                link = f'<a href="/y">{first}</a> {rest}' if rng.random() < 0.2 else text
                parts.append(rng.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><em>{}</em></p>", "<div>{}</div>"])
                             .format(link))
            elif kind < 0.82:
                parts.append(f"<h2>{keep(self.words(1, 8))}</h2>")
            elif kind < 0.88:
                items = "".join(f"<li>{keep(self.words(1, 15))}</li>" for _ in range(rng.randint(2, 5)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.92:
                parts.append(f"<blockquote><p>{keep(self.words(5, 40))}</p></blockquote>")
            elif kind < 0.95:
                cells = "".join(f"<td>{keep(self.words(1, 4))}</td>" for _ in range(3))
                parts.append(f"<table><tr>{cells}</tr></table>")
            else:
                parts.append(self.extra(rng.choice(["advert", "more", "form", "side", "notice"])))
        unhelpful = "".join(rng.choices(_SYLLABLES, k=2))
        return self._element(*self._swap(self._pick(
            ("article", ""), ("article", ""), ("article", "post"), ("div", "content"), ("main", ""),
            ("div", "entry-content"), ("section", "story"), ("div", "article-body"), ("div", ""),
            ("div", "post"), ("div", unhelpful), ("section", ""), ("div", unhelpful)), rng.choice(["", "\n"]).join(parts)))

    def page(self) -> tuple[str, str]:
        """(html, main text) of a new page."""
        rng, self.main = self.rng, []
        before = [k for k in ("notice", "top", "menu", "advert", "side", "form") if rng.random() < 0.5]
        after = [k for k in ("more", "talk", "side", "form", "advert", "notice", "bottom")
                 if rng.random() < 0.5]
        middle = self.article()
        if rng.random() < 0.4:  # the article shares a column or a grid with other parts
            beside = [self.extra(k) for k in ("side", "advert", "talk") if rng.random() < 0.5]
            beside.insert(rng.randint(0, len(beside)), middle)
            middle = self._element("div", "".join(beside), rng.choice(["layout", *_WRAPPERS]))
        body = "".join([*map(self.extra, before), middle, *map(self.extra, after)])
        for _ in range(rng.randint(0, 3)):
            body = self._element("div", body, rng.choice(_WRAPPERS))
        return (f"<!DOCTYPE html><html><head><title>{escape(self.words(2, 9))}</title>"
                f"</head><body>{body}</body></html>",
                "\n\n".join(self.main))


def made_up_pages(count: int, seed: int) -> list[tuple[str, str]]:
    """`count` (html, main text) pairs; the same for the same seed."""
    writer = PageWriter(random.Random(seed))
    return [writer.page() for _ in range(count)]

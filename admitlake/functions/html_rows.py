"""Table rows of an HTML page, as plain Python structures.

A small tree builder. Pages of plain markup (tags with quoted attributes, comments,
scripts without ``<``) are split into tags by one pattern; all others are read by the
standard library's ``html.parser``, which gives the same tags but takes longer. An end tag
closes the most recent open element of that name (and everything opened after
it); an end tag with no open element is ignored; unclosed elements close at
their parent's end or at the end of the page. Script and style content and
comments are not markup. For every ``tr`` in document order it yields the
descendant elements with what the record extractor needs:

* ``idx``   position among the row's elements, ``anc`` positions of their ancestors inside the row
* ``tag``, ``cls`` (class list joined by single spaces) and ``href``
* ``text``  text nodes with entities decoded, each stripped, joined without separator
* ``inner`` the raw markup between the tags when the element has no child element, else None
* ``outer`` the raw markup of ``td`` elements, else None
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
# Elements whose content is not markup, or not in every version of the standard parser.
NO_MARKUP = RAW_TEXT | {"title", "textarea", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext"}

# Text and the plain tag, comment or document type after it.
_TOKEN = re.compile(r"""([^<]*)<(?:
    /([a-zA-Z][a-zA-Z0-9]*)>
    |([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\r\f]+[a-zA-Z][-a-zA-Z0-9_:]*(?:="[^"]*")?)*)[ \t\n\r\f]*(/?)>
    |!--(?!-?>)[^-]*(?:-(?!-)[^-]*)*-->
    |![dD][oO][cC][tT][yY][pP][eE][^<>]*>)""", re.VERBOSE)
_ATTRIBUTE = re.compile(r'([a-zA-Z][-a-zA-Z0-9_:]*)(?:="([^"]*)")?')


class _Open:
    __slots__ = ("tag", "slots", "row", "has_child", "start", "inner_start", "texts")

    def __init__(self, tag, start, inner_start):
        self.tag = tag
        self.slots = {}
        self.row = None
        self.has_child = False
        self.start = start
        self.inner_start = inner_start
        self.texts = []


class _Rows:
    """Collects the rows of one page from its tags and texts, given in order with their places."""

    def __init__(self, src: str, detail: bool):
        self.src = src
        self.detail = detail
        self.stack: list[_Open] = []
        self.rows: list[dict] = []
        self.open_rows: list[int] = []
        self.raw_depth = 0

    def start_tag(self, tag, attrs, start, inner_start):
        parent = self.stack[-1] if self.stack else None
        if parent:
            parent.has_child = True
        if tag in RAW_TEXT:
            self.raw_depth += 1
        node = _Open(tag, start, inner_start)
        if self.open_rows:
            if tag == "td":
                for r in self.open_rows:
                    self.rows[r]["n_cells"] += 1
            if self.detail:
                cls = href = None
                for key, value in attrs:
                    if key == "class" and cls is None:
                        cls = " ".join((value or "").split())
                    elif key == "href" and href is None:
                        href = value
                for r in self.open_rows:
                    els = self.rows[r]["els"]
                    above = parent.slots.get(r)
                    anc = [] if above is None else els[above]["anc"] + [above]
                    node.slots[r] = len(els)
                    els.append({"idx": len(els), "tag": tag, "cls": cls or "", "href": href,
                                "text": None, "inner": None, "outer": None, "anc": anc})
        if tag == "tr":
            node.row = len(self.rows)
            self.open_rows.append(node.row)
            self.rows.append({"n_cells": 0, "els": []})
        if tag in VOID:
            self._finish(node, inner_start, inner_start)
        else:
            self.stack.append(node)

    def end_tag(self, tag, start, end):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                break
        else:
            return
        while len(self.stack) > depth:
            self._finish(self.stack.pop(), start, end if len(self.stack) == depth else start)

    def _finish(self, node: _Open, inner_end: int, outer_end: int):
        if node.tag in RAW_TEXT:
            self.raw_depth -= 1
        if node.row is not None:
            self.open_rows.remove(node.row)
        for r, i in node.slots.items():
            el = self.rows[r]["els"][i]
            el["text"] = "".join(node.texts)
            if not node.has_child:
                el["inner"] = self.src[node.inner_start:inner_end]
            if node.tag == "td":
                el["outer"] = self.src[node.start:outer_end]

    def text(self, data):
        if self.raw_depth or not self.open_rows or not self.detail:
            return
        s = data.strip()
        if s:
            for node in self.stack:
                if node.slots:
                    node.texts.append(s)

    def finish(self) -> list[dict]:
        end = len(self.src)
        while self.stack:
            self._finish(self.stack.pop(), end, end)
        return self.rows


class _AnyMarkup(HTMLParser):
    """Hands the tags and texts of any page to ``_Rows``."""

    def __init__(self, found: _Rows):
        super().__init__(convert_charrefs=True)
        self.found = found
        self.handle_data = found.text
        self.line_starts = [0] + [m.end() for m in re.finditer("\n", found.src)]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        self.found.start_tag(tag, attrs, start, start + len(self.get_starttag_text() or ""))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            end = self._offset() + len(self.get_starttag_text() or "")
            self.found.end_tag(tag, end, end)

    def handle_endtag(self, tag):
        start = self._offset()
        end = self.found.src.find(">", start)
        self.found.end_tag(tag, start, len(self.found.src) if end < 0 else end + 1)


def _plain_rows(html: str, detail: bool) -> list[dict] | None:
    """The rows of a page of plain markup, None for any other page."""
    found = _Rows(html, detail)
    at, unread = 0, None
    while token := _TOKEN.match(html, at):
        text, closed, opened, attrs, empty = token.groups()
        if unread and closed != unread and (closed or "").lower() != unread:
            return None
        unread = None
        if detail and text and found.open_rows:
            found.text(unescape(text) if "&" in text else text)
        start, at = at + len(text), token.end()
        if closed:
            found.end_tag(closed.lower(), start, at)
        elif opened:
            tag = opened.lower()
            if tag in NO_MARKUP:
                if empty:
                    return None
                unread = tag
            named = []
            if attrs and detail and found.open_rows:
                named = [(key.lower(), unescape(value) if value else value) for key, value in
                         (m.groups() for m in _ATTRIBUTE.finditer(attrs))]
            found.start_tag(tag, named, start, at)
            if empty and tag not in VOID:
                found.end_tag(tag, at, at)
    if unread or html.find("<", at) >= 0:
        return None
    found.text(unescape(html[at:]))
    return found.finish()


def table_rows(html: str | None, detail: bool = True) -> list[dict]:
    """Rows of ``html`` in document order: ``{"n_cells": int, "els": [element, ...]}``."""
    if not html:
        return []
    rows = _plain_rows(html, detail)
    if rows is None:
        found = _Rows(html, detail)
        parser = _AnyMarkup(found)
        parser.feed(html)
        parser.close()
        rows = found.finish()
    return rows

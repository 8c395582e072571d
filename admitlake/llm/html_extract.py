"""Main text of web pages by wrappers inferred from the pages of the same host.

A page is read as a stream of text slots, each named by the elements around it. The
streams of a host's pages are aligned one after the other into a wrapper, a regular
expression without unions: a slot missing on some page becomes optional, one that
follows itself becomes repeated, and one whose text differs becomes variable. The
wrapper then tells which slots hold the article and which belong to the template.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import bounded_broadcast
from ..session import materialize, ship_package
from .url_filter import url_host

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3"}
# Elements that only lay out a page and may lie around an article.
LAYOUT = set("body center div form html section table tbody td tr".split())
# Elements and class names that hold something else than the article, unless the article is inside.
TEMPLATE_ELEMENTS = set("aside button dialog footer form head iframe menu nav select".split())
TEMPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|modal|nav\w*|newsletter|notices?"
    r"|popup|promo\w*|related|replies|reply|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?)(?:$|[\s_-])", re.I)
# Share of a container's text that must be in one part of it for the rest to be left out.
MOST = 0.8


def text_slots(html: str) -> list[tuple[str, str]]:
    """The page's texts in order, each with the path of the elements around it.

    Elements that look like a part of the template have a ``!`` after their name.
    """
    slots: list[list] = []
    stack: list[tuple[str, str]] = []  # element, path up to it
    fresh = True  # whether the next text starts a new slot
    for token in _TOKEN.finditer(html):
        name = token[3]
        if name is None:
            text = token[0]
            if text[0] == "<" and len(text) > 1:
                continue
            path = stack[-1][1] if stack else ""
            if fresh or slots[-1][0] != path:
                slots.append([path, text])
            else:
                slots[-1][1] += text
            fresh = False
            continue
        name = name.lower()
        if name in INLINE:
            continue
        fresh = True
        if token[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
        elif name not in EMPTY:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == name:
                stack.pop()
            above = stack[-1][1] if stack else ""
            names = " ".join(filter(None, (x for m in _NAMES.findall(token[4]) for x in m)))
            aside = name in TEMPLATE_ELEMENTS or TEMPLATE_NAMES.search(names) or name == "header" and not article_around(above)
            stack.append((name, f"{above}/{name}{'!' if aside else ''}"))
    return [(path, text) for path, text in ((p, " ".join(unescape(t).split())) for p, t in slots) if text]


def article_around(path: str) -> str | None:
    """The outermost article element on a path, given as the path up to it."""
    elements = path.split("/")
    at = next((i for i, element in enumerate(elements) if element.rstrip("!") in ARTICLE), None)
    return None if at is None else "/".join(elements[:at + 1])


def page_wrapper(slots: list[tuple[str, str]]) -> list[list]:
    """A wrapper of one page: path, optional, repeated, text hash or null if variable, characters, pages."""
    wrapper: list[list] = []
    for path, text in slots:
        if wrapper and wrapper[-1][0] == path:
            wrapper[-1][2:5] = [True, None, wrapper[-1][4] + len(text)]
        else:
            wrapper.append([path, False, False, crc32(text.encode("utf-8", "replace")), len(text), 1])
    return wrapper


def align(a: list[list], b: list[list]) -> list[list]:
    """The wrapper that matches whatever either of two wrappers does."""
    merged: list[list] = []
    matcher = SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False)
    for kind, a0, a1, b0, b1 in matcher.get_opcodes():
        if kind == "equal":
            merged += [[x[0], x[1] or y[1], x[2] or y[2], x[3] if x[3] == y[3] else None, x[4] + y[4], x[5] + y[5]]
                       for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            merged += [[x[0], True, *x[2:]] for x in (*a[a0:a1], *b[b0:b1])]
    folded: list[list] = []
    for item in merged:
        if folded and folded[-1][0] == item[0]:  # the same slot again: a repeated group
            last = folded[-1]
            folded[-1] = [last[0], last[1] and item[1], True, None, last[4] + item[4], max(last[5], item[5])]
        else:
            folded.append(item)
    return folded


def is_inside(path: str, container: str) -> bool:
    """Whether a slot belongs to a container, with no template element between them."""
    return f"{path}/".startswith(f"{container}/") and "!" not in path[len(container):]


def article_paths(wrapper: list[list]) -> list[str]:
    """The slots that hold the article.

    The wrapper tells them from the template: a text that stays the same while others change
    is not part of an article. What looks like a template element counts only inside the
    article's container, so no name of an element around an article removes it.
    """
    changes = any(x[3] is None for x in wrapper)
    size: dict[str, int] = {}
    for path, _, _, constant, characters, pages in wrapper:
        if constant is None or pages == 1 or not changes:
            size[path] = size.get(path, 0) + characters

    def text_in(container: str) -> int:
        return sum(n for path, n in size.items() if is_inside(path, container))

    articles = {article: text_in(article) for article in {article_around(x[0]) for x in wrapper} - {None}}
    if any(articles.values()):
        # Readers' comments may be articles too, but they lie within more template elements.
        large = [article for article, n in articles.items() if n * 10 >= max(articles.values())]
        around = min(article.count("!") for article in large)
        return sorted({x[0] for x in wrapper for article in articles if article.count("!") == around and is_inside(x[0], article)})

    # Without article elements go from the whole page to the part with most of the text that
    # changes, but never past a headline.
    container = ""
    while True:
        parts = {"/".join(path.split("/")[:container.count("/") + 2]) for path in size if path.startswith(f"{container}/")}
        found = {part: text_in(part) for part in parts}
        plain = {part: n for part, n in found.items() if n and not part.endswith("!")}
        # Template elements are looked into only where there is nothing else.
        found = plain or {part: n for part, n in found.items() if n}
        best = max(sorted(found), key=found.get, default=None)
        names = {part.rpartition("/")[2].rstrip("!") for part in found if part != best}
        if (best is None or best.rpartition("/")[2].rstrip("!") not in LAYOUT or names & HEADINGS
                or found[best] < MOST * sum(found.values())):
            return sorted(path for path in size if is_inside(path, container))
        container = best


def _merge(column: pa.ChunkedArray) -> str:
    merged: list[list] = []
    for text in column:
        merged = align(merged, json.loads(text.as_py())) if merged else json.loads(text.as_py())
    return json.dumps(merged)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of ``pages`` (host, html), as JSON: (host, wrapper).

    Each task aligns the pages it reads, so a host with many pages sends one partial
    wrapper per batch; these are aligned in groups first and then per host.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            found: dict[str, list] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = page_wrapper(text_slots(html or ""))
                found[host] = align(found[host], page) if host in found else page
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(map(json.dumps, found.values())), pa.string())],
                                             ["host", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"host": table["host"][:1], "wrapper": pa.array([_merge(table["wrapper"])])})

    parts = pages.select("host", "html").mapInArrow(partial, "host string, wrapper string")
    parts = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(64))).groupBy("host", "part").applyInArrow(merge, "host string, wrapper string")
    return parts.groupBy("host").applyInArrow(merge, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) with its main text.

    White space within a text becomes one space, and so does every boundary between
    blocks. A page without an article and a null html have an empty text. Pages with a
    null url are taken as one host.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), "html")

    @F.arrow_udf("array<string>")
    def chosen(wrappers: pa.Array) -> pa.Array:
        return pa.array([article_paths(json.loads(wrapper.as_py())) for wrapper in wrappers], pa.list_(pa.string()))

    articles = materialize(infer_wrappers(pages).select("host", chosen("wrapper").alias("article")), "articles")

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, articles: pa.Array) -> pa.Array:
        texts = []
        for html, paths in zip(htmls, articles):
            paths, slots = set(paths.as_py()), text_slots(html.as_py() or "")
            own = paths if any(path in paths for path, _ in slots) else set(article_paths(page_wrapper(slots)))
            texts.append(" ".join(text for path, text in slots if path in own))
        return pa.array(texts, pa.string())

    return (pages.join(bounded_broadcast(articles), "host")
            .select("page_id", "url", extract("html", "article").alias("text")))

"""Parser-grade HTML extraction and URL resolution.

Spark has no HTML parser or RFC 3986 resolver, so these two steps run in Python, together,
in one pass per page: the standard library's ``html.parser`` for the page and
``urllib.parse`` for its links. They are small per-row helpers; filtering, ranking, joins
and assembly stay in native Spark.

``page_parts`` returns, per page:

* ``raw_text``: the page's text nodes joined with one space, after removing comments and
  whole ``script``, ``style``, ``nav``, ``footer`` and ``iframe`` elements (nested ones
  included). Entities are decoded and the title is kept. Whitespace normalization is a
  native expression applied afterwards (``functions.text.normalize_whitespace``).
* ``links``: every ``a`` element with an ``href`` outside the removed elements, in document
  order, with the decoded ``href``, the raw concatenation of the anchor's text nodes, and
  the target resolved against the page's own URL (with its authority and path).

Elements nest as written: an end tag closes the most recent open element of that name and
everything opened inside it; an end tag with no open element of its name is ignored.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin, urlparse

import pyarrow as pa
from pyspark.sql import types as T

REMOVED_TAGS = frozenset({"script", "style", "nav", "footer", "iframe"})

# Elements that never have content, so they are never left open.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
})

LINK_FIELDS = ("href", "anchor", "target", "authority", "path")
#: Spark's and Arrow's types of what ``page_parts`` returns.
PAGE_PARTS = {
    "raw_text": (T.StringType(), pa.string()),
    "links": (T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in LINK_FIELDS])),
              pa.list_(pa.struct([(f, pa.string()) for f in LINK_FIELDS]))),
}


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int | None]] = []
        self.removed = 0
        self.nodes: list[str] = []
        self.pending: list[str] = []
        self.links: list[list] = []
        self.open_links: list[int] = []

    def _flush(self) -> None:
        if not self.pending:
            return
        node = "".join(self.pending)
        self.pending = []
        self.nodes.append(node)
        for i in self.open_links:
            self.links[i][1].append(node)

    def handle_data(self, data: str) -> None:
        if not self.removed:
            self.pending.append(data)

    def _start(self, tag: str, attrs) -> None:
        self._flush()
        hidden = self.removed > 0 or tag in REMOVED_TAGS
        link = None
        if tag == "a" and not hidden:
            href = None
            for name, value in attrs:
                if name == "href":
                    href = "" if value is None else value
            if href is not None:
                link = len(self.links)
                self.links.append([href, []])
        if tag in VOID_TAGS:
            return
        self.open.append((tag, tag in REMOVED_TAGS, link))
        if tag in REMOVED_TAGS:
            self.removed += 1
        if link is not None:
            self.open_links.append(link)

    def handle_starttag(self, tag, attrs) -> None:
        self._start(tag, attrs)

    def handle_startendtag(self, tag, attrs) -> None:
        self._start(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag) -> None:
        self._flush()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                break
        else:
            return
        while len(self.open) > depth:
            _, was_removed, link = self.open.pop()
            if was_removed:
                self.removed -= 1
            if link is not None:
                self.open_links.remove(link)

    def handle_comment(self, data) -> None:
        self._flush()

    def handle_decl(self, decl) -> None:
        self._flush()

    def handle_pi(self, data) -> None:
        self._flush()

    def unknown_decl(self, data) -> None:
        self._flush()
        if data.startswith("CDATA[") and not self.removed:
            self.pending.append(data[len("CDATA["):])
            self._flush()


def parse_page(html: str | None, base: str | None = None) -> dict | None:
    """Text nodes and links of one page (see module docstring).

    With ``base`` (the URL the page was fetched from), each link also carries its target
    resolved against it, with authority and path (all None when it cannot be parsed).
    """
    if html is None:
        return None
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser._flush()
    links = []
    for href, parts in parser.links:
        link = {"href": href, "anchor": "".join(parts),
                "target": None, "authority": None, "path": None}
        resolved = resolve_link(base, href)
        if resolved:
            link.update(resolved)
        links.append(link)
    return {"raw_text": " ".join(parser.nodes), "links": links}


def resolve_link(base: str | None, href: str | None) -> dict | None:
    """``href`` resolved against ``base``, with its authority and path; None if unparsable."""
    if base is None or href is None:
        return None
    try:
        urlparse(href)
        target = urljoin(base, href)
        parts = urlparse(target)
    except ValueError:
        return None
    return {"target": target, "authority": parts.netloc, "path": parts.path}


def page_parts(url: str | None, html: str | None) -> tuple[str | None, list[dict] | None]:
    """``raw_text`` and ``links`` of the page fetched from ``url``."""
    parts = parse_page(html, url)
    return (parts["raw_text"], parts["links"]) if parts else (None, None)

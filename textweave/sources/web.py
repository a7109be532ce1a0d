"""Stored web pages to a node table.

``html_nodes`` parses each page once, in Arrow batches on the executors, with the
standard library's ``html.parser``, and emits one row per element and per text
node.  Everything after it (selectors, records, tables, links) is joins and
aggregates on that table, in ``textweave.operators.html``.

Node table columns:

- ``page_id``, ``node_id`` (pre-order, 0-based within the page), ``parent_id``
  (NULL for top-level nodes), ``end_id`` (last descendant, itself when a leaf),
  ``depth``, ``sibling_no`` (position among the parent's children), ``path``
  (ancestor ids from the top), ``tag`` (lower case; ``#text`` for text nodes),
  ``attrs`` (map of attributes), ``classes`` (the class list), ``text`` (a text
  node's own text; for an element, the text of its descendants in document order,
  with script and style content left out).

Parsing rules for broken markup: void elements (``br``, ``img``, ...) never have
children; an end tag closes the nearest open element of that name and everything
opened after it, and is ignored when no such element is open; a new ``p``, ``li``,
``tr``, ``td``/``th``, ``option`` or block element closes an open ``p`` (or the
previous item, row or cell) as browsers do.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.session import ship_with_tasks

NODE_SCHEMA = ("page_id bigint, node_id int, parent_id int, end_id int, depth int, sibling_no int, "
               "path array<int>, tag string, attrs map<string,string>, classes array<string>, text string")
NODE_TYPES = pa.schema({
    "page_id": pa.int64(), "node_id": pa.int32(), "parent_id": pa.int32(), "end_id": pa.int32(), "depth": pa.int32(),
    "sibling_no": pa.int32(), "path": pa.list_(pa.int32()), "tag": pa.string(), "attrs": pa.map_(pa.string(), pa.string()),
    "classes": pa.list_(pa.string()), "text": pa.string()})
#: Rows and characters of text that a task gathers before it passes nodes on.
NODE_BATCH, TEXT_BATCH = 2000, 1 << 22

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# Start tags that close an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form",
            "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre",
            "section", "table", "ul"}
# A start tag that implicitly ends the open element of the same family.
SAME_FAMILY = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
               "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
# Elements that stop the search for an implied close.
SCOPE = {"table", "ul", "ol", "dl", "select", "html", "body"}
RAW_TEXT = {"script", "style"}


class _NodeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows = []          # [node_id, parent, end, depth, sibling, path, tag, attrs, classes, text]
        self.stack = []         # open element rows
        self.child_count = {}   # node_id -> children so far (-1 for the top level)
        self.chunks = {}        # node_id -> text pieces of open elements

    def _new(self, tag, attrs, text=None):
        parent = self.stack[-1] if self.stack else None
        pid = parent[0] if parent else -1
        sib = self.child_count.get(pid, 0)
        self.child_count[pid] = sib + 1
        node_id = len(self.rows)
        path = (parent[5] + [parent[0]]) if parent else []
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = v if v is not None else ""
        classes = amap.get("class", "").split() if "class" in amap else []
        row = [node_id, parent[0] if parent else None, node_id, len(self.stack), sib, path, tag, amap, classes, text]
        self.rows.append(row)
        return row

    def _close_to(self, index):
        while len(self.stack) > index:
            row = self.stack.pop()
            row[2] = len(self.rows) - 1
            row[9] = "".join(self.chunks.pop(row[0], []))

    def _implied_close(self, tag):
        if tag in CLOSES_P or tag in SAME_FAMILY:
            family = SAME_FAMILY.get(tag, set())
            outermost = None
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][6]
                if t in family or (tag in CLOSES_P and t == "p"):
                    outermost = i
                elif t in SCOPE:
                    break
            if outermost is not None:
                self._close_to(outermost)

    def handle_starttag(self, tag, attrs):
        self._implied_close(tag)
        row = self._new(tag, attrs)
        if tag not in VOID:
            self.stack.append(row)
            self.chunks[row[0]] = []

    def handle_startendtag(self, tag, attrs):
        self._implied_close(tag)
        self._new(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][6] == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        if not data:
            return
        self._new("#text", [], data)
        if any(r[6] in RAW_TEXT for r in self.stack):
            return
        for r in self.stack:
            self.chunks[r[0]].append(data)

    def finish(self):
        self.close()
        self._close_to(0)
        return self.rows


def parse_html(html: str):
    """Node rows of one page (see the module docstring)."""
    b = _NodeBuilder()
    b.feed(html or "")
    return b.finish()


def node_batches(batches: Iterator[pa.RecordBatch], max_rows: int = NODE_BATCH, max_chars: int = TEXT_BATCH) -> Iterator[pa.RecordBatch]:
    """Node rows of pages given as (page_id, html).  Pages are taken one at a time, and nodes leave in
    batches of about ``max_rows`` rows and ``max_chars`` characters, however many pages come at once."""
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), NODE_TYPES.types)], schema=NODE_TYPES)

    rows, chars = [], 0
    for batch in batches:
        for pid, html in zip(batch.column(0), batch.column(1)):
            page = pid.as_py()
            for r in parse_html(html.as_py()):
                rows.append((page, *r[:7], list(r[7].items()), *r[8:]))
                chars += len(r[9] or "")
                if len(rows) >= max_rows or chars >= max_chars:
                    yield packed(rows)
                    rows, chars = [], 0
    if rows:
        yield packed(rows)


def html_nodes(pages: DataFrame) -> DataFrame:
    """The node table of every page in ``pages`` (columns page_id, html).  Only the
    two columns cross into Python, so filters and projections above stay in Spark."""
    ship_with_tasks()
    return pages.select("page_id", "html").mapInArrow(node_batches, NODE_SCHEMA)


def ok_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches: status 200 with HTML."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def latest_per_url(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of each URL (larger page_id on a tie)."""
    best = ok_pages(pages).groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("b"))
    return best.select("url", "b.page_id", "b.fetched_at", "b.html")

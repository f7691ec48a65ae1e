"""A forgiving HTML tree for pages whose markup the regular expressions cannot read.

Broken or nested markup (tables inside cells, cells or rows left open) and
tables whose header sections and spanning cells must be laid out as a grid
need a real tree. This module builds one with the standard library's
`html.parser`, closing open cells and rows the way browsers do, and lays
tables out into grids. It works on one page at a time and is called from
Arrow-batched pandas UDFs, so Spark still partitions the pages.
"""

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "source", "track", "wbr"}
CELLS = {"td", "th"}
SECTIONS = {"thead", "tbody", "tfoot"}


class Node:
    __slots__ = ("tag", "attrs", "parent", "children")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, dict(attrs), parent
        self.children = []

    def text(self):
        """All text below this node in document order (iterative: no depth limit)."""
        out, stack = [], [iter(self.children)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, str):
                    out.append(c)
                else:
                    stack.append(iter(c.children))
                    break
            else:
                stack.pop()
        return "".join(out)

    def find_all(self, tag, inside_tables=True):
        """Descendants named `tag` in document order (iterative: no depth limit)."""
        stack = [iter(self.children)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, Node):
                    if c.tag == tag:
                        yield c
                    if inside_tables or c.tag != "table":
                        stack.append(iter(c.children))
                        break
            else:
                stack.pop()

    def classes(self):
        return (self.attrs.get("class") or "").split()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root

    def _close(self, tags, stop):
        n = self.cur
        while n is not self.root and n.tag not in stop:
            if n.tag in tags:
                self.cur = n.parent
                return
            n = n.parent

    def handle_starttag(self, tag, attrs):
        if tag in CELLS:
            self._close(CELLS, stop={"tr", "table"})
        elif tag == "tr":
            self._close({"tr"}, stop={"table"})
        elif tag in SECTIONS:
            self._close(SECTIONS, stop={"table"})
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root:
            if n.tag == tag:
                self.cur = n.parent
                return
            if n.tag == "table" and tag != "table":
                return
            n = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(text):
    b = _Builder()
    b.feed(text or "")
    b.close()
    return b.root


def _span(node, name):
    """The columns or rows a cell spans, within the limits that HTML sets."""
    try:
        return min(max(1, int(node.attrs.get(name) or 1)), 1000 if name == "colspan" else 65534)
    except ValueError:
        return 1


def table_rows(table):
    """Rows of one table (not of tables nested in it) with their section."""
    for c in table.children:
        if not isinstance(c, Node):
            continue
        if c.tag == "tr":
            yield "tbody", c
        elif c.tag in SECTIONS:
            for r in c.children:
                if isinstance(r, Node) and r.tag == "tr":
                    yield c.tag, r


def grid(table):
    """The table laid out as a grid: spanning cells repeat into every slot they cover.

    Returns (is_header, cells) per row; a row is a header row when it sits in
    <thead> or, before the first body row, holds only <th> cells.
    """
    pending = {}
    out = []
    body_seen = False
    for section, tr in table_rows(table):
        cells = [c for c in tr.children if isinstance(c, Node) and c.tag in CELLS]
        row, col = [], 0
        for cell in cells:
            while col in pending:
                text, left = pending[col]
                row.append(text)
                if left > 1:
                    pending[col] = (text, left - 1)
                else:
                    del pending[col]
                col += 1
            text = cell.text().strip()
            for _ in range(_span(cell, "colspan")):
                row.append(text)
                if _span(cell, "rowspan") > 1:
                    pending[col] = (text, _span(cell, "rowspan") - 1)
                col += 1
        while col in pending:
            text, left = pending[col]
            row.append(text)
            if left > 1:
                pending[col] = (text, left - 1)
            else:
                del pending[col]
            col += 1
        all_th = bool(cells) and all(c.tag == "th" for c in cells)
        header = section == "thead" or (all_th and not body_seen)
        if not header:
            body_seen = True
        out.append((header, row))
    return out


def page_grids(text):
    """Every table of a page in document order, each as its grid."""
    return [grid(t) for t in parse(text).find_all("table")]


def block_rows(text):
    """(value_cells, has_font, net_text, row_text, anchor_text) of every 12bk row."""
    out = []
    for tr in parse(text).find_all("tr"):
        if "12bk" not in tr.classes():
            continue
        tds = [c for c in tr.find_all("td", inside_tables=False)]
        values = [td for td in tds if td.attrs.get("align") == "right" and "nowrap" in td.attrs]
        net = next((font.text() for td in values[12:13] for font in td.find_all("font")), None)
        anchor = None
        tits = [td for td in tds if "left_tit" in td.classes() and td.attrs.get("rowspan") == "3"]
        if tits:
            divs = [d for d in tits[0].find_all("div") if d.attrs.get("align") == "center"]
            if divs:
                anchor = divs[0].text().strip()
        out.append((len(values), net is not None, net, tr.text(), anchor))
    return out


def shipped(fn):
    """`fn` marked to travel by value with the UDFs that call it.

    The Python workers then need only the standard library, not this
    package, to run the tree builder.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return fn

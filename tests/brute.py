"""Plain-Python statements of the page rules, for checking the Spark jobs.

Each function handles one decoded page with the standard library only
(`html.parser` for markup, `csv` for comma splitting), written from the
rules as stated rather than from the Spark code, so that the two can be
compared row by row.
"""

import csv
import datetime as dt
import re
from html.parser import HTMLParser

LINE_BREAK = re.compile("\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]")
DATE_TOKEN = re.compile(r"20[0-9]{2}/[0-9]{1,2}/[0-9]{1,2}")
VOID = {"br", "meta", "img", "input", "hr", "link", "col", "area", "base", "wbr"}


def decode(body: bytes):
    try:
        return "utf-8", body.decode("utf-8")
    except UnicodeDecodeError:
        return "big5", body.decode("big5", errors="replace")


def page_format(text: str) -> str:
    opening = re.match(r"\s*(.{0,4096})", text, re.S)[1]
    return "html" if re.match(r"<|.*<table", opening, re.S | re.I) else "delimited"


def clean_lines(text: str):
    lines = LINE_BREAK.split(text.lstrip("\ufeff"))
    return [s.strip() for s in lines if s.strip()]


def token(line: str) -> str:
    parts = line.split(",")[0].split()
    return parts[0] if parts else ""


def is_date(tok) -> bool:
    return tok is not None and DATE_TOKEN.fullmatch(tok) is not None


def first_data_line(lines):
    for i, line in enumerate(lines):
        if is_date(token(line)):
            return i
    return None


def split_fields(line: str, sep: str):
    if sep == "comma":
        return next(csv.reader([line]))
    return line.split()


# ------------------------------------------------------------------ markup

class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, dict(attrs), parent
        self.children = []

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def find_all(self, tag):
        for c in self.children:
            if isinstance(c, Node):
                if c.tag == tag:
                    yield c
                yield from c.find_all(tag)

    def classes(self):
        return (self.attrs.get("class") or "").split()


class Tree(HTMLParser):
    """A forgiving tree builder: cells and rows close the open cell or row."""

    def __init__(self, text):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root
        self.feed(text)
        self.close()

    def _close_to(self, tags, stop=("table",)):
        n = self.cur
        while n is not self.root and n.tag not in stop:
            if n.tag in tags:
                self.cur = n.parent
                return
            n = n.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_to({"td", "th"}, stop=("tr", "table"))
        if tag == "tr":
            self._close_to({"tr"})
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root:
            if n.tag == tag:
                self.cur = n.parent
                return
            n = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def html_tables(text):
    """Every table as a list of (is_header, cells) rows (rows of nested tables skipped)."""
    tables = []
    for t in Tree(text).root.find_all("table"):
        rows = []
        for tr in _own(t, "tr"):
            cells = [c for c in tr.children if isinstance(c, Node) and c.tag in ("td", "th")]
            rows.append((bool(cells) and all(c.tag == "th" for c in cells),
                         [c.text().strip() for c in cells]))
        tables.append(rows)
    return tables


def _own(node, tag):
    """Descendants with `tag` that do not sit inside a nested table."""
    for c in node.children:
        if isinstance(c, Node):
            if c.tag == tag:
                yield c
            elif c.tag != "table":
                yield from _own(c, tag)


def pick_table(tables):
    for idx, rows in enumerate(tables):
        k = 0
        while k < len(rows) and rows[k][0]:
            k += 1
        rem = rows[k:]
        if not rem:
            continue
        c0 = rem[0][1][0] if rem[0][1] else None
        if is_date(c0):
            data = rem
        elif c0 == "日期" and len(rem) > 1 and rem[1][1] and is_date(rem[1][1][0]):
            data = rem[1:]
        else:
            continue
        if max(len(r[1]) for r in data) == 7:
            return idx, [r[1] for r in data]
    return None, None


# ------------------------------------------------------------------ typing

def typed_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", v.strip()):
        return None
    y, m, d = (int(x) for x in v.strip().split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def typed_count(v):
    """(ok, value)."""
    if v is None or v.strip() == "":
        return True, None
    s = v.strip().replace(",", "")
    if re.fullmatch(r"-?[0-9]+", s) and -2**63 <= int(s) < 2**63:
        return True, int(s)
    return False, None


def typed_ratio(v):
    if v is None or v.strip() == "":
        return True, None
    s = v.strip().replace(",", "")
    if re.fullmatch(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return True, float(s)
    return False, None


def put_call_page(text):
    """(reason before freshness, typed rows) of one put/call page."""
    if page_format(text) == "html":
        _, data = pick_table(html_tables(text))
        if data is None:
            return "no_table", []
        text_rows = [(r + [None] * 7)[:7] for r in data]
    else:
        lines = clean_lines(text)
        first = first_data_line(lines)
        if first is None:
            return "no_date_row", []
        sep = "comma" if "," in lines[first] else "whitespace"
        fields = [split_fields(x, sep) for x in lines[first:]]
        if len(fields[0]) != 7 or max(len(f) for f in fields) > 7:
            return "bad_width", []
        text_rows = [(f + [None] * 7)[:7] for f in fields]
    rows = []
    for r in text_rows:
        d = typed_date(r[0])
        oks = [typed_count(r[i]) for i in (1, 2, 4, 5)]
        rats = [typed_ratio(r[i]) for i in (3, 6)]
        if d is None or not all(o for o, _ in oks + rats):
            return "bad_value", []
        rows.append((d, oks[0][1], oks[1][1], rats[0][1], oks[2][1], oks[3][1], rats[1][1]))
    return None, rows


# --------------------------------------------------------------- positions

def lenient(t):
    if t is None:
        return 0
    kept = "".join(str(int(ch)) if ch.isdecimal() else ch for ch in t if ch.isdecimal() or ch == "-")
    if kept == "":
        return 0
    if re.fullmatch(r"-?[0-9]+", kept) and -2**63 <= int(kept) < 2**63:
        return int(kept)
    return None


def block_rows(text):
    """(value_cells, net_text, row_text, anchor) of every 12bk row in order."""
    out = []
    for tr in Tree(text).root.find_all("tr"):
        if "12bk" not in tr.classes():
            continue
        tds = list(tr.find_all("td"))
        values = [td for td in tds if td.attrs.get("align") == "right" and "nowrap" in td.attrs]
        net = next((font.text() for td in values[12:13] for font in td.find_all("font")), None)
        anchor = None
        tits = [td for td in tds if "left_tit" in td.classes() and td.attrs.get("rowspan") == "3"]
        if tits:
            divs = [d for d in tits[0].find_all("div") if d.attrs.get("align") == "center"]
            if divs:
                anchor = divs[0].text().strip()
        out.append((len(values), net, tr.text(), anchor))
    return out


def page_date(text):
    for label in re.finditer("日期", text):
        digits = text[label.end():label.end() + 10]
        if re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", digits):
            try:
                return dt.date(*map(int, digits.split("/")))
            except ValueError:
                return None
    return None


def positions_page(text, dictionary):
    """(reason before the weekend rule, {product: (prop, itf, foreign)}) of one page."""
    date = page_date(text)
    rows = block_rows(text)
    last = {}
    for i, r in enumerate(rows):
        code = dictionary.get(r[3]) if r[3] is not None else None
        if code is not None:
            last[code] = i
    vals = {}
    for code, i in last.items():
        nets = []
        for k in range(3):
            j = i + k
            nets.append(lenient(rows[j][1]) if j < len(rows) and rows[j][1] is not None else 0)
        vals[code] = tuple(nets)
    if date is None:
        return "no_page_date", {}, date
    if not vals:
        return "no_product", {}, date
    if any(v is None for t in vals.values() for v in t):
        return "bad_value", {}, date
    return None, vals, date

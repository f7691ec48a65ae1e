"""The main text of web pages by composite text density.

Every block gets its characters per tag, scaled down by how much of it is links. The block whose
children have the largest densities in sum holds the article. The smallest density on the way
from the body down to it is the threshold by which further blocks beside that way belong to the
article too. Formatting inside a line makes no difference to density. Elements that announce
themselves as menus, notices, adverts, forms or reader comments are left out from the start.
"""

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import texts_of

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>"""
                    r"""|<(/?)([a-z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes noscript template svg math".split())
ASIDE = set("nav footer aside form button select datalist dialog menu object canvas audio video map "
            "head fieldset".split())
# An open element of these that a new one of the given kinds ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot", "thead"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
            "option": {"option", "optgroup"}, "rt": {"rt", "rp"}, "rp": {"rt", "rp"}}
ENDS = {tag: {name for name, by in ENDED_BY.items() if tag in by} for tag in set().union(*ENDED_BY.values())}
HOLDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar "
            "form toolbar".split())
# Blocks of running text, which an article may have beside the element that holds most of it.
PROSE = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
# Words in class names and ids of what isn't the article.
BESIDE = set("ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion "
             "sidebar nav navbar navigation menu breadcrumb breadcrumbs footer cookie cookies consent gdpr "
             "notice popup modal overlay newsletter subscribe subscription signup login share sharing social "
             "related recommended recommendations comment comments disqus respond replies reactions widget "
             "widgets toolbar pagination pager copyright disclaimer masthead topbar skip banner".split())
NOT_BESIDE = set("has with no without".split())


class Page:
    """A page's elements in order, each with its parent, and the text between their tags."""

    def __init__(self, source: str):
        self.tags, self.parents, self.aside = ["html"], [-1], [False]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        self.block = 0
        self.stack = [0]  # open elements
        self.places: dict[str, list[int]] = {"": [0]}  # where each tag is in the stack; "": all but inline ones
        self._read(source)

    def _last(self, *tags: str) -> int:
        """The innermost place of any of the tags in the stack, -1 if none is open."""
        return max((self.places[x][-1] for x in tags if self.places.get(x)), default=-1)

    def _push(self, tag: str, attributes: str) -> None:
        for name in (tag,) if tag in INLINE else (tag, ""):
            self.places.setdefault(name, []).append(len(self.stack))
        self.stack.append(self._open(tag, self.stack[-1], attributes))

    def _cut(self, place: int) -> None:
        """Closes the open element at `place` and all inside it."""
        while len(self.stack) > place:
            tag = self.tags[self.stack.pop()]
            for name in (tag,) if tag in INLINE else (tag, ""):
                self.places[name].pop()

    def _open(self, tag: str, parent: int, attributes: str) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.aside.append(tag in ASIDE or tag not in ("body", "article", "main") and beside(attributes))
        return len(self.tags) - 1

    def _read(self, source: str) -> None:
        stack, at = self.stack, 0
        while True:
            found = MARKUP.search(source, at)
            if text := source[at:found.start() if found else len(source)]:
                self.pieces.append((stack[-1], self.block, text))
            if not found:
                return
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            if not tag:
                continue
            inline = tag in INLINE
            if not inline:
                self.block += 1
            if found[1] or found[4]:
                self._close(tag)
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag == "br":
                self.pieces.append((stack[-1], self.block, " "))
            elif tag not in EMPTY and tag != "html":
                self._end_implied(tag)
                self._push(tag, found[3] or found[6] or "")

    def _end_implied(self, tag: str) -> None:
        """Closes the elements that a new one ends without their end tags."""
        block = self._last("")
        if tag in INLINE:
            if tag == "a" and self._last("a") > block:
                self._cut(self._last("a"))
            return
        if tag == "body" or self.tags[self.stack[-1]] == "head":
            self._cut(1)
        elif self.tags[self.stack[block]] == "p":
            self._cut(block)
        if tag in ENDS:
            holder = self._last("table", "article", "body", "button", *HOLDS.get(tag, ()))
            ended = [k for name in ENDS[tag] if (k := self._last(name)) > holder]
            if ended:
                self._cut(min(ended))

    def _close(self, tag: str) -> None:
        place = self._last(tag)
        within = "" if tag in INLINE else "table"
        if place > 0 and (place >= self._last(within) or tag == "body"):
            self._cut(place)


def beside(attributes: str) -> bool:
    """Whether an element's attributes say that it isn't part of the article, or isn't shown."""
    if not attributes:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
        if name in ("class", "id"):
            for label in value.split():
                words = {w.lower() for w in WORD.findall(label)}
                if words & BESIDE and not words & NOT_BESIDE:
                    return True
    return False


def density(chars: int, tags: int, link_chars: int, link_tags: int, all_share: float) -> float:
    """Characters per tag, scaled by how little of the text and the tags are links.

    all_share: the share of link text in the whole page.
    """
    if not chars:
        return 0.0
    tags = max(1, tags)
    free = math.log(max(1.0, chars / max(1, link_chars) * tags / max(1, link_tags)))
    return chars / tags * free / math.log(chars * link_chars / max(1, chars - link_chars)
                                          + all_share * chars + math.e)


def main_text(source: str) -> str:
    """The article of an HTML page: its blocks in order, one a line. Empty if there is none."""
    page = Page(source)
    n, tags, parents = len(page.tags), page.tags, page.parents
    within = [False] * n
    out = page.aside
    titled = [tag == "h1" for tag in tags]
    holds = [tag in ("h1", "main") for tag in tags]
    for i in range(n - 1, 0, -1):
        titled[parents[i]] |= titled[i]
        holds[parents[i]] |= holds[i]
    for i in range(1, n):
        p = parents[i]
        within[i] = within[p] or tags[i] in ("article", "main")
        # A page's own header goes, an article's stays.
        own = tags[i] == "header" and not (within[i] or holds[i]) or out[i] and not (holds[i] and tags[i] not in ASIDE)
        out[i] = own or out[p]
    pieces = [(i, block, html.unescape(text)) for i, block, text in page.pieces if not out[i]]

    chars, marks, link_chars, link_tags = ([0] * n for _ in range(4))
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[parents[i]] or tags[i] == "a"
        link_tags[i] = int(tags[i] == "a" and not out[i])
        marks[i] = int(tags[i] not in INLINE and not out[i]) or link_tags[i]
    for i, _, text in pieces:
        size = len("".join(text.split()))
        chars[i] += size
        link_chars[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        for sums in (chars, marks, link_chars, link_tags):
            sums[parents[i]] += sums[i]
    if not chars[0]:
        return ""
    share = link_chars[0] / chars[0]
    dense = [0.0 if tag in INLINE else density(*x, share)
             for tag, *x in zip(tags, chars, marks, link_chars, link_tags)]
    sums = [0.0] * n
    for i in range(n - 1, 0, -1):
        # What an inline element holds counts for the block around it.
        sums[parents[i]] += sums[i] if tags[i] in INLINE else dense[i]
    best = max((i for i in range(n) if tags[i] not in INLINE), key=lambda i: (sums[i], -i))
    # On a short page a notice weighs as much as the article, which then is where the title stands.
    for i in range(best + 1, n):
        if parents[i] == best and titled[i] and 2 * sums[i] >= sums[best]:
            best = i
    way = [best]
    while way[-1]:
        way.append(parents[way[-1]])
    threshold = min(dense[i] for i in way if tags[i] not in INLINE)

    chosen, on_way = [False] * n, set(way)
    for i in range(n):
        p = parents[i]
        if i == best or i and chosen[p]:
            chosen[i] = True
        elif i and p in on_way and i not in on_way and tags[i] not in INLINE:
            around = tags[i] in PROSE and tags[p] not in ("html", "body") and 2 * link_chars[i] < chars[i]
            chosen[i] = tags[i] == "h1" or around or dense[i] >= threshold and (tags[i] in PROSE or sums[i] > 0)
    blocks: dict[int, list[str]] = {}
    for i, block, text in pieces:
        if chosen[i]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(x for x in lines if x)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every row of `pages` (page_id, url, html).

    White space inside a block is one blank, blocks are joined by line breaks. A NULL or empty
    page, or one without an article, has an empty text. Repeated rows stay repeated; other
    columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    schema = T.StructType([*pages.schema.fields[:2], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) if x else "" for x in texts_of(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=schema.fieldNames())

    return pages.mapInArrow(extract, schema)

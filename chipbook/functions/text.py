"""Text column expressions: white space, line splitting and HTML text.

All of these are built-in Spark expressions (JVM side, code-generated);
none evaluates Python per row.
"""

import html
import json
import sys
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() understands it: the Unicode
# White_Space property plus the four ASCII separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
BLANKS = "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())

# Line breaks: CR LF, then any single LF, CR, VT, FF, FS, GS, RS, NEL,
# LINE SEPARATOR or PARAGRAPH SEPARATOR.
LINE_BREAK = "\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

# Shape of a date token: '20', two digits, then month and day of one or two
# ASCII digits each, separated by slashes.
DATE_TOKEN = r"^20[0-9]{2}/[0-9]{1,2}/[0-9]{1,2}$"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once, however often `then` reads it.

    Spark shares repeated expressions between columns, but not inside the functions of arrays.
    """
    return F.get(F.transform(F.array(value), then), F.lit(0))


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space from both ends (Spark's trim keeps tabs and U+3000)."""
    return F.btrim(c, F.lit(BLANKS))


def strip_bom(c: Column) -> Column:
    """Remove leading U+FEFF characters."""
    return F.regexp_replace(c, "^\ufeff+", "")


def is_date_token(c: Column) -> Column:
    """True when the text has the shape of a 20yy/m/d date (shape only)."""
    return c.rlike(DATE_TOKEN)


def first_token(line: Column) -> Column:
    """The first run of non-white-space characters before the line's first comma."""
    head = F.substring_index(line, ",", 1)
    return F.regexp_extract(head, r"(?U)^" + WS + r"*([^\s\x1c-\x1f]*)", 1)


# Characters that references to 128 to 159 stand for: those of Windows' Latin code page.
_LATIN = html.unescape("".join(f"&#{n};" for n in range(128, 160)))
# The standard table of named character references, and the names that need no ';', longest first.
_NAMED = json.dumps({name[:-1]: text for name, text in html5.items() if name.endswith(";")})
_BARE = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))


def _code_point(num: Column) -> Column:
    """The character that a numeric reference stands for; numbers of no character give U+FFFD or nothing."""
    scalar = num.between(1, 0x10FFFF) & ~num.between(0xD800, 0xDFFF)
    control = num.between(1, 8) | num.between(14, 31) | num.isin(11, 127)
    unassigned = num.between(0xFDD0, 0xFDEF) | (num.bitwiseAND(0xFFFE) == 0xFFFE)
    return (F.when(~scalar, "\ufffd").when(control | unassigned, "")
            .when(num.between(128, 159), F.substring(F.lit(_LATIN), num - 127, F.lit(1)))
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(num), 8, "0")), "UTF-32")))


def _number(digits: Column, longest: int, base: int) -> Column:
    """The number that the digits state; any with over `longest` digits is too large for a character."""
    number = digits.try_cast("int") if base == 10 else F.conv(digits, base, 10).try_cast("int")
    return F.when(F.length(digits) > longest, F.lit(0x110000)).otherwise(number)


def decode_entities(c: Column) -> Column:
    """Decode numeric and named character references, each once, also those without their ';'.

    Where a name goes on in letters or digits and isn't known as a whole, the longest known
    name it begins with counts, as in `&notit;` (`¬it;`).
    """
    def one(part: Column) -> Column:
        decimal = F.regexp_extract(part, "^&#0*([0-9]+)", 1)
        hexa = F.regexp_extract(part, "^&#[xX]0*([0-9a-fA-F]+)", 1)
        name = F.regexp_extract(part, "^&([0-9a-zA-Z]+);", 1)
        bare = F.regexp_extract(part, f"^&({_BARE})", 1)
        whole = F.when(name != "", F.try_element_at(F.from_json(F.lit(_NAMED), "map<string,string>"), name))
        numeric = (F.when(decimal != "", _code_point(_number(decimal, 7, 10)))
                   .when(hexa != "", _code_point(_number(hexa, 6, 16))))
        after_number = F.regexp_replace(part, "^&#(?:[0-9]+|[xX][0-9a-fA-F]+);?", "")
        return F.coalesce(
            F.concat(numeric, after_number),
            F.concat(whole, F.substring(part, F.length(name) + 3, F.length(part))),
            F.when(bare != "", F.concat(F.try_element_at(F.from_json(F.lit(_NAMED), "map<string,string>"), bare),
                                        F.substring(part, F.length(bare) + 2, F.length(part)))),
            part)

    return F.when(c.contains("&"), F.array_join(F.transform(F.split(c, "(?=&)"), one), "")).otherwise(c)


def strip_tags(c: Column) -> Column:
    """Remove every markup tag, keeping the text between tags."""
    return F.regexp_replace(c, "<[^>]*>", "")


def html_text(c: Column) -> Column:
    """Text of a markup fragment: tags removed, entities decoded, not trimmed."""
    return F.when(c.contains("&"), let(strip_tags(c), decode_entities)).otherwise(strip_tags(c))


def strip_comments(c: Column) -> Column:
    """Remove HTML comments (an unclosed comment runs to the end)."""
    return F.when(c.contains("<!--"), F.regexp_replace(c, r"(?s)<!--.*?(?:-->|$)", "")) \
        .otherwise(c)


def start_tag(fragment: Column) -> Column:
    """The start tag a fragment begins with."""
    return F.regexp_extract(fragment, r"^<[^>]*>", 0)


def attr_value(tag: Column, name: str) -> Column:
    """Value of attribute `name` in a start tag (any quoting), NULL when absent.

    The name matches case-insensitively and must be a whole attribute name,
    so 'align' does not match 'valign'.
    """
    pat = r"(?is)[\s'\"]" + name + r"\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)"
    raw = F.regexp_extract(tag, pat, 1)
    return F.when(raw != "", F.regexp_replace(raw, r"(?s)^([\"'])(.*)\1$", "$2"))


def has_attr(fragment: Column, name: str) -> Column:
    """True when the start tag of a fragment carries attribute `name`, with or without a value."""
    return fragment.rlike("(?i)^<" + with_attr(name))


def with_attr(name: str) -> str:
    """A pattern for the rest of a start tag up to attribute `name`."""
    return r"[^>]*[\s'\"]" + name + r"(?:\s*=|\s|/?>)"


def with_value(name: str, value: str) -> str:
    """A pattern for the rest of a start tag up to the first value of attribute `name`, the word `value`."""
    found = r"[\s'\"](?i:" + name + r")\s*=\s*"
    before = r"(?:[^>\s'\"]++|(?!" + found + r"(?:\"[^\">]*\"|'[^'>]*'|[^\s\"'>]))[^>])*+"
    return before + found + rf"(?-i:\"{value}\"|'{value}'|{value}(?![^\s\"'>]))"


def attr_is(fragment: Column, name: str, value: str) -> Column:
    """True when `attr_value` of the fragment's start tag is `value`, a word."""
    return fragment.rlike("^<" + with_value(name, value))


def has_class(tag: Column, token: str) -> Column:
    """True when the start tag's class attribute holds `token` as a whole word."""
    among = F.array_contains(F.split(trim_ws(attr_value(tag, "class")), r"(?U)\s+"), token)
    return attr_is(tag, "class", token) | (tag.contains(token) & F.coalesce(among, F.lit(False)))


def elements(c: Column, tag: str, stops: str = "", where: tuple[str, ...] = ()) -> Column:
    """Fragments of every `tag` element, each from its start tag to (not incl.) its end.

    With `where`, patterns for what follows the tag's name, only elements that match them all.

    An element ends at its own end tag, at the next start tag of the same
    name, or at one of the extra `stops` (a regex alternation whose branches
    all begin with '<'), whichever comes first; unclosed elements therefore
    still yield their content. The body is matched as possessive runs of
    non-'<' text, testing the stops only at each '<', so a match is linear
    in its length and never backtracks.
    """
    alts = [rf"{tag}\b", rf"/{tag}\s*>"]
    for branch in filter(None, stops.split("|")):
        if not branch.startswith("<"):
            raise ValueError(f"stop {branch!r} must begin with '<'")
        alts.append(branch[1:])
    body = r"(?:(?>[^<]+)|<(?!" + "|".join(alts) + r"))*+"  # Java scans (?>x+) faster than x++
    if not where:
        return F.regexp_extract_all(c, F.lit(rf"(?is)<{tag}\b[^>]*+>" + body), 0)
    tests = "".join(f"(?={pattern})" for pattern in where)
    found = F.regexp_extract_all(c, F.lit(rf"(?is)(<{tag}\b{tests}[^>]*+>{body})|<{tag}\b[^>]*+>"), 1)
    return F.array_remove(found, "")


def inner(fragment: Column) -> Column:
    """A fragment without its leading start tag."""
    return F.regexp_extract(fragment, r"(?s)^(?:<[^>]*+>)?+(.*+)", 1)


def is_tidy(text: Column) -> Column:
    """Whether every table, row, cell and font element is closed before the next one opens.

    Regular expressions read such markup exactly; any other needs a tree.
    """
    def left_open(tag: str) -> str:
        return rf"<{tag}\b(?:[^<]++|<(?!{tag}\b|/{tag}\s*>))*+(?:<{tag}\b|\z)"

    def closed(clean: Column) -> Column:
        return ~(clean.rlike("(?i)" + left_open("table")) | clean.rlike("(?i)" + left_open("tr"))
                 | clean.rlike("(?i)" + left_open("t[dh]")) | clean.rlike("(?i)" + left_open("font")))

    return let(strip_comments(text), closed)

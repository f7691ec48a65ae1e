"""Number column expressions: the lenient integer and the strict put/call typing."""

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from chipbook.functions.text import trim_ws


def _decimal_digits():
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent.

    Built from the Unicode database by rule, so that the translation covers
    full-width and all other script digits.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_ND_FROM, _ND_TO = _decimal_digits()


def ascii_digits(c: Column) -> Column:
    """Replace decimal digits of any script by the ASCII digit of the same value."""
    return F.translate(c, _ND_FROM, _ND_TO)


def lenient_int(c: Column) -> Column:
    """The exchange page's lenient integer rule.

    Every character that is neither a decimal digit (any script) nor '-'
    is deleted. Nothing left gives 0; an optional '-' followed by digits
    gives that integer; anything else ('-', '1-2', '--5') or a value
    outside 64 bits gives NULL. NULL input gives 0.
    """
    kept = F.regexp_replace(ascii_digits(c), "[^0-9-]", "")
    return (F.when(c.isNull() | (kept == ""), F.lit(0).cast("bigint"))
            .when(kept.rlike("^-?[0-9]+$"), kept.try_cast("bigint")))


def clean_number(c: Column) -> Column:
    """A printed number trimmed of white space, with its ',' separators removed."""
    return F.replace(trim_ws(c), F.lit(","), F.lit(""))


def parse_count(t: Column) -> Column:
    """A cleaned count: an optional '-' and ASCII digits, within 64 bits; else NULL."""
    return F.when(t.rlike("^-?[0-9]+$"), t.try_cast("bigint"))


_DECIMAL = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_ratio(t: Column) -> Column:
    """A cleaned ratio: a decimal number; else NULL."""
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_date(t: Column) -> Column:
    """A trimmed real calendar date written year/month/day (month, day of 1 or 2 digits)."""
    return F.when(t.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_date(t, "yyyy/M/d"))


def strict_count(c: Column) -> Column:
    """A count once trimmed and ',' removed; blank or malformed is NULL."""
    return parse_count(clean_number(c))


def strict_ratio(c: Column) -> Column:
    """A ratio once trimmed and ',' removed; blank or malformed is NULL."""
    return parse_ratio(clean_number(c))

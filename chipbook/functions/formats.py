"""Formatting and clock expressions used by the report and the gates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "–"  # printed for a missing value
EXCHANGE_OFFSET_SECONDS = 8 * 3600  # the exchange's fixed UTC+8
_DAY_MICROS = 86400 * 1_000_000


def _local_micros(ts: Column) -> Column:
    return F.unix_micros(ts) + F.lit(EXCHANGE_OFFSET_SECONDS * 1_000_000)


def local_date(ts: Column) -> Column:
    """Calendar date of an instant at a fixed UTC+8, whatever the session time zone."""
    days = F.floor(_local_micros(ts) / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def local_clock(ts: Column) -> Column:
    """Time of day of an instant at a fixed UTC+8 as 'HH:mm:ss', fractions dropped."""
    secs = F.floor(F.pmod(_local_micros(ts), F.lit(_DAY_MICROS)) / F.lit(1_000_000)).cast("int")
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           ((secs % 3600) / 60).cast("int"), secs % 60)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday (dayofweek: 1 is Sunday, 7 is Saturday)."""
    return F.dayofweek(d).isin(1, 7)


def date_label(d: Column) -> Column:
    """'yyyy/MM/dd (Ddd)', e.g. '2025/04/18 (Fri)'."""
    return F.date_format(d, "yyyy/MM/dd (EEE)")


def signed_count(c: Column) -> Column:
    """NULL is a dash, zero is '0', anything else is signed with ',' grouping."""
    return (F.when(c.isNull(), F.lit(DASH)).when(c == 0, F.lit("0"))
            .otherwise(F.format_string("%+,d", c)))


def ratio_text(c: Column) -> Column:
    """Two decimals rounded from the exact binary value, ties to even; NULL is a dash."""
    return (F.when(c.isNull(), F.lit(DASH))
            .when(F.isnan(c), F.lit("nan"))
            .when(c == float("inf"), F.lit("inf"))
            .when(c == float("-inf"), F.lit("-inf"))
            .otherwise(F.call_function("format_number", c, F.lit("0.00"))))


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def json_record(*cols) -> Column:
    """One JSON object of the given columns in order: no white space, NULL as null."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)

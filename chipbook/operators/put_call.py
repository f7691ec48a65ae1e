"""Put/call pages to typed daily rows.

A put/call page is comma-separated text, whitespace-separated text, or
HTML holding one or more tables; it lists one row per trading day with a
date, put and call volumes, their ratio, put and call open interest and
their ratio. Ratios are printed by the exchange and passed through.

The whole page-level logic (format routing, line cleaning, preamble skip,
field splitting, width check, table pick, typing, freshness) is expressed
with array expressions on the page's own row, so it runs in the scan's
tasks with no shuffle. The per-line and per-table views explode those
arrays; copies of a landed file are collapsed with `distinct` on the small
extracted rows, which combines map-side before its one shuffle.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.functions import markup
from chipbook.functions import text as tx
from chipbook.functions.formats import local_date
from chipbook.operators.common import explode_array, keep_if
from chipbook.functions.numbers import clean_number, parse_count, parse_date, parse_ratio
from chipbook.schemas import PC_COUNTS, PC_FIELDS
from chipbook.sources.landing import with_text

SOURCE = "put_call"
PROBE_CHARS = 4096
WIDTH = len(PC_FIELDS)
TEXT_FIELDS = [f"{name}_text" for name in PC_FIELDS]
DATE_HEADER = "日期"

# Reasons a put/call page is set aside, in the order they are tested.
REASONS = ["no_date_row", "no_table", "bad_width", "bad_value", "stale"]


def put_call_pages(landed: DataFrame) -> DataFrame:
    """Landed put/call rows with their decoded text (one decode per landed row)."""
    return with_text(landed.where(F.col("source") == SOURCE))


def with_format(pages: DataFrame) -> DataFrame:
    """Route each page: 'html' when its probe starts with '<' or holds '<table'."""
    lead = F.length(F.regexp_extract(F.col("text"), r"(?U)^" + tx.WS + "*", 0))
    probe = F.lower(F.substring(F.col("text"), lead + 1, F.lit(PROBE_CHARS)))
    is_html = probe.startswith("<") | probe.contains("<table")
    return pages.withColumn("format", F.when(is_html, "html").otherwise("delimited"))


# ---------------------------------------------------------------- delimited

def _clean_lines(text: Column) -> Column:
    lines = F.split(tx.strip_bom(text), tx.LINE_BREAK)
    return F.filter(F.transform(lines, tx.trim_ws), lambda s: s != "")


# A field after its comma: a quoted run, in which '""' stands for '"', and what follows it, or
# anything up to the next comma. Possessive runs keep the match linear on very long fields.
_CSV_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def _unquote(f: Column) -> Column:
    quoted = F.regexp_extract(f, r'(?s)^"((?:[^"]++|"")*+)"', 1)
    rest = F.substring(f, F.length(quoted) + 3, F.length(f))
    return F.when(f.rlike(r'(?s)^"(?:[^"]++|"")*+"'),
                  F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest)).otherwise(f)


def split_comma(line: Column) -> Column:
    """Quote-aware comma split: quotes removed, '""' inside stands for '"'."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(fields, _unquote)


def split_whitespace(line: Column) -> Column:
    return F.split(line, r"(?U)" + tx.WS + "+")


def with_delimited(pages: DataFrame) -> DataFrame:
    """Lines, first data line, separator, fields and width of delimited pages."""
    delim = F.col("format") == "delimited"
    df = pages.withColumn("lines", F.when(delim, _clean_lines(F.col("text"))))
    df = df.withColumn("tokens", F.transform("lines", tx.first_token))
    df = df.withColumn("pos", F.array_position(
        F.transform("tokens", tx.is_date_token), True).cast("int"))
    df = df.withColumn("first_data_line", F.when(F.col("pos") > 0, F.col("pos") - 1))
    first = F.get(F.col("lines"), F.col("first_data_line"))
    df = df.withColumn("separator", F.when(F.col("first_data_line").isNotNull(),
                                           F.when(first.contains(","), "comma")
                                           .otherwise("whitespace")))
    data = F.slice(F.col("lines"), F.col("pos"), F.size("lines"))
    df = df.withColumn("fields", F.when(
        F.col("separator") == "comma", F.transform(data, split_comma))
        .when(F.col("separator") == "whitespace", F.transform(data, split_whitespace)))
    df = df.withColumn("width", F.size(F.get(F.col("fields"), 0)).cast("int"))
    df = df.withColumn("longest", F.array_max(F.transform("fields", F.size)).cast("int"))
    return df.withColumn("width_ok", (F.col("width") == WIDTH) & (F.col("longest") <= WIDTH))


# --------------------------------------------------------------------- html

def _cell(fragment: Column) -> Column:
    tag = F.lower(F.regexp_extract(fragment, r"^<((?i)t[dh])", 1))
    return F.struct(tag.alias("tag"),
                    tx.trim_ws(tx.html_text(tx.inner(fragment))).alias("text"))


def _row_cells(fragment: Column) -> Column:
    return F.transform(tx.elements(tx.inner(fragment), "t[dh]", r"</tr\s*>"), _cell)


def _row(cells: Column) -> Column:
    is_header = (F.size(cells) > 0) & F.forall(cells, lambda c: c["tag"] == "th")
    return F.struct(is_header.alias("is_header"),
                    F.transform(cells, lambda c: c["text"]).alias("cells"))


def html_tables(text: Column) -> Column:
    """Every <table> in document order as an array of rows of cell texts.

    The cells of a row are built once (an inner transform) and then read
    twice, for the header flag and the texts.
    """
    clean = tx.strip_comments(text)
    return F.transform(
        tx.elements(clean, "table"),
        lambda t: F.transform(F.transform(tx.elements(tx.inner(t), "tr"), _row_cells), _row))


def _data_rows_of(rows: Column) -> Column:
    """The data rows of one table, or NULL when the table does not qualify."""
    start = F.array_position(F.transform(rows, lambda r: ~r["is_header"]), True)
    rem = F.when(start > 0, F.slice(rows, start.cast("int"), F.size(rows)))
    c0 = F.get(F.get(rem, 0)["cells"], 0)
    c1 = F.get(F.get(rem, 1)["cells"], 0)
    direct = F.coalesce(tx.is_date_token(c0), F.lit(False))
    header = F.coalesce((c0 == DATE_HEADER) & tx.is_date_token(c1), F.lit(False))
    data = (F.when(direct, rem)
            .when(header, F.slice(rem, 2, F.greatest(F.size(rem) - 1, F.lit(1)))))
    width = F.array_max(F.transform(data, lambda r: F.size(r["cells"])))
    return F.when(width == WIDTH, data)


def with_html(pages: DataFrame) -> DataFrame:
    """Tables and the picked data table of HTML pages."""
    html = F.col("format") == "html"
    df = pages.withColumn("tables", F.when(html, html_tables(F.col("text"))))
    df = df.withColumn("table_data", F.transform("tables", _data_rows_of))
    pos = F.array_position(F.transform("table_data", lambda d: d.isNotNull()), True)
    df = df.withColumn("data_table", F.when(pos > 0, (pos - 1).cast("int")))
    picked = F.get(F.col("table_data"), F.col("data_table"))
    return (df.withColumn("html_rows", F.transform(picked, lambda r: r["cells"]))
            .withColumn("data_rows", F.size(picked).cast("int")))


GRID_ROWS = T.ArrayType(T.StructType([
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("is_header", T.BooleanType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
]))


def _flat_grid_rows(text: Column) -> Column:
    """Grid rows of tidy markup without sections and spans: the tables' rows as they are."""
    def rows_of(table: Column, table_idx: Column) -> Column:
        body = F.array_position(F.transform(table, lambda r: ~r["is_header"]), True)
        return F.transform(table, lambda r, i: F.struct(
            table_idx.alias("table_idx"), i.alias("row_idx"),
            ((body == 0) | (i + 1 < body)).alias("is_header"), r["cells"].alias("cells")))

    return F.flatten(F.transform(html_tables(text), rows_of)).cast(GRID_ROWS)


def grid_rows(text: Column) -> Column:
    """Every table of each page laid out as a grid (sections and spans expanded).

    Only pages with sections, spans, nested tables or elements left open are read through
    an HTML tree in Python. The others reach it as NULL.
    """
    grids = markup.shipped(markup.page_grids)

    def one(t):
        return [{"table_idx": ti, "row_idx": ri, "is_header": h, "cells": cells}
                for ti, g in enumerate(grids(t)) for ri, (h, cells) in enumerate(g)]

    @F.pandas_udf(GRID_ROWS)
    def rows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t and one(t))

    flat = tx.is_tidy(text) & ~text.rlike(r"(?i)<(?:thead|tfoot)|(?:col|row)span")
    return F.when(flat, _flat_grid_rows(text)).otherwise(rows(F.when(~flat, text)))


def span_table_rows(landed: DataFrame) -> DataFrame:
    """HTML put/call tables as grids: <thead> rows and leading all-<th> rows are headers,
    and a cell spanning rows or columns fills every slot it covers."""
    df = keep_if(with_format(put_call_pages(landed)), F.col("format") == "html")
    df = explode_array(df.withColumn("g", grid_rows(F.col("text"))), F.col("g"), "k", "r",
                       "page_id")
    return df.select("page_id", "r.table_idx", "r.row_idx", "r.is_header", "r.cells").distinct()


def span_table_pick(landed: DataFrame) -> DataFrame:
    """The data table of each HTML page picked over the grids, with its number of data rows."""
    grids = span_table_rows(landed)
    tables = grids.groupBy("page_id", "table_idx").agg(
        F.sort_array(F.collect_list(F.struct("row_idx", "is_header", "cells"))).alias("rows"))
    tables = tables.withColumn("data", _data_rows_of(F.col("rows")))
    picked = tables.where(F.col("data").isNotNull()).groupBy("page_id").agg(
        F.min_by(F.struct("table_idx", F.size("data").alias("n")), "table_idx").alias("p"))
    pages = keep_if(with_format(put_call_pages(landed)), F.col("format") == "html")
    pages = pages.select("page_id").distinct()
    return pages.join(picked, "page_id", "left").select(
        "page_id", F.col("p.table_idx").cast("int").alias("data_table"),
        F.col("p.n").cast("int").alias("data_rows"))


# ------------------------------------------------------------------ typing

def _named(cells: Column) -> Column:
    return F.struct(*[F.get(cells, i).alias(name) for i, name in enumerate(TEXT_FIELDS)])


def _cleaned(r: Column) -> Column:
    """The seven texts trimmed, with the numbers' ',' separators removed.

    A text of separators alone stays as it is: it is no number, and not an empty value.
    """
    def number(text: Column) -> Column:
        cleaned = clean_number(text)
        return F.when(cleaned == "", tx.trim_ws(text)).otherwise(cleaned)

    return F.struct(tx.trim_ws(r["date_text"]).alias("date"),
                    *[number(r[f"{n}_text"]).alias(n) for n in PC_FIELDS[1:]])


def _typed(r: Column, i: Column) -> Column:
    """Typed values of one cleaned row and whether every value is acceptable."""
    vals = {"date": parse_date(r["date"])}
    ok = vals["date"].isNotNull()
    for name in PC_FIELDS[1:]:
        cast = parse_count if name in PC_COUNTS else parse_ratio
        vals[name] = cast(r[name])
        ok = ok & ((F.coalesce(r[name], F.lit("")) == "") | vals[name].isNotNull())
    return F.struct(i.cast("int").alias("row_idx"),
                    *[vals[n].alias(n) for n in PC_FIELDS], ok.alias("ok"))


def parse_put_call(landed: DataFrame) -> DataFrame:
    """Every landed put/call row with its whole parse, one output row per landed row.

    Adds: format, the delimited columns (lines, tokens, first_data_line,
    separator, fields, width, longest, width_ok), the HTML columns (tables,
    data_table, data_rows), text_rows (the seven named texts per data row),
    typed (row_idx, typed values and ok per row), values_ok, max_date,
    local_date and fresh.
    """
    df = with_html(with_delimited(with_format(put_call_pages(landed))))
    text_rows = (F.when(F.col("format") == "html", F.transform("html_rows", _named))
                 .when(F.col("width_ok"), F.transform("fields", _named)))
    df = df.withColumn("text_rows", text_rows)
    df = df.withColumn("typed", F.transform(F.transform("text_rows", _cleaned), _typed))
    df = df.withColumn("values_ok", F.forall("typed", lambda t: t["ok"]))
    df = df.withColumn("max_date", F.array_max(F.transform("typed", lambda t: t["date"])))
    df = df.withColumn("local_date", local_date(F.col("fetched_at")))
    return df.withColumn("fresh", F.col("max_date") >= F.col("local_date"))


def reject_reason(force: bool = False) -> Column:
    """The first reason that sets a parsed put/call page aside, NULL when accepted."""
    reason = (F.when((F.col("format") == "delimited") & F.col("first_data_line").isNull(),
                     "no_date_row")
              .when((F.col("format") == "html") & F.col("data_table").isNull(), "no_table")
              .when((F.col("format") == "delimited") & ~F.col("width_ok"), "bad_width")
              .when(~F.col("values_ok"), "bad_value"))
    if not force:
        reason = reason.when(~F.col("fresh"), "stale")
    return reason


# ------------------------------------------------------------ query views

def page_format_route(landed: DataFrame) -> DataFrame:
    return with_format(put_call_pages(landed)).select("page_id", "format").distinct()


def page_clean_lines(landed: DataFrame) -> DataFrame:
    df = keep_if(with_format(put_call_pages(landed)), F.col("format") == "delimited")
    df = df.withColumn("lines", _clean_lines(F.col("text")))
    return explode_array(df, F.col("lines"), "line_idx", "line", "page_id").distinct()


def date_token_test(landed: DataFrame) -> DataFrame:
    return (page_clean_lines(landed)
            .withColumn("token", tx.first_token(F.col("line")))
            .select("page_id", "line_idx", "token",
                    tx.is_date_token(F.col("token")).alias("is_date")))


def _delimited(landed: DataFrame) -> DataFrame:
    return keep_if(with_delimited(with_format(put_call_pages(landed))),
                   F.col("format") == "delimited")


def preamble_skip(landed: DataFrame) -> DataFrame:
    return _delimited(landed).select("page_id", "first_data_line").distinct()


def field_split(landed: DataFrame) -> DataFrame:
    df = keep_if(_delimited(landed), F.col("first_data_line").isNotNull())
    df = explode_array(df, F.col("fields"), "k", "fields_k", "page_id", "first_data_line",
                       "separator").withColumnRenamed("fields_k", "fields")
    return df.select("page_id", (F.col("first_data_line") + F.col("k")).cast("int")
                     .alias("line_idx"), "separator", "fields").distinct()


def width_check(landed: DataFrame) -> DataFrame:
    df = keep_if(_delimited(landed), F.col("first_data_line").isNotNull())
    return df.select("page_id", "width", "longest", F.col("width_ok").alias("ok")).distinct()


def put_call_delimited_rows(landed: DataFrame) -> DataFrame:
    df = keep_if(_delimited(landed), F.col("width_ok"))
    df = explode_array(df, F.transform("fields", _named), "k", "r", "page_id",
                       "first_data_line")
    return df.select("page_id", (F.col("first_data_line") + F.col("k")).cast("int")
                     .alias("line_idx"), *[F.col("r")[n].alias(n) for n in TEXT_FIELDS]
                     ).distinct()


def html_table_rows(landed: DataFrame) -> DataFrame:
    df = keep_if(with_format(put_call_pages(landed)), F.col("format") == "html")
    df = df.withColumn("tables", html_tables(F.col("text")))
    df = explode_array(df, F.col("tables"), "table_idx", "rows", "page_id")
    df = explode_array(df, F.col("rows"), "row_idx", "r", "page_id", "table_idx")
    return df.select("page_id", F.col("table_idx").cast("int"), F.col("row_idx").cast("int"),
                     F.col("r")["is_header"].alias("is_header"),
                     F.col("r")["cells"].alias("cells")).distinct()


def data_table_pick(landed: DataFrame) -> DataFrame:
    df = keep_if(with_html(with_format(put_call_pages(landed))), F.col("format") == "html")
    return df.select("page_id", "data_table", "data_rows").distinct()


FACT_COLUMNS = ["page_id", "source", "fetched_at", "format", "first_data_line",
                "data_table", "width_ok", "values_ok", "max_date", "local_date", "fresh",
                "typed"]


def page_facts(landed: DataFrame) -> DataFrame:
    """The small per-page result of the parse (no page text), one row per landed row.

    Jobs that derive several outputs from one parse checkpoint this frame
    once instead of parsing the pages again for each output.
    """
    return parse_put_call(landed).select(*FACT_COLUMNS)


def accepted(facts: DataFrame, force: bool = False) -> DataFrame:
    """Pages that pass every rule (freshness only when not forced)."""
    return keep_if(facts, reject_reason(force).isNull())


def rows_of(facts: DataFrame) -> DataFrame:
    """Typed rows of pages, one per page and data row, copies collapsed."""
    df = explode_array(facts, F.col("typed"), "k", "t", "page_id", "fetched_at")
    return df.select("page_id", "fetched_at", "t.row_idx",
                     *[F.col("t")[n].alias(n) for n in PC_FIELDS]).distinct()


def rejects_of(facts: DataFrame, force: bool = False) -> DataFrame:
    out = facts.select("page_id", "source", reject_reason(force).alias("reason"))
    return keep_if(out, F.col("reason").isNotNull()).distinct()


def put_call_page_rows(landed: DataFrame) -> DataFrame:
    return rows_of(accepted(page_facts(landed), force=True))


def freshness_gate(landed: DataFrame) -> DataFrame:
    return accepted(page_facts(landed), force=True).select(
        "page_id", "max_date", "local_date", "fresh").distinct()


def dry_run(landed: DataFrame, force: bool = False, facts: DataFrame = None) -> DataFrame:
    """Rows every accepted page would write, before any choice among pages."""
    facts = page_facts(landed) if facts is None else facts
    return rows_of(accepted(facts, force))


def keep_last_write(landed: DataFrame, force: bool = False) -> DataFrame:
    """The winning row of every date: latest fetched_at, then page_id, then row_idx.

    `max(struct)` is a partial aggregate, so a date carried by a huge number
    of pages is combined map-side instead of landing in one task.
    """
    rows = dry_run(landed, force)
    order = F.struct("fetched_at", "page_id", "row_idx")
    agg = rows.groupBy("date").agg(F.max(order).alias("w"),
                                   F.count(F.lit(1)).alias("candidates"))
    return agg.select("date", "w.page_id", "w.fetched_at", "w.row_idx", "candidates")


def batch(landed: DataFrame, force: bool = False, start=None,
          facts: DataFrame = None) -> DataFrame:
    """The merge batch: the winner of every date with its values.

    With `start`, rows dated before it are dropped after the choice of
    winners, so accepted pages are never split.
    """
    rows = dry_run(landed, force, facts)
    order = F.struct("fetched_at", "page_id", "row_idx",
                     *[F.col(n) for n in PC_FIELDS[1:]])
    win = rows.groupBy("date").agg(F.max(order).alias("w"))
    out = win.select("date", *[F.col("w")[n].alias(n) for n in PC_FIELDS[1:]],
                     F.col("w.fetched_at").alias("fetched_at"),
                     F.col("w.page_id").alias("page_id"),
                     F.col("w.row_idx").alias("row_idx"))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    return out


def put_call_revisions(landed: DataFrame) -> DataFrame:
    """Dates whose accepted pages carry two or more distinct value tuples.

    A NULL within a tuple equals another NULL.
    """
    rows = put_call_page_rows(landed)
    return rows.groupBy("date").agg(
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct(F.struct(*PC_FIELDS[1:])).alias("versions")).where(F.col("versions") >= 2)

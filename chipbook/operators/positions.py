"""Institutional positions pages to net open interest per product and day.

A positions page prints a '日期yyyy/mm/dd' line and then, per product, a
block of three `<tr class="12bk">` rows: dealers (自營商), investment trusts
(投信) and foreign investors (外資). The first row of a block opens with
`<td class="left_tit" rowspan="3"><div align="center">NAME</div></td>`;
each row has value cells `<td align="right" nowrap>`, the 13th of which
holds the net open interest inside `<font>`. Roles are taken by position:
the anchor row is the dealer row, the next two 12bk rows the trust and
foreign rows. retail_net = -(prop_net + itf_net + foreign_net).

Every 12bk row is reduced to a few small facts inside the page's own row
(array expressions, no shuffle). Only anchor rows are exploded; they meet
the product dictionary in a join that Spark broadcasts if it is small and are grouped
per page and product with partial aggregates, which also collapses copies
of a landed file before the shuffle.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.functions import markup
from chipbook.functions import text as tx
from chipbook.functions.formats import is_weekend, local_date
from chipbook.functions.numbers import lenient_int
from chipbook.operators.common import explode_array
from chipbook.sources.landing import with_text

SOURCE = "positions"
NET_CELL = 12  # zero-based index of the value cell that holds the net open interest
ROLES = [("prop", "自營商"), ("itf", "投信"), ("foreign", "外資")]
DATE_LINE = r"日期([0-9]{4}/[0-9]{2}/[0-9]{2})"

# Reasons a positions page is set aside, in the order they are tested.
REASONS = ["weekend", "no_page_date", "no_product", "bad_value"]


def page_date(text: Column) -> Column:
    """Date of the first '日期yyyy/mm/dd' (zero-padded, nothing between); NULL if unreal."""
    m = F.regexp_extract(text, DATE_LINE, 1)
    return F.when(m != "", F.try_to_date(m, "yyyy/MM/dd"))


ROW_END = r"<th\b|</tr\s*>"
# <td align="right" nowrap>: this usual spelling is tried before any other order and quoting.
VALUE_CELL = (rf'(?-i: align="right" nowrap>)|(?={tx.with_attr("nowrap")}){tx.with_value("align", "right")}',)
MOST_NAMES = 1_000  # a longer dictionary isn't used to narrow the parse


def _anchor_of(tds: Column) -> Column:
    """Text of the first center-aligned div in the row's first left_tit cell of rowspan 3."""
    def is_tit(td):
        return td.contains("left_tit") & tx.has_class(tx.start_tag(td), "left_tit") & tx.attr_is(td, "rowspan", "3")

    tit = F.get(F.filter(tds, is_tit), 0)
    div = F.get(F.filter(tx.elements(tx.inner(tit), "div"), lambda d: tx.attr_is(d, "align", "center")), 0)
    return tx.trim_ws(tx.let(tx.inner(div), tx.html_text))


def _anchor_text(tr: Column) -> Column:
    """The product name that opens a block at this 12bk row, NULL if none does."""
    return F.when(tr.contains("left_tit"), _anchor_of(tx.elements(tx.inner(tr), "td", ROW_END)))


def _row_facts(tr: Column, anchor: Column) -> Column:
    """What a 12bk row holds; each intermediate result is computed once."""
    def facts(values: Column, cell: Column) -> Column:
        has_font = F.coalesce(cell.rlike(r"(?i)<font\b"), F.lit(False))
        font = F.regexp_extract(cell, r"(?is)<font\b[^>]*>(.*?)(?:</font\s*>|$)", 1)
        return F.struct(
            F.size(values).cast("int").alias("value_cells"),
            has_font.alias("has_font"),
            F.when(has_font, tx.let(font, tx.html_text)).alias("net_text"),
            tx.html_text(tr).alias("row_text"),
            anchor.alias("anchor_text"))

    return tx.let(tx.elements(tx.inner(tr), "td", ROW_END, VALUE_CELL),
                  lambda values: tx.let(F.get(values, NET_CELL), lambda cell: facts(values, cell)))


def block_rows(text: Column, names: list[str] = None) -> Column:
    """Every <tr> whose class holds '12bk', in document order, reduced to its facts.

    With `names`, rows outside the blocks of these products are NULL, and their cells aren't read.
    """
    trs = tx.elements(tx.strip_comments(text), "tr", r"</table\s*>|<table\b")
    trs = F.filter(trs, lambda tr: tx.has_class(tx.start_tag(tr), "12bk"))
    if names is None:
        return F.transform(trs, lambda tr: _row_facts(tr, _anchor_text(tr)))

    def in_blocks(rows: Column) -> Column:
        def facts(row: Column, i: Column) -> Column:
            opened = [F.coalesce(F.get(rows, i - k)["anchor"].isin(names), F.lit(False)) for k in range(len(ROLES))]
            return F.when(reduce(Column.__or__, opened), _row_facts(row["tr"], row["anchor"]))
        return F.transform(rows, facts)

    return tx.let(F.transform(trs, lambda tr: F.struct(tr.alias("tr"), _anchor_text(tr).alias("anchor"))), in_blocks)


def _facts(r: Column) -> Column:
    """Net value, default flag and cause, and role labels of one 12bk row."""
    default = r["net_text"].isNull()
    cause = (F.when(r["value_cells"] <= NET_CELL, F.lit("no_cell"))
             .when(~r["has_font"], F.lit("no_font")))
    return F.struct(
        F.when(default, F.lit(0).cast("bigint")).otherwise(lenient_int(r["net_text"]))
        .alias("net_value"),
        default.alias("defaulted"),
        cause.alias("cause"),
        *[F.coalesce(r["row_text"].contains(label), F.lit(False)).alias(f"is_{role}")
          for role, label in ROLES],
    )


def positions_pages(landed: DataFrame) -> DataFrame:
    return with_text(landed.where(F.col("source") == SOURCE))


BLOCK_ROW = T.ArrayType(T.StructType([
    T.StructField("value_cells", T.IntegerType()),
    T.StructField("has_font", T.BooleanType()),
    T.StructField("net_text", T.StringType()),
    T.StructField("row_text", T.StringType()),
    T.StructField("anchor_text", T.StringType()),
]))


def tree_block_rows(text: Column, tidy: Column) -> Column:
    """12bk rows of pages whose markup may be nested or left open.

    Only pages that aren't `tidy` are read through a forgiving HTML tree in Python. The others
    reach it as NULL and are read by `block_rows`.
    """
    read = markup.shipped(markup.block_rows)
    keys = ["value_cells", "has_font", "net_text", "row_text", "anchor_text"]

    @F.pandas_udf(BLOCK_ROW)
    def rows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t and [dict(zip(keys, r)) for r in read(t)])

    return F.when(tidy, block_rows(text).cast(BLOCK_ROW)).otherwise(rows(F.when(~tidy, text)))


def parse_positions(landed: DataFrame, tree: bool = False, names: list[str] = None) -> DataFrame:
    """Every landed positions row with page_date, local_date, weekend flag and row facts.

    With `names`, only the blocks of these products have row facts.

    With `tree`, pages with nested tables or with cells or rows left open are
    read through a forgiving HTML tree: slower (Python per page).
    """
    df = positions_pages(landed)
    df = df.withColumn("page_date", page_date(F.col("text")))
    df = df.withColumn("local_date", local_date(F.col("fetched_at")))
    df = df.withColumn("is_weekend", is_weekend(F.col("local_date")))
    if tree:
        df = df.withColumn("tidy", tx.is_tidy(F.col("text")))
        df = df.withColumn("rows", tree_block_rows(F.col("text"), F.col("tidy"))).drop("tidy")
    else:
        df = df.withColumn("rows", block_rows(F.col("text"), names))
    df = df.withColumn("anchors", F.transform("rows", lambda r: r["anchor_text"]))
    return df.withColumn("facts", F.transform("rows", _facts))


FACT_COLUMNS = ["page_id", "source", "fetched_at", "page_date", "local_date", "is_weekend",
                "anchors", "facts"]


def page_facts(landed: DataFrame, products: DataFrame = None) -> DataFrame:
    """The small per-page result of the parse (no page text), one row per landed row.

    With `products`, only what `blocks_of` needs for that dictionary: pages print many more
    products, and reading their cells takes about half of the parse.
    """
    names = None
    if products is not None:
        found = products.select("anchor_text").where("anchor_text is not null").limit(MOST_NAMES + 1).collect()
        names = [name for name, in found] if len(found) <= MOST_NAMES else None
    return parse_positions(landed, False, names).select(*FACT_COLUMNS)


# ------------------------------------------------------------ query views

def position_page_date(landed: DataFrame) -> DataFrame:
    return positions_pages(landed).select(
        "page_id", page_date(F.col("text")).alias("page_date")).distinct()


def weekend_gate(landed: DataFrame) -> DataFrame:
    df = positions_pages(landed).select("page_id", local_date(F.col("fetched_at"))
                                        .alias("local_date")).distinct()
    return df.withColumn("is_weekend", is_weekend(F.col("local_date")))


def _exploded_rows(landed: DataFrame) -> DataFrame:
    df = positions_pages(landed).withColumn("rows", block_rows(F.col("text")))
    return explode_array(df, F.col("rows"), "row_idx", "r", "page_id")


def position_block_rows(landed: DataFrame) -> DataFrame:
    return _exploded_rows(landed).select(
        "page_id", "row_idx", F.col("r.value_cells"), F.col("r.net_text"),
        F.col("r.row_text")).distinct()


def product_anchor_find(landed: DataFrame) -> DataFrame:
    return (_exploded_rows(landed).where(F.col("r.anchor_text").isNotNull())
            .select("page_id", "row_idx", F.col("r.anchor_text").alias("anchor_text"))
            .distinct())


def lenient_integer(landed: DataFrame) -> DataFrame:
    texts = _exploded_rows(landed).select(F.col("r.net_text").alias("text")).where(
        F.col("text").isNotNull()).distinct()
    return texts.withColumn("value", lenient_int(F.col("text")))


def net_value_pick(landed: DataFrame) -> DataFrame:
    df = _exploded_rows(landed).withColumn("f", _facts(F.col("r")))
    return df.select("page_id", "row_idx", F.col("f.net_value").alias("net_value"),
                     F.col("f.defaulted").alias("defaulted")).distinct()


def product_code_join(landed: DataFrame, products: DataFrame) -> DataFrame:
    anchors = product_anchor_find(landed)
    dim = products.select("anchor_text", "product")
    return anchors.join(dim, "anchor_text").select("page_id", "row_idx", "anchor_text",
                                                   "product")


# ---------------------------------------------------------------- blocks

def _anchor_candidates(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """One row per anchor row of a dictionary product, with the facts of its block.

    The facts of the two following 12bk rows are read from the page's own
    arrays before the explode, so no later join back to the rows is needed.
    """
    n = F.size("facts")
    df = explode_array(parsed, F.col("anchors"), "row_idx", "anchor_text",
                       "page_id", "fetched_at", "page_date", "is_weekend", "facts")
    df = df.where(F.col("anchor_text").isNotNull())
    dim = products.select("anchor_text", "product")
    df = df.join(dim, "anchor_text")
    cols = [F.col(c) for c in ["page_id", "fetched_at", "page_date", "is_weekend", "product"]]
    cols.append(F.col("row_idx").cast("int").alias("row_idx"))
    for k, (role, _) in enumerate(ROLES):
        idx = F.col("row_idx") + k
        inside = idx < n
        f = F.get(F.col("facts"), idx)
        cols += [
            F.when(inside, idx.cast("int")).alias(f"{role}_row"),
            F.when(inside, f["net_value"]).otherwise(F.lit(0).cast("bigint")).alias(f"{role}_net"),
            F.when(inside, f["cause"]).otherwise(F.lit("no_row")).alias(f"{role}_cause"),
            F.when(inside, f[f"is_{role}"]).otherwise(F.lit(False)).alias(f"{role}_label_ok"),
        ]
    return df.select(*cols)


BLOCK_COLUMNS = []
for _role, _ in ROLES:
    BLOCK_COLUMNS += [f"{_role}_row", f"{_role}_net", f"{_role}_cause", f"{_role}_label_ok"]


def blocks_of(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """One row per page and product: the last block of that product on the page.

    Grouping is by page and product with max/max_by, which are partial
    aggregates: copies of a page and repeated blocks combine map-side.
    """
    cand = _anchor_candidates(parsed, products)
    keys = ["page_id", "fetched_at", "page_date", "is_weekend", "product"]
    aggs = [F.max("row_idx").alias("dealer_row")]
    aggs += [F.max_by(c, "row_idx").alias(c) for c in BLOCK_COLUMNS]
    out = cand.groupBy(*keys).agg(*aggs)
    all_set = F.col("prop_net").isNotNull() & F.col("itf_net").isNotNull() & \
        F.col("foreign_net").isNotNull()
    return out.withColumn("values_ok", all_set)


def role_block_assign(landed: DataFrame, products: DataFrame) -> DataFrame:
    return blocks_of(parse_positions(landed), products).select(
        "page_id", "product", "dealer_row", F.col("itf_row").alias("trust_row"),
        "foreign_row")


def role_pivot(landed: DataFrame, products: DataFrame) -> DataFrame:
    return blocks_of(parse_positions(landed), products).select(
        "page_id", "product", "prop_net", "itf_net", "foreign_net")


def with_page_status(blocks: DataFrame) -> DataFrame:
    """Add page_ok: the page has a date and no NULL value in any of its blocks."""
    w = Window.partitionBy("page_id")
    return blocks.withColumn("page_ok", F.col("page_date").isNotNull()
                             & F.min(F.col("values_ok").cast("int")).over(w).cast("boolean"))


def page_rows_of(blocks: DataFrame) -> DataFrame:
    """Rows of accepted pages with retail_net; the four nets of a row sum to zero."""
    ok = with_page_status(blocks).where("page_ok")
    total = F.try_add(F.try_add(F.col("prop_net"), F.col("itf_net")), F.col("foreign_net"))
    retail = F.try_subtract(F.lit(0).cast("bigint"), total)
    return ok.select("page_id", "fetched_at", F.col("page_date").alias("date"), "product",
                     "prop_net", "itf_net", "foreign_net", retail.alias("retail_net"),
                     "is_weekend")


def position_page_rows(landed: DataFrame, products: DataFrame, tree: bool = False) -> DataFrame:
    blocks = blocks_of(parse_positions(landed, tree), products)
    return page_rows_of(blocks).drop("is_weekend")


def broken_markup_positions(landed: DataFrame, products: DataFrame) -> DataFrame:
    """Position rows read through the forgiving HTML tree, with every page rule applied.

    On well-formed pages this equals position_page_rows; on pages with
    nested tables or cells and rows left open it follows the tree.
    """
    return position_page_rows(landed, products, tree=True)


def role_label_audit(landed: DataFrame, products: DataFrame) -> DataFrame:
    blocks = blocks_of(parse_positions(landed), products)
    roles = [F.struct(F.lit(role).alias("role"),
                      F.col("dealer_row" if role == "prop" else f"{role}_row").alias("row_idx"),
                      F.col(f"{role}_label_ok").alias("ok")) for role, _ in ROLES]
    df = blocks.select("page_id", "product", F.explode(F.array(*roles)).alias("a"))
    return df.where(~F.col("a.ok")).select("page_id", "product", "a.role", "a.row_idx")


def defaulted_value_audit(landed: DataFrame, products: DataFrame) -> DataFrame:
    blocks = blocks_of(parse_positions(landed), products)
    roles = [F.struct(F.lit(role).alias("role"), F.col(f"{role}_cause").alias("cause"))
             for role, _ in ROLES]
    df = blocks.select("page_id", "product", F.explode(F.array(*roles)).alias("a"))
    return df.where(F.col("a.cause").isNotNull()).select("page_id", "product", "a.role",
                                                         "a.cause")


def page_status(parsed: DataFrame, blocks: DataFrame, force: bool = False) -> DataFrame:
    """One row per distinct positions page with its reject reason (NULL when accepted)."""
    pages = parsed.select("page_id", "source", "fetched_at", "page_date", "is_weekend").distinct()
    per_page = blocks.groupBy("page_id").agg(F.min(F.col("values_ok").cast("int"))
                                             .cast("boolean").alias("values_ok"))
    df = pages.join(per_page, "page_id", "left")
    reason = F.when(F.lit(False), F.lit(None))
    if not force:
        reason = reason.when(F.col("is_weekend"), "weekend")
    reason = (reason.when(F.col("page_date").isNull(), "no_page_date")
              .when(F.col("values_ok").isNull(), "no_product")
              .when(~F.col("values_ok"), "bad_value"))
    return df.withColumn("reason", reason.cast("string"))


def accepted_rows(parsed: DataFrame, products: DataFrame, force: bool = False,
                  blocks: DataFrame = None) -> DataFrame:
    """Rows of accepted pages (of `parse_positions` output), weekend pages dropped unless forced.

    `blocks` may pass in `blocks_of(parsed, products)` when it is already at hand.
    """
    rows = page_rows_of(blocks_of(parsed, products) if blocks is None else blocks)
    if not force:
        rows = rows.where(~F.col("is_weekend"))
    return rows.drop("is_weekend")


def batch(parsed: DataFrame, products: DataFrame, force: bool = False, start=None,
          blocks: DataFrame = None) -> DataFrame:
    """The merge batch of parsed pages: per product and date, the row of the accepted page
    with the latest fetched_at, then the greatest page_id."""
    rows = accepted_rows(parsed, products, force, blocks)
    order = F.struct("fetched_at", "page_id", "prop_net", "itf_net", "foreign_net",
                     "retail_net")
    win = rows.groupBy("product", "date").agg(F.max(order).alias("w"))
    out = win.select("date", "product", "w.prop_net", "w.itf_net", "w.foreign_net",
                     "w.retail_net", "w.fetched_at", "w.page_id")
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    return out


def position_revisions(landed: DataFrame, products: DataFrame) -> DataFrame:
    rows = position_page_rows(landed, products)
    nets = F.struct("prop_net", "itf_net", "foreign_net")
    return rows.groupBy("product", "date").agg(
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct(nets).alias("versions")).where(F.col("versions") >= 2)


def archive_reparse(archive: DataFrame, products: DataFrame,
                    with_fetch: bool = False) -> DataFrame:
    """Positions re-derived from archived pages, no weekend rule."""
    df = archive.select(
        F.col("date").alias("archive_date"), F.col("fetched_at"),
        F.col("html_content").alias("text"))
    df = df.withColumn("page_id", F.xxhash64("archive_date"))
    df = df.withColumn("page_date", page_date(F.col("text")))
    df = df.withColumn("is_weekend", F.lit(False))
    df = df.withColumn("rows", block_rows(F.col("text")))
    df = df.withColumn("anchors", F.transform("rows", lambda r: r["anchor_text"]))
    df = df.withColumn("facts", F.transform("rows", _facts))
    keyed = df.select("page_id", "archive_date").distinct()
    rows = page_rows_of(blocks_of(df, products))
    extra = ["fetched_at"] if with_fetch else []
    return rows.join(keyed, "page_id").select(
        "archive_date", "date", "product", "prop_net", "itf_net", "foreign_net", "retail_net",
        *extra)


def archive_reparse_batch(archive: DataFrame, products: DataFrame) -> DataFrame:
    """Re-derived positions as a merge batch: one row per product and printed date.

    When archived pages of different dates print the same date, the one
    fetched last wins, then the later archive date.
    """
    rows = archive_reparse(archive, products, with_fetch=True)
    order = F.struct("fetched_at", "archive_date", "prop_net", "itf_net", "foreign_net",
                     "retail_net")
    win = rows.groupBy("product", "date").agg(F.max(order).alias("w"))
    return win.select("date", "product", "w.prop_net", "w.itf_net", "w.foreign_net",
                      "w.retail_net", "w.fetched_at")

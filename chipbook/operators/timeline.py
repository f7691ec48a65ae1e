"""Histories seen over time: rebuilt stores, versions of figures, gaps and daily changes."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipbook.operators import positions as pos
from chipbook.operators.common import explode_array, keep_if
from chipbook.schemas import NETS, PC_FIELDS, POSITION_VALUES


def _agreed(value: Column, counts: Column | None = None) -> Column:
    """The value that all rows of a group share, NULL if they don't; a NULL disagrees with a number.

    With `counts`, only rows where it is true take part.
    """
    counts = F.lit(True) if counts is None else counts
    value = F.when(counts, value)
    return F.when((F.count(value) == F.count_if(counts)) & (F.min(value) == F.max(value)), F.min(value))


def printed_products(landed: DataFrame, products: DataFrame) -> DataFrame:
    """Every product name that dated positions pages print or the dictionary holds.

    pages counts distinct pages. A name that no page prints has 0 of them and no dates.
    """
    dated = keep_if(pos.page_facts(landed), F.col("page_date").isNotNull())
    names = explode_array(dated, F.col("anchors"), "row_idx", "anchor_text", "page_id", "page_date")
    shown = (keep_if(names, F.col("anchor_text").isNotNull())
             .select("anchor_text", "page_id", "page_date").distinct()
             .groupBy("anchor_text").agg(F.count(F.lit(1)).alias("pages"),
                                         F.min("page_date").alias("first_date"),
                                         F.max("page_date").alias("last_date")))
    return shown.join(products.select("anchor_text", "product"), "anchor_text", "full").select(
        "anchor_text", "product", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        "first_date", "last_date")


def rebuilt_positions(batch: DataFrame, reparsed: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per product and date from landed pages, archived pages and old stored rows.

    batch: the forced merge batch of the landed pages. reparsed: rows re-derived from archived
    pages, with archive_date and fetched_at. Pages win over stored rows, the later fetch over
    the earlier, a landed page over an archived one. Stored rows count where all of a key agree;
    other keys are 'unsettled' and have no nets.
    """
    def ranked(df: DataFrame, landed: bool) -> DataFrame:
        return df.select("product", "date", F.struct("fetched_at", F.lit(landed).alias("landed"), *NETS)
                         .alias("page"))

    pages = ranked(batch, True).unionByName(
        ranked(reparsed.where(F.col("archive_date") == F.col("date")), False))
    pages = pages.groupBy("product", "date").agg(F.max("page").alias("page"))
    old = stored.groupBy("product", "date").agg(F.struct(*[_agreed(F.col(c)).alias(c) for c in NETS])
                                                .alias("old"))
    settled = F.lit(True)
    for c in NETS:
        settled = settled & F.col("old")[c].isNotNull()
    origin = (F.when(F.col("page").isNotNull(), "page").when(settled, "stored")
              .otherwise("unsettled"))
    df = pages.join(old, ["product", "date"], "full").withColumn("origin", origin)
    df = df.select("date", "product", "origin", *[
        F.when(F.col("origin") == "page", F.col("page")[c])
        .when(F.col("origin") == "stored", F.col("old")[c]).alias(c) for c in NETS])
    retail = -(F.col("prop_net") + F.col("itf_net") + F.col("foreign_net"))
    return df.select("date", "product", *NETS, retail.alias("retail_net"), "origin")


def _changes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose value differs from the one fetched before, NULL equal to NULL."""
    earlier = Window.partitionBy(*keys).orderBy("known_from")
    df = df.withColumn("_first", F.row_number().over(earlier) == 1)
    df = df.withColumn("_same", F.col("value").eqNullSafe(F.lag("value").over(earlier)))
    return df.where(F.col("_first") | ~F.col("_same")).drop("_first", "_same")


def figure_versions(put_call: DataFrame, positions: DataFrame) -> DataFrame:
    """Each value that a published figure has had, and from when until when it stood.

    put_call: candidate rows of accepted put/call pages; positions: rows of accepted positions
    pages. Of rows fetched at the same time the greatest page_id counts, then the last row.
    Repeats are dropped per fetch day first, so that a day's figures on very many pages aren't
    all compared in one task.
    """
    def figures(rows: DataFrame, source: str, product: Column, row: Column, names) -> DataFrame:
        rows = rows.select(F.lit(source).alias("source"), product.cast("string").alias("product"), "date",
                           F.col("fetched_at").alias("known_from"),
                           F.struct("page_id", row.alias("row"), *names).alias("last"))
        rows = rows.groupBy("source", "product", "date", "known_from").agg(F.max("last").alias("last"))
        pairs = F.array(*[F.struct(F.lit(n).alias("figure"), F.col("last")[n].cast("double").alias("value"))
                          for n in names])
        return rows.select("source", "product", "date", "known_from", F.inline(pairs))

    df = figures(put_call, "put_call", F.lit(None), F.col("row_idx"), PC_FIELDS[1:]).unionByName(
        figures(positions, "positions", F.col("product"), F.lit(0), POSITION_VALUES))
    keys = ["source", "product", "date", "figure"]
    df = _changes(df.withColumn("_day", F.to_date("known_from")), [*keys, "_day"]).drop("_day")
    df = _changes(df, keys)
    order = Window.partitionBy(*keys).orderBy("known_from")
    return df.select(*keys, F.row_number().over(order).alias("version"), "value", "known_from",
                     F.lead("known_from").over(order).alias("known_until"))


def _series(put_call: DataFrame, positions: DataFrame) -> DataFrame:
    """Per source, product ('' for put/call) and date: whether every figure of every row is there."""
    def whole(df: DataFrame, source: str, name: Column, values) -> DataFrame:
        there = F.lit(True)
        for c in values:
            there = there & F.col(c).isNotNull()
        return df.select(F.lit(source).alias("source"), name.alias("name"), "date", there.alias("whole"))

    return (whole(put_call, "put_call", F.lit(""), PC_FIELDS[1:])
            .unionByName(whole(positions, "positions", F.col("product"), POSITION_VALUES))
            .groupBy("source", "name", "date").agg(F.bool_and("whole").alias("whole")))


def refetch_days(put_call: DataFrame, positions: DataFrame, put_call_pages: DataFrame,
                 position_pages: DataFrame) -> DataFrame:
    """Trading days on which a series has no row or lacks a figure, and how to mend it.

    put_call, positions: the stored histories; a date in either is a trading day, and a series
    is expected from its own first one on. The last two hold what landed pages can supply, the
    forced merge batches: a day that is whole there needs a backfill, any other a new fetch.
    """
    have = _series(put_call, positions)
    # One row per series; its days are listed up to the newest date of all.
    span = have.groupBy("source", "name").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    span = span.withColumn("last", F.max("last").over(Window.partitionBy()))
    days = span.select("source", "name", F.explode(F.sequence("first", "last")).alias("date"))
    days = days.join(have.select("date").distinct(), "date", "left_semi")
    keys = ["source", "name", "date"]
    supply = _series(put_call_pages, position_pages).where("whole").select(*keys, F.lit(True).alias("landed"))
    gaps = days.join(have, keys, "left").where("whole is null or not whole").join(supply, keys, "left")
    return gaps.select("source", F.when(F.col("source") == "positions", F.col("name")).alias("product"), "date",
                       F.when(F.col("whole").isNull(), "no_row").otherwise("null_value").alias("issue"),
                       F.when(F.col("landed"), "backfill").otherwise("fetch").alias("remedy"))


def market_days(put_call: DataFrame, positions: DataFrame) -> DataFrame:
    """The report's headline figures of each date, and their change from the date before.

    A figure is NULL where the date has no row for it or rows that disagree; no older value is
    carried forward.
    """
    ratio = put_call.groupBy("date").agg(_agreed(F.col("pc_oi_ratio")).alias("pc_oi_ratio"))
    retail = positions.groupBy("date").agg(*[
        _agreed(F.col("retail_net"), F.col("product") == p).alias(f"{p}_retail") for p in ("mtx", "imtx")])
    days = ratio.join(retail, "date", "full")
    before = Window.orderBy("date")  # a row per calendar day at most, so one task holds them
    values = ["pc_oi_ratio", "mtx_retail", "imtx_retail"]
    return days.select("date", *values, *[
        F.try_subtract(F.col(c), F.lag(c).over(before)).alias(f"{c}_change") for c in values])


def biggest_moves(facts: DataFrame, force: bool = False) -> DataFrame:
    """Per date and investor group, the product in which its net position changed most, up or down.

    facts: `positions.page_facts` of the landed pages. Every name that pages print counts as a
    product of its own. A change is that from the name's own row before; of several names with
    equal changes the first in code point order counts.
    """
    names = explode_array(facts, F.col("anchors"), "row_idx", "anchor_text").where("anchor_text is not null")
    names = names.select("anchor_text", F.col("anchor_text").alias("product")).distinct()
    rows = pos.batch(facts, names, force)
    investors = [F.struct(F.lit(c.removesuffix("_net")).alias("investor"), F.col(c).alias("net"))
                 for c in POSITION_VALUES]
    nets = rows.select("date", F.col("product").alias("name"), F.inline(F.array(*investors)))
    before = Window.partitionBy("name", "investor").orderBy("date")  # a row per calendar day at most
    nets = nets.withColumn("change", F.try_subtract(F.col("net"), F.lag("net").over(before)))
    # The largest size, as a negative number, since that never overflows.
    size = F.when(F.col("change") > 0, -F.col("change")).otherwise(F.col("change"))
    most = nets.where("change is not null").groupBy("date", "investor").agg(
        F.min(F.struct(size.alias("size"), "name", "net", "change")).alias("most"))
    return most.select("date", "investor", "most.name", "most.net", "most.change")


def extremes_since(days: DataFrame) -> DataFrame:
    """How long ago each figure of `market_days` was last as high, and last as low, as on each date.

    Both are the latest earlier date with such a value, NULL if there is none.
    """
    figures = F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value"))
                        for c in ("pc_oi_ratio", "mtx_retail", "imtx_retail")])
    series = days.select("date", F.inline(figures)).where("value is not null")

    def last_as_far(rows: pd.DataFrame, sign: int) -> list:
        """For each row the latest earlier date whose signed value is at least as great."""
        open_days, out = [], []  # earlier days that no later one has surpassed, values falling
        for day, value in zip(rows["date"], rows["value"] * sign):
            while open_days and open_days[-1][1] < value:
                open_days.pop()
            out.append(open_days[-1][0] if open_days else None)
            open_days.append((day, value))
        return out

    def since(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        return rows.assign(as_high_on=last_as_far(rows, 1), as_low_on=last_as_far(rows, -1))

    # A figure has a row per calendar day at most, so one task holds a whole series.
    return series.groupBy("figure").applyInPandas(
        since, "date date, figure string, value double, as_high_on date, as_low_on date")

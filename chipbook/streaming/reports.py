"""The chat report of each trading day, sent once, as soon as the landed pages hold its figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from chipbook.operators.report import report_column
from chipbook.plans.jobs import checkpoint_root
from chipbook.plans.steps import Table
from chipbook.schemas import NETS
from chipbook.streaming.slices import run_in_landing_order

FIGURES = ["pc_oi_ratio", *NETS, "retail_net"]
SERIES = ["put_call", "mtx", "imtx"]
FOUND = "date date, series string, landed_at timestamp, last struct<fetched_at:timestamp,page_id:bigint,row_idx:int," \
        "pc_oi_ratio:double,prop_net:bigint,itf_net:bigint,foreign_net:bigint,retail_net:bigint>"
OUTBOX = "date date, ready_at timestamp, report string"


def landed_figures(pages: DataFrame, products: DataFrame) -> DataFrame:
    """The put/call, mtx and imtx rows of accepted pages, each with the time at which its page landed."""
    def rows(df: DataFrame, series, row_idx) -> DataFrame:
        values = [F.col(c) if c in df.columns else F.lit(None) for c in FIGURES]
        last = F.struct("fetched_at", "page_id", row_idx, *values)
        return df.select("page_id", "date", series.alias("series"), last.alias("last"))

    put_call = rows(pc.dry_run(pages, facts=pc.page_facts(pages).checkpoint()), F.lit("put_call"), F.col("row_idx"))
    positions = pos.accepted_rows(pos.page_facts(pages, products).checkpoint(), products)
    positions = rows(positions.where(F.col("product").isin(SERIES)), F.col("product"), F.lit(0))
    landed = pages.groupBy("page_id").agg(F.min("landed_at").alias("landed_at"))
    kind = FOUND[FOUND.index("struct"):]
    return (put_call.withColumn("last", F.col("last").cast(kind))
            .unionByName(positions.withColumn("last", F.col("last").cast(kind)))
            .join(landed, "page_id").select("date", "series", "landed_at", "last"))


def ready_reports(figures: DataFrame, sent: DataFrame) -> DataFrame:
    """Reports of the dates whose put/call and mtx rows have both landed and that aren't in `sent`.

    A report shows what had landed when the second of the two did: of each series the row
    fetched last, then of the greatest page_id and row.
    """
    def first(series: str):
        return F.min(F.when(F.col("series") == series, F.col("landed_at")))

    # NULL while one of the two is missing.
    ready = figures.groupBy("date").agg((F.when(first("put_call") > first("mtx"), first("put_call"))
                                         .when(first("mtx").isNotNull() & first("put_call").isNotNull(), first("mtx")))
                                        .alias("ready_at")).where("ready_at is not null")
    due = figures.join(ready.join(sent, "date", "left_anti"), "date").where("landed_at <= ready_at")
    newest = due.groupBy("date", "ready_at").agg(*(
        F.max(F.when(F.col("series") == s, F.col("last"))).alias(s) for s in SERIES))

    def row(series: str):
        values = [F.col(series)[c].alias(c) for c in FIGURES]
        return F.when(F.col(series).isNotNull(), F.struct("date", *values))

    snapshot = newest.select("date", "ready_at", row("put_call").alias("pc_ratio"), row("mtx").alias("mtx"),
                             row("imtx").alias("imtx"))
    return snapshot.select("date", "ready_at", report_column(F.col("ready_at")).alias("report"))


def report_push_stream(spark: SparkSession, landing: str, products: DataFrame, root: str,
                       batches: int = None) -> DataFrame:
    """Add each report to the outbox at `root`/outbox when its date is ready; returns the outbox.

    What has landed of each date is kept in a table of at most three rows a date. A batch writes
    its reports before it notes its figures. One that is repeated after a failure therefore
    finds either none of its figures or all its reports there, and sends nothing twice.
    """
    checkpoint_root(spark)
    outbox = Table(spark, f"{root}/outbox", ("date",))
    state = Table(spark, f"{root}/figures", ("date", "series"))
    sent = spark.createDataFrame([], OUTBOX).schema
    noted = spark.createDataFrame([], FOUND).schema

    def run(pages: DataFrame, batch_id: int) -> None:
        new = landed_figures(pages, products).checkpoint()
        known = state.read(noted).join(new.select("date").distinct(), "date", "left_semi")
        figures = new.unionByName(known)
        outbox.add(ready_reports(figures, outbox.read(sent).select("date")))
        state.add(figures.groupBy("date", "series").agg(F.min("landed_at").alias("landed_at"), F.max("last").alias("last")))

    run_in_landing_order(spark, landing, run, f"{root}/_checkpoint", "report_push_stream", None, batches)
    return outbox.read(sent)

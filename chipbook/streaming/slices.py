"""The landing table as a stream in the order in which its pages landed.

The streaming source hands out spans of landing time, and its offset is the time up to which
pages have been taken. Each micro-batch reads the pages of its span with Spark's own Parquet
reader, which skips row groups outside it. The order therefore comes from the data, not from
file names or dates, and no page is copied first.
"""

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from chipbook.schemas import LANDED_PAGES

SOURCE = "landing_spans"
PAGES_PER_BATCH = 100_000


def landing_bounds(pages: DataFrame, batches: int = None) -> list[int]:
    """Landing times, in microseconds, that cut `pages` into spans of about as many pages each.

    Pages that landed at the same time are never split. Pages without a landing time are in no
    span. `batches` defaults to one per PAGES_PER_BATCH pages, and at least four.
    """
    at = F.unix_micros("landed_at")
    if batches is None:
        batches = max(4, pages.count() // PAGES_PER_BATCH)
    shares = [i / batches for i in range(1, batches)] or [1.0]
    cuts, last = pages.agg(F.percentile_approx(at, shares, 10 * batches), F.max(at)).first()
    return sorted({*(cuts or []), last} - {None})


def _span_source() -> type[DataSource]:
    """The source's class, made here so that it travels by value to workers without this package."""
    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, bounds: list[int]):
            self.bounds = bounds

        def initialOffset(self) -> dict:
            return {"landed_at": -(1 << 62)}

        def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
            after = start["landed_at"]
            upto = min((x for x in self.bounds if x > after), default=after)
            return iter([(after, upto)] if upto > after else []), {"landed_at": upto}

        def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
            return iter([(start["landed_at"], end["landed_at"])])

    class Spans(DataSource):
        @classmethod
        def name(cls) -> str:
            return "landing_spans"

        def schema(self) -> str:
            return "after long, upto long"

        def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
            return Reader(json.loads(self.options["bounds"]))

    return Spans


def run_in_landing_order(spark: SparkSession, landing: str, fn: Callable[[DataFrame, int], None], checkpoint: str,
                         name: str, source: str = None, batches: int = None) -> None:
    """Call `fn(pages, batch_id)` on all pages landed so far and not yet taken, then stop.

    `landing` is a folder of Parquet files with the landing table's columns. `checkpoint` keeps
    the offset: a later call goes on behind it, and repeats a batch that has failed. Of two
    pages the one that lands later must have the later landed_at.
    """
    pages = spark.read.schema(LANDED_PAGES).parquet(landing)
    if source is not None:
        pages = pages.where(F.col("source") == source)
    bounds = landing_bounds(pages, batches)

    def batch(spans: DataFrame, batch_id: int) -> None:
        for after, upto in spans.collect():  # the one span of this batch
            landed = F.col("landed_at")
            span = pages.where((landed > F.timestamp_micros(F.lit(after))) & (landed <= F.timestamp_micros(F.lit(upto))))
            # Pages of one span often lie in a few files, so the scan alone would leave most cores idle.
            fn(span.repartition(2 * spark.sparkContext.defaultParallelism), batch_id)

    spark.dataSource.register(_span_source())
    spans = spark.readStream.format(SOURCE).option("bounds", json.dumps(bounds)).load()
    query = spans.writeStream.queryName(name).foreachBatch(batch).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()

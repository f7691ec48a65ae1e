"""The landing table: raw bytes of every downloaded page, decoded to text.

Pages are decoded per row, in the scan's own tasks; nothing here shuffles
the page bodies. Rows that share a page_id are copies of one landed file.
Operators that need one row per page collapse those copies only after the
page has been reduced to its small extracted facts, so the wide bodies
never cross the network.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipbook.operators.common import bounded_broadcast
from chipbook.schemas import LANDED_PAGES

FALLBACK_CHARSET = "Big5"
ROW_GROUP = 32 << 20


def enable_charsets(spark: SparkSession) -> None:
    """Let decode() use any Java charset and replace unmappable bytes with U+FFFD."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Scan the landing table (Parquet) with its declared schema."""
    return spread(spark.read.schema(LANDED_PAGES).parquet(path))


def read_landed_once(spark: SparkSession, path: str) -> DataFrame:
    """Scan the landing table with one row per landed file, of several copies the first.

    Copies are found by page_id alone. What goes is a short list of places in the Parquet
    files, so no page body is shuffled unless copies are too many to broadcast.
    """
    pages = spark.read.schema(LANDED_PAGES).parquet(path)
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    rows = pages.select("page_id", place.alias("place"))
    first = rows.groupBy("page_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    surplus = rows.join(first, "page_id").where("place <> first").select("place")
    kept = pages.withColumn("place", place).join(bounded_broadcast(surplus), "place", "left_anti")
    return spread(kept.select(*LANDED_PAGES.fieldNames()))


def write_landed(pages: DataFrame, path: str) -> None:
    """Write landed pages so that scans can share them out, in row groups of at most ROW_GROUP bytes."""
    pages.write.option("parquet.block.size", ROW_GROUP).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session has cores.

    Parsing a page costs far more than moving it, so a landing table that
    arrives as one or a few large row groups is redistributed round-robin
    before the parse. A large table already has many splits and is left as
    it is, so at scale the bodies are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def is_utf8(body: Column) -> Column:
    return F.is_valid_utf8(body.cast("string"))


def decoded_text(body: Column, fallback: str = FALLBACK_CHARSET) -> Column:
    """The body as UTF-8 text when it is valid UTF-8, else decoded with `fallback`."""
    return (F.when(is_utf8(body), F.decode(body, "UTF-8"))
            .otherwise(F.decode(body, fallback)))


def with_text(landed: DataFrame, fallback: str = FALLBACK_CHARSET) -> DataFrame:
    """Add `charset` and `text` to landed rows (one decode per landed row)."""
    enable_charsets(landed.sparkSession)
    return (landed
            .withColumn("charset", F.when(is_utf8(F.col("body")), F.lit("utf-8"))
                        .otherwise(F.lit(fallback.lower())))
            .withColumn("text", decoded_text(F.col("body"), fallback)))


def decode_landed_pages(once: DataFrame, fallback: str = FALLBACK_CHARSET) -> DataFrame:
    """The decoded text of every landed file; `once` holds each file once (see read_landed_once)."""
    cols = ["page_id", "source", "url", "fetched_at", "landed_at", "charset", "text"]
    return with_text(once, fallback).select(*cols)


def landing_dedupe(landed: DataFrame) -> DataFrame:
    """Number of landed copies of every page_id (partial counts combine map-side)."""
    return landed.groupBy("page_id").agg(F.count(F.lit(1)).alias("copies"))


def read_landing_files(spark: SparkSession, path: str, source: str,
                       fallback: str = FALLBACK_CHARSET,
                       glob: str = "*") -> DataFrame:
    """Landed pages from a folder of raw downloaded files (one file per page).

    page_id is xxhash64 of the file path and fetched_at its modification
    time, so a replay of the same folder gives the same ids and clocks.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").load(path))
    return raw.select(
        F.xxhash64("path").alias("page_id"),
        F.lit(source).alias("source"),
        F.lit(None).cast("string").alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("modificationTime").alias("landed_at"),
        F.lit(None).cast("string").alias("content_type"),
        F.col("content").alias("body"),
    )


# DuckDB statement of landing_dedupe over the landing table as a view.
LANDING_DEDUPE_SQL = """
select page_id, count(*) as copies from landed_pages group by page_id
"""

"""Declared schemas of the landing table, the stored tables and side tables."""

from pyspark.sql import types as T

LANDED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

PC_HISTORY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("put_volume", T.LongType()),
    T.StructField("call_volume", T.LongType()),
    T.StructField("pc_volume_ratio", T.DoubleType()),
    T.StructField("put_oi", T.LongType()),
    T.StructField("call_oi", T.LongType()),
    T.StructField("pc_oi_ratio", T.DoubleType()),
])

POSITION_HISTORY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("prop_net", T.LongType()),
    T.StructField("itf_net", T.LongType()),
    T.StructField("foreign_net", T.LongType()),
    T.StructField("retail_net", T.LongType()),
])

PAGE_ARCHIVE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("html_content", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("anchor_text", T.StringType()),
    T.StructField("product", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Column names of a put/call row, in the order the exchange prints them.
PC_FIELDS = ["date", "put_volume", "call_volume", "pc_volume_ratio",
             "put_oi", "call_oi", "pc_oi_ratio"]
PC_VALUES = PC_FIELDS[1:]
PC_COUNTS = ["put_volume", "call_volume", "put_oi", "call_oi"]
PC_RATIOS = ["pc_volume_ratio", "pc_oi_ratio"]
NETS = ["prop_net", "itf_net", "foreign_net"]
POSITION_VALUES = NETS + ["retail_net"]

STORED = {
    "pc_history": PC_HISTORY,
    "position_history": POSITION_HISTORY,
    "page_archive": PAGE_ARCHIVE,
    "products": PRODUCTS,
}

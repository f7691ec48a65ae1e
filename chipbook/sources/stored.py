"""Stored tables: read with their declared schema, nothing filtered or cast."""

from pyspark.sql import DataFrame, SparkSession

from chipbook.schemas import STORED


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table (Parquet) with its declared columns and types.

    A declared column missing from the files reads as NULL; columns the
    files hold beyond the declaration (bookkeeping such as fetched_at or a
    partition column) are not returned.
    """
    schema = STORED[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

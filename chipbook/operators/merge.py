"""Keyed, idempotent merges of a batch into a stored history, and what they change.

The merge replaces every stored row of a batch key with the batch row and
keeps every other stored row unchanged (repeats included); nothing is
deleted. A supplied NULL overwrites. Stored rows carry `fetched_at` and
`page_id` of the page that wrote them (NULL for rows that predate the
engine), so that last-wins also holds across runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipbook.operators.common import null_safe_equal

BOOKKEEPING = ["fetched_at", "page_id"]


def with_bookkeeping(stored: DataFrame) -> DataFrame:
    """Add NULL fetched_at and page_id to stored rows that lack them."""
    out = stored
    if "fetched_at" not in stored.columns:
        out = out.withColumn("fetched_at", F.lit(None).cast("timestamp"))
    if "page_id" not in stored.columns:
        out = out.withColumn("page_id", F.lit(None).cast("bigint"))
    return out


def merge_history(stored: DataFrame, batch: DataFrame, keys, columns) -> DataFrame:
    """New history: stored rows of keys not in the batch, plus every batch row."""
    stored = with_bookkeeping(stored).select(*columns, *BOOKKEEPING)
    touched = batch.select(*keys).distinct()
    kept = stored.join(touched, keys, "left_anti").select(*columns, *BOOKKEEPING)
    return kept.unionByName(batch.select(*columns, *BOOKKEEPING))


def later_than_stored(stored: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Batch rows that beat the engine-written stored row of their key, if any.

    A stored row written by an earlier run (fetched_at not NULL) is replaced
    only by a row with a later fetched_at, then a greater page_id. Rows that
    predate the engine are always replaced.
    """
    stored = with_bookkeeping(stored)
    written = (stored.where(F.col("fetched_at").isNotNull())
               .groupBy(*keys).agg(F.max(F.struct("fetched_at", "page_id")).alias("s")))
    b = batch.join(written, keys, "left")
    newer = F.col("s").isNull() | (F.struct("fetched_at", "page_id") > F.col("s"))
    return b.where(newer).drop("s")


def history_diff(stored: DataFrame, batch: DataFrame, keys, values) -> DataFrame:
    """Per key of either side: inserted, modified, unchanged or kept, and stored_rows.

    'modified' when the batch row differs from at least one stored row of
    its key in any value column (NULL equal to NULL). One full outer join of
    stored rows with the (one-row-per-key) batch, then one aggregation.
    """
    s = stored.select(*keys, F.lit(1).alias("s_row"),
                      *[F.col(v).alias(f"s_{v}") for v in values])
    b = batch.select(*keys, F.lit(1).alias("b_row"),
                     *[F.col(v).alias(f"b_{v}") for v in values])
    pairs = s.join(b, keys, "full")
    both = F.col("s_row").isNotNull() & F.col("b_row").isNotNull()
    d = pairs.groupBy(*keys).agg(
        F.count("s_row").alias("stored_rows"),
        F.max("b_row").alias("in_batch"),
        F.max(F.when(both, (~null_safe_equal(values)).cast("int"))).alias("differs"))
    status = (F.when(F.col("stored_rows") == 0, "inserted")
              .when(F.col("in_batch").isNull(), "kept")
              .when(F.col("differs") == 1, "modified")
              .otherwise("unchanged"))
    return d.select(*keys, status.alias("status"),
                    F.col("stored_rows").cast("bigint").alias("stored_rows"))


def upsert_counts(diff: DataFrame, target: str) -> DataFrame:
    """Written, inserted and modified counts of one merge, from its diff."""
    return diff.agg(
        F.count_if(F.col("status") != "kept").alias("written"),
        F.count_if(F.col("status") == "inserted").alias("inserted"),
        F.count_if(F.col("status") == "modified").alias("modified"),
    ).select(F.lit(target).alias("target"), "written", "inserted", "modified")

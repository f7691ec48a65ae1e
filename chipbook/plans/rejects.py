"""Quarantine of landed pages that no ingest accepts, and ingest-health views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from chipbook.plans.jobs import checkpoint_root


def _position_facts(landed: DataFrame, products: DataFrame) -> DataFrame:
    """The facts of the dictionary's products on all positions pages, checkpointed: several views of them need one body scan."""
    checkpoint_root(landed.sparkSession)
    return pos.page_facts(landed, products).checkpoint(eager=True)


def put_call_rejects(landed: DataFrame, force: bool = False) -> DataFrame:
    return pc.rejects_of(pc.page_facts(landed), force)


def position_rejects(landed: DataFrame, products: DataFrame, force: bool = False) -> DataFrame:
    parsed = _position_facts(landed, products)
    status = pos.page_status(parsed, pos.blocks_of(parsed, products), force)
    return status.where(F.col("reason").isNotNull()).select("page_id", "source", "reason")


def page_rejects(landed: DataFrame, products: DataFrame, force: bool = False) -> DataFrame:
    """Every rejected page once, with the first reason that applies to it."""
    return put_call_rejects(landed, force).unionByName(
        position_rejects(landed, products, force))


def reject_reason_summary(landed: DataFrame, products: DataFrame,
                          force: bool = False) -> DataFrame:
    """Rejected pages per source and reason, and their share of the source's pages."""
    rejects = page_rejects(landed, products, force)
    per = rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("pages"))
    totals = (landed.select("source", "page_id").distinct()
              .groupBy("source").agg(F.count(F.lit(1)).alias("total")))
    return (per.join(totals, "source")
            .select("source", "reason", "pages",
                    (F.col("pages") / F.col("total")).alias("share")))


def fetch_retry_stats(landed: DataFrame, products: DataFrame) -> DataFrame:
    """Per source and exchange day: pages fetched, how many showed that day's figures,
    and when the first such page was fetched."""
    p = pc.page_facts(landed)
    pc_pages = p.select(
        "page_id", "source", "fetched_at", "local_date",
        F.coalesce(pc.reject_reason(force=True).isNull() & F.col("fresh"),
                   F.lit(False)).alias("fresh"))
    parsed = _position_facts(landed, products)
    status = pos.page_status(parsed, pos.blocks_of(parsed, products), force=True)
    local = parsed.select("page_id", "local_date").distinct()
    pos_pages = status.join(local, "page_id").select(
        "page_id", "source", "fetched_at", "local_date",
        F.coalesce(F.col("reason").isNull() & (F.col("page_date") == F.col("local_date")),
                   F.lit(False)).alias("fresh"))
    pages = pc_pages.unionByName(pos_pages).distinct()
    return pages.groupBy("source", "local_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("fresh").alias("fresh_fetches"),
        F.min(F.when(F.col("fresh"), F.col("fetched_at"))).alias("first_fresh_at"))


def landing_cleanup(landed: DataFrame, products: DataFrame) -> DataFrame:
    """What each landed file is still needed for, and what can be deleted of it.

    A page is `unreadable` if even a forced load rejects it, `in_use` if a load, forced or not,
    takes a row from it, and `superseded` otherwise. All rows of a superseded page can go, and
    of any other page all copies but one.
    """
    checkpoint_root(landed.sparkSession)
    put_call = pc.page_facts(landed).checkpoint(eager=True)
    positions = _position_facts(landed, products)
    blocks = pos.blocks_of(positions, products)
    status = pos.page_status(positions, blocks, force=True)
    unreadable = pc.rejects_of(put_call, force=True).select("page_id").unionByName(
        status.where("reason is not null").select("page_id"))
    used = [df.select("page_id") for force in (False, True)
            for df in (pc.batch(landed, force, facts=put_call), pos.batch(positions, products, force, blocks=blocks))]
    used = used[0].unionByName(used[1]).unionByName(used[2]).unionByName(used[3])
    known = (unreadable.withColumn("status", F.lit("unreadable")).unionByName(used.withColumn("status", F.lit("in_use")))
             .groupBy("page_id").agg(F.max("status").alias("status")))  # unreadable comes last, and first
    pages = landed.groupBy("page_id", "source").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("body")).alias("size"))
    pages = pages.join(known, "page_id", "left").withColumn("status", F.coalesce("status", F.lit("superseded")))
    freed = F.col("n") - F.when(F.col("status") == "superseded", 0).otherwise(1)
    return pages.select("page_id", "source", "status", freed.alias("freed_rows"),
                        (freed * F.col("size")).alias("freed_bytes"))

"""Incremental ingest of pages as they land (Structured Streaming).

Pages are taken in the order in which they landed (see `slices`). Each micro-batch runs the
batch extraction on its own pages (a page is one row and never spans batches) and adds its
rows to the stored tables, in which the page fetched last counts. So the final tables do not
depend on how pages are split into micro-batches. There is no watermark: a page that lands
late still applies, since every page may correct old dates.

Progress lives in the checkpoint folder; the target tables are the only other state. A
micro-batch reads none of them, so it costs the same however much they hold. One that is
replayed after a failure adds rows that are there already, which changes nothing.

What a batch extracts from its pages is checkpointed before use: several tables take rows from
it, and the plans behind them would otherwise each hold the whole extraction.
"""

from pyspark.sql import DataFrame, SparkSession

from chipbook.operators import merge as mg
from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from chipbook.plans import jobs
from chipbook.plans import rejects as rj
from chipbook.schemas import PC_FIELDS, POSITION_HISTORY
from chipbook.streaming.slices import run_in_landing_order


def put_call_batch_fn(spark, initial: DataFrame, target: str, rejects_path: str):
    """What the put/call stream does with each batch of pages."""
    def run(pages: DataFrame, batch_id: int) -> None:
        facts = pc.page_facts(pages).checkpoint()
        batch = pc.batch(pages, force=False, facts=facts).drop("row_idx")
        jobs.merge_into(spark, initial, batch, jobs.PC_KEYS, PC_FIELDS, target)
        jobs.update_rejects(spark, facts.withColumn("reason", pc.reject_reason()), rejects_path)
    return run


def position_batch_fn(spark, products: DataFrame, initial: DataFrame,
                      initial_archive: DataFrame, target: str, archive_path: str,
                      rejects_path: str, audit_path: str):
    """What the positions stream does with each batch of pages."""
    def run(pages: DataFrame, batch_id: int) -> None:
        parsed = pos.page_facts(pages, products).checkpoint()
        blocks = pos.blocks_of(parsed, products).persist()
        batch = pos.batch(parsed, products, force=False, blocks=blocks)
        jobs.merge_into(spark, initial, batch, jobs.POS_KEYS, POSITION_HISTORY.fieldNames(), target)
        landed_pages = jobs.archive_batch(pages, products, facts=parsed, blocks=blocks)
        jobs.archive_into(spark, initial_archive, landed_pages, archive_path)
        jobs.update_rejects(spark, pos.page_status(parsed, blocks), rejects_path)
        jobs.role_audit(spark, audit_path).add(jobs.audit_rows(blocks).distinct())
        blocks.unpersist()
    return run


def _begun(spark: SparkSession, target: str, initial: DataFrame, keys, columns) -> DataFrame:
    """The history at `target`, begun with `initial` if no page has landed yet."""
    if not jobs.table_exists(spark, target):
        none = mg.with_bookkeeping(initial.limit(0))
        jobs.merge_into(spark, initial, none, keys, columns, target)
    return jobs.read_stored(spark, target, columns)


def put_call_ingest_stream(spark: SparkSession, landing: str, initial: DataFrame,
                           root: str, batches: int = None) -> DataFrame:
    """Put/call stream into `root`/pc_history; returns the table when all is processed."""
    jobs.checkpoint_root(spark)
    target = f"{root}/pc_history"
    run_in_landing_order(spark, landing, put_call_batch_fn(spark, initial, target, f"{root}/rejects"),
                         f"{root}/_checkpoint", "put_call_ingest_stream", pc.SOURCE, batches)
    return _begun(spark, target, initial, jobs.PC_KEYS, PC_FIELDS)


def position_ingest_stream(spark: SparkSession, landing: str, products: DataFrame,
                           initial: DataFrame, initial_archive: DataFrame, root: str,
                           batches: int = None) -> DataFrame:
    """Positions stream into `root`; returns the history when all is processed."""
    jobs.checkpoint_root(spark)
    target = f"{root}/position_history"
    fn = position_batch_fn(spark, products, initial, initial_archive, target,
                           f"{root}/page_archive", f"{root}/rejects", f"{root}/role_audit")
    run_in_landing_order(spark, landing, fn, f"{root}/_checkpoint", "position_ingest_stream", pos.SOURCE, batches)
    return _begun(spark, target, initial, jobs.POS_KEYS, POSITION_HISTORY.fieldNames())


def reject_stream(spark: SparkSession, landing: str, products: DataFrame, root: str,
                  batches: int = None) -> DataFrame:
    """Stream of rejected pages into `root`/rejects; returns that table, each page once."""
    def run(pages: DataFrame, batch_id: int) -> None:
        jobs.update_rejects(spark, rj.page_rejects(pages, products), f"{root}/rejects")

    run_in_landing_order(spark, landing, run, f"{root}/_checkpoint", "reject_stream", None, batches)
    return jobs.read_rejects(spark, f"{root}/rejects")

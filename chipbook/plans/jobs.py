"""Whole ingest jobs: landed pages to merged histories, archive and side tables.

The stored tables are those of `steps`: several jobs may write one at the same time. Of the
rows of a key, the one of the page fetched last counts (then the greatest page_id), whichever
job wrote it. Rows that predate the jobs have no page and give way to any other.
"""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.operators import merge as mg
from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from chipbook.operators.common import bounded_broadcast
from chipbook.plans.steps import Table
from chipbook.schemas import PAGE_ARCHIVE, PC_FIELDS, PC_HISTORY, POSITION_HISTORY, REJECTS
from chipbook.sources.landing import decoded_text, enable_charsets

PC_KEYS = ["date"]
POS_KEYS = ["product", "date"]
PC_COLUMNS = PC_FIELDS
POS_COLUMNS = POSITION_HISTORY.fieldNames()
ARCHIVE_COLUMNS = PAGE_ARCHIVE.fieldNames()


# ------------------------------------------------------------ storage

def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (spark.checkpoint.dir).

    Only a local-mode session without one gets a fresh temporary folder of
    its own, since there the driver's disk is the executors' disk; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="chipbook-checkpoint-")
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for the outputs of one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_TYPES = {f.name: f.dataType for s in (PC_HISTORY, POSITION_HISTORY, PAGE_ARCHIVE) for f in s}
_TYPES.update({"page_id": T.LongType(), "fetched_at": T.TimestampType()})


def stored_table(spark: SparkSession, path: str, keys) -> Table:
    """A history or archive, in which the page fetched last counts for each key."""
    return Table(spark, path, tuple(keys), tuple(mg.BOOKKEEPING))


def table_exists(spark: SparkSession, path: str) -> bool:
    return Table(spark, path).exists()


def read_stored(spark: SparkSession, path: str, columns, bookkeeping=True, day: str = None) -> DataFrame:
    """A history or archive written by these jobs, with a declared schema; with `day`, only that date."""
    cols = list(dict.fromkeys([*columns, *mg.BOOKKEEPING]))
    schema = T.StructType([T.StructField(c, _TYPES[c]) for c in cols])
    rows = stored_table(spark, path, POS_KEYS if "product" in cols else PC_KEYS).read(schema, day)
    return rows if bookkeeping else rows.select(*columns)


def merge_into(spark: SparkSession, stored: DataFrame, batch: DataFrame, keys, columns,
               target: str) -> None:
    """Merge `batch` into the table at `target`, which begins with the rows of `stored`."""
    table = stored_table(spark, target, keys)
    if table.exists():
        table.add(batch.select(*columns, *mg.BOOKKEEPING))
    else:
        table.add(mg.merge_history(stored, batch, keys, columns))


def archive_into(spark: SparkSession, archive: DataFrame, pages: DataFrame, target: str) -> None:
    """Merge archived pages into the table at `target`, which begins with the rows of `archive`."""
    table = stored_table(spark, target, PC_KEYS)
    table.add(pages if table.exists() else merge_archive(archive, pages))


def quarantine(spark: SparkSession, path: str) -> Table:
    """The latest verdict on each page: its reason to be set aside, or none if it was accepted."""
    return Table(spark, path, ("page_id",))


def update_rejects(spark: SparkSession, status: DataFrame, path: str) -> None:
    """Note the verdicts of `status` (page_id, source, reason) in the quarantine at `path`.

    What it holds already isn't read, so a small batch stays cheap. A page without a reason
    was accepted, and thereby leaves the quarantine if it was there.
    """
    quarantine(spark, path).add(status.select(*REJECTS.fieldNames()).distinct())


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The pages that are set aside now, each with its reason."""
    return quarantine(spark, path).read(REJECTS).where("reason is not null")


def role_audit(spark: SparkSession, path: str) -> Table:
    """The side table of rows whose role label doesn't match their place."""
    return Table(spark, path, tuple(AUDIT_KEYS))


def write_counts(spark: SparkSession, counts: dict, path: str) -> None:
    """Keep a run's counts of written, inserted and modified records beside its history."""
    Table(spark, path).add(spark.createDataFrame([counts]))


def _counts(stored: DataFrame, batch: DataFrame, keys, values, target: str) -> dict:
    """Upsert counts, computed before the write (the lazy plan reads the target)."""
    row = mg.upsert_counts(mg.history_diff(stored, batch, keys, values), target).first()
    return row.asDict()


# ------------------------------------------------------------ put/call

def put_call_ingest(spark: SparkSession, landed: DataFrame, stored: DataFrame,
                    target: str, rejects_path: str, force: bool = False,
                    start=None, facts: DataFrame = None) -> dict:
    """Landed put/call pages merged into the date-keyed history at `target`.

    Rejected pages (with their first reason) are appended to `rejects_path`
    and stay in the landing area. Returns written/inserted/modified counts.
    `facts` may pass in what `put_call.page_facts` found on these pages.
    """
    checkpoint_root(spark)
    facts = pc.page_facts(landed).checkpoint(eager=True) if facts is None else facts
    batch = pc.batch(landed, force, start, facts=facts).drop("row_idx").checkpoint(eager=True)
    counts = _counts(stored, batch, PC_KEYS, PC_COLUMNS[1:], "pc_history")
    merge_into(spark, stored, batch, PC_KEYS, PC_COLUMNS, target)
    status = facts.withColumn("reason", pc.reject_reason(force))
    update_rejects(spark, status, rejects_path)
    return counts


# ------------------------------------------------------------ positions

def archive_batch(landed: DataFrame, products: DataFrame, force: bool = False,
                  start=None, facts: DataFrame = None, blocks: DataFrame = None) -> DataFrame:
    """Accepted positions pages, one per page date: latest fetched_at, then page_id.

    The winners (one row per date) are found on the extracted facts; only
    then are their bodies decoded, through a size-checked broadcast
    semi-join, so page bodies are not shuffled.
    """
    parsed = pos.parse_positions(landed) if facts is None else facts
    rows = pos.accepted_rows(parsed, products, force, blocks)
    pages = rows.select("page_id", "fetched_at", "date").distinct()
    win = pages.groupBy("date").agg(F.max(F.struct("fetched_at", "page_id")).alias("w"))
    win = win.select("date", "w.fetched_at", "w.page_id")
    if start is not None:
        win = win.where(F.col("date") >= F.lit(start).cast("date"))
    checkpoint_root(landed.sparkSession)
    win = win.checkpoint(eager=True)
    enable_charsets(landed.sparkSession)
    body = (landed.where(F.col("source") == pos.SOURCE).select("page_id", "body")
            .join(bounded_broadcast(win.select("page_id")), "page_id", "left_semi")
            .select("page_id", decoded_text(F.col("body")).alias("html_content"))
            .dropDuplicates(["page_id"]))
    return win.join(body, "page_id").select("date", "html_content", "fetched_at", "page_id")


def merge_archive(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Archive after a batch: a stored page with a later fetch is kept, else replaced."""
    stored = mg.with_bookkeeping(stored).select(*ARCHIVE_COLUMNS, "page_id")
    s = stored.select(F.col("date"), F.col("fetched_at").alias("s_at"),
                      F.col("page_id").alias("s_id"))
    b = batch.join(s, "date", "left")
    beats = (F.col("s_at").isNull() | (F.col("fetched_at") > F.col("s_at"))
             | ((F.col("fetched_at") == F.col("s_at"))
                & (F.col("s_id").isNull() | (F.col("page_id") >= F.col("s_id")))))
    winners = b.where(beats).select(*ARCHIVE_COLUMNS, "page_id")
    kept = stored.join(winners.select("date"), "date", "left_anti")
    return kept.select(*ARCHIVE_COLUMNS, "page_id").unionByName(winners)


def position_ingest(spark: SparkSession, landed: DataFrame, products: DataFrame,
                    stored: DataFrame, archive: DataFrame, target: str, archive_path: str,
                    rejects_path: str, audit_path: str, force: bool = False,
                    start=None, facts: DataFrame = None) -> dict:
    """Landed positions pages merged into the (product, date)-keyed history.

    Also archives accepted pages by page date, appends rejected pages and
    role-label audit rows to their side tables, and returns the counts.
    `facts` may pass in what `positions.page_facts` found on these pages.
    """
    checkpoint_root(spark)
    parsed = pos.page_facts(landed, products).checkpoint(eager=True) if facts is None else facts
    # One row per page and product block; used by the batch, the archive, rejects and audit.
    blocks = pos.blocks_of(parsed, products).persist()
    batch = pos.batch(parsed, products, force, start, blocks).checkpoint(eager=True)
    counts = _counts(stored, batch, POS_KEYS, POS_COLUMNS[2:], "position_history")
    merge_into(spark, stored, batch, POS_KEYS, POS_COLUMNS, target)
    pages = archive_batch(landed, products, force, start, facts=parsed, blocks=blocks)
    archive_into(spark, archive, pages, archive_path)
    update_rejects(spark, pos.page_status(parsed, blocks, force), rejects_path)
    role_audit(spark, audit_path).add(audit_rows(blocks).distinct())
    blocks.unpersist()
    return counts


def at_once(spark: SparkSession, *loads: Callable[[], object]) -> list:
    """Run several loads at the same time and return their results; the first error is raised."""
    with ThreadPoolExecutor(len(loads)) as pool:
        return [x.result() for x in [pool.submit(inheritable_thread_target(spark)(load)) for load in loads]]


AUDIT_KEYS = ["page_id", "product", "role"]


def audit_rows(blocks: DataFrame) -> DataFrame:
    roles = [F.struct(F.lit(role).alias("role"),
                      F.col("dealer_row" if role == "prop" else f"{role}_row").alias("row_idx"),
                      F.col(f"{role}_label_ok").alias("ok"))
             for role, _ in pos.ROLES]
    df = blocks.select("page_id", "product", F.explode(F.array(*roles)).alias("a"))
    return df.where(~F.col("a.ok")).select("page_id", "product", "a.role", "a.row_idx")

"""Every query of the engine over a folder of tables, as `f(spark, folder, **params)`.

The folder holds one Parquet dataset per table, named `<table>.parquet`:
landed_pages, products, pc_history, position_history and page_archive.
Jobs that write (the ingest jobs) put their tables in a fresh folder under
the session's checkpoint folder and return what they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipbook.functions.formats import local_clock, local_date
from chipbook.operators import latest as lt
from chipbook.operators import merge as mg
from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from chipbook.operators import report as rp
from chipbook.operators import timeline as tl
from chipbook.operators.common import bounded_broadcast
from chipbook.plans import jobs
from chipbook.plans import rejects as rj
from chipbook.plans.steps import Table
from chipbook.schemas import PC_FIELDS, POSITION_HISTORY, POSITION_VALUES, REJECTS
from chipbook.sources import landing
from chipbook.sources.stored import read_table
from chipbook.streaming import ingest, reports


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_landed(spark, _path(folder, "landed_pages"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, _path(folder, name), name)


# ------------------------------------------------------------ landing

def decode_landed_pages(spark, folder):
    """One row per landed file with its text: UTF-8 when valid, else Big5."""
    return landing.decode_landed_pages(landing.read_landed_once(spark, _path(folder, "landed_pages")))


def landing_dedupe(spark, folder):
    """How many copies of each landed file arrived."""
    return landing.landing_dedupe(landed(spark, folder))


def local_date_clock(spark, folder):
    """Exchange-local (UTC+8) date and clock of every page's fetch."""
    df = landed(spark, folder).select("page_id", "fetched_at").distinct()
    return df.select("page_id", local_date(F.col("fetched_at")).alias("local_date"),
                     local_clock(F.col("fetched_at")).alias("local_clock"))


# ------------------------------------------------------------ put/call

def page_format_route(spark, folder):
    """Whether each put/call page is HTML or delimited text."""
    return pc.page_format_route(landed(spark, folder))


def page_clean_lines(spark, folder):
    """The trimmed, non-blank lines of every delimited put/call page."""
    return pc.page_clean_lines(landed(spark, folder))


def date_token_test(spark, folder):
    """The first token of each clean line and whether it is shaped like a date."""
    return pc.date_token_test(landed(spark, folder))


def preamble_skip(spark, folder):
    """The index of the first data line of each delimited page (NULL: no_date_row)."""
    return pc.preamble_skip(landed(spark, folder))


def field_split(spark, folder):
    """The fields of every data line, split by the page's separator (quote-aware commas or white space)."""
    return pc.field_split(landed(spark, folder))


def width_check(spark, folder):
    """Field count of the first data line, the longest line, and whether the page is seven wide."""
    return pc.width_check(landed(spark, folder))


def put_call_delimited_rows(spark, folder):
    """The seven named texts of each data line of well-formed delimited pages."""
    return pc.put_call_delimited_rows(landed(spark, folder))


def html_table_rows(spark, folder):
    """Every table of each HTML put/call page as ordered rows of cell texts."""
    return pc.html_table_rows(landed(spark, folder))


def data_table_pick(spark, folder):
    """Which table of each HTML page holds the figures, and how many data rows it has."""
    return pc.data_table_pick(landed(spark, folder))


def put_call_span_tables(spark, folder):
    """HTML put/call tables laid out as grids, header sections and spanning cells expanded."""
    return pc.span_table_rows(landed(spark, folder))


def put_call_span_pick(spark, folder):
    return pc.span_table_pick(landed(spark, folder))


def put_call_page_rows(spark, folder):
    """Typed put/call rows of every page that passes the format and value rules."""
    return pc.put_call_page_rows(landed(spark, folder))


def freshness_gate(spark, folder):
    """Each page's newest date against its fetch date in exchange time."""
    return pc.freshness_gate(landed(spark, folder))


def keep_last_write(spark, folder, force=False):
    """The winning page and row of every trading date among accepted pages."""
    return pc.keep_last_write(landed(spark, folder), force)


def put_call_dry_run(spark, folder, force=False):
    """Every row the put/call job would write, writing nothing."""
    return pc.dry_run(landed(spark, folder), force)


def put_call_revisions(spark, folder):
    """Trading dates whose figures differ between pages (revised preliminary figures)."""
    return pc.put_call_revisions(landed(spark, folder))


def pc_batch(spark, folder, force=False, start=None):
    return pc.batch(landed(spark, folder), force, start).drop("row_idx")


def pc_history_diff(spark, folder, force=False):
    """What the put/call merge does to each stored date: inserted, modified, unchanged or kept."""
    stored = table(spark, folder, "pc_history")
    return mg.history_diff(stored, pc_batch(spark, folder, force), jobs.PC_KEYS, PC_FIELDS[1:])


def _put_call_job(spark, folder, force, start, name, facts=None):
    run = jobs.run_folder(spark, name)
    target = f"{run}/pc_history"
    counts = jobs.put_call_ingest(spark, landed(spark, folder), table(spark, folder, "pc_history"),
                                  target, f"{run}/rejects", force=force, start=start, facts=facts)
    jobs.write_counts(spark, counts, f"{run}/counts")
    return jobs.read_stored(spark, target, PC_FIELDS)


def put_call_ingest(spark, folder, force=False):
    """Run the put/call job into a fresh folder and return the new history."""
    return _put_call_job(spark, folder, force, None, "put_call_ingest")


def put_call_backfill(spark, folder, start=None):
    """Forced put/call load of the pages' rows dated on or after `start`."""
    return _put_call_job(spark, folder, True, start, "put_call_backfill")


# ------------------------------------------------------------ positions

def products(spark, folder):
    return table(spark, folder, "products")


def position_page_date(spark, folder):
    """The date printed on each positions page."""
    return pos.position_page_date(landed(spark, folder))


def position_block_rows(spark, folder):
    """The ordered 12bk rows of each positions page with their value cells and texts."""
    return pos.position_block_rows(landed(spark, folder))


def product_anchor_find(spark, folder):
    """The product name that opens each block."""
    return pos.product_anchor_find(landed(spark, folder))


def lenient_integer(spark, folder):
    """Printed net open interest texts turned into integers by the lenient rule."""
    return pos.lenient_integer(landed(spark, folder))


def net_value_pick(spark, folder):
    """The net value of every 12bk row and whether it defaulted to zero."""
    return pos.net_value_pick(landed(spark, folder))


def weekend_gate(spark, folder):
    """Whether each positions page was fetched on a weekend in exchange time."""
    return pos.weekend_gate(landed(spark, folder))


def product_code_join(spark, folder):
    """Blocks of dictionary products with their product codes."""
    return pos.product_code_join(landed(spark, folder), products(spark, folder))


def role_block_assign(spark, folder):
    """Dealer, trust and foreign rows of each kept block, by position."""
    return pos.role_block_assign(landed(spark, folder), products(spark, folder))


def role_pivot(spark, folder):
    """The three institutional nets of each page and product."""
    return pos.role_pivot(landed(spark, folder), products(spark, folder))


def position_page_rows(spark, folder):
    """Institutional and retail net positions per accepted page and product."""
    return pos.position_page_rows(landed(spark, folder), products(spark, folder))


def broken_markup_positions(spark, folder):
    """The same rows read through a forgiving HTML tree, for broken or nested markup."""
    return pos.broken_markup_positions(landed(spark, folder), products(spark, folder))


def role_label_audit(spark, folder):
    """Rows whose position in a block does not match their role label."""
    return pos.role_label_audit(landed(spark, folder), products(spark, folder))


def defaulted_value_audit(spark, folder):
    """Role values that silently became zero, with the cause."""
    return pos.defaulted_value_audit(landed(spark, folder), products(spark, folder))


def position_revisions(spark, folder):
    """Product days whose nets differ between pages (corrections)."""
    return pos.position_revisions(landed(spark, folder), products(spark, folder))


def position_batch(spark, folder, force=False, start=None):
    return pos.batch(pos.parse_positions(landed(spark, folder)), products(spark, folder), force,
                     start)


def position_history_diff(spark, folder, force=False):
    """What the positions merge does to each stored product and date."""
    stored = table(spark, folder, "position_history")
    return mg.history_diff(stored, position_batch(spark, folder, force), jobs.POS_KEYS,
                           POSITION_VALUES)


def archive_reparse(spark, folder):
    """Positions re-derived from the archived pages."""
    return pos.archive_reparse(table(spark, folder, "page_archive"), products(spark, folder))


def archive_reparse_diff(spark, folder):
    """What re-deriving every archived page would do to the stored positions history.

    The same per-key statuses as position_history_diff, with the re-derived
    rows of the archive as the batch: keys whose stored nets the current
    rules would change show as 'modified'.
    """
    stored = table(spark, folder, "position_history")
    batch = pos.archive_reparse_batch(table(spark, folder, "page_archive"),
                                      products(spark, folder))
    return mg.history_diff(stored, batch, jobs.POS_KEYS, POSITION_VALUES)


def raw_page_archive(spark, folder, force=False):
    """Write the archive merged with the accepted pages of the landing table, and return it."""
    target = f"{jobs.run_folder(spark, 'raw_page_archive')}/page_archive"
    merged = jobs.merge_archive(table(spark, folder, "page_archive"),
                                jobs.archive_batch(landed(spark, folder),
                                                   products(spark, folder), force))
    jobs.stored_table(spark, target, jobs.PC_KEYS).add(merged)
    return jobs.read_stored(spark, target, jobs.ARCHIVE_COLUMNS, bookkeeping=False)


def _position_job(spark, folder, force, start, name, facts=None):
    run = jobs.run_folder(spark, name)
    target = f"{run}/position_history"
    counts = jobs.position_ingest(spark, landed(spark, folder), products(spark, folder),
                                  table(spark, folder, "position_history"),
                                  table(spark, folder, "page_archive"), target,
                                  f"{run}/page_archive", f"{run}/rejects", f"{run}/role_audit",
                                  force=force, start=start, facts=facts)
    jobs.write_counts(spark, counts, f"{run}/counts")
    return jobs.read_stored(spark, target, POSITION_HISTORY.fieldNames())


def position_ingest(spark, folder, force=False):
    """Run the positions job into a fresh folder and return the new history."""
    return _position_job(spark, folder, force, None, "position_ingest")


def position_backfill(spark, folder, start=None):
    """Forced positions load of the pages' rows dated on or after `start`."""
    return _position_job(spark, folder, True, start, "position_backfill")


# ------------------------------------------------------------ both sources

def page_rejects(spark, folder, force=False):
    """Write the quarantine list as a side table in a fresh folder and return it."""
    path = f"{jobs.run_folder(spark, 'page_rejects')}/rejects"
    rj.page_rejects(landed(spark, folder), products(spark, folder), force).write.parquet(path)
    return spark.read.schema(REJECTS).parquet(path)


def reject_reason_summary(spark, folder, force=False):
    """Rejected pages per source and reason, and their share."""
    return rj.reject_reason_summary(landed(spark, folder), products(spark, folder), force)


def fetch_retry_stats(spark, folder):
    """Per source and exchange day, polls until that day's figures appeared."""
    return rj.fetch_retry_stats(landed(spark, folder), products(spark, folder))


def upsert_counts(spark, folder, force=False):
    """Records written, inserted and modified by both merges."""
    a = mg.upsert_counts(pc_history_diff(spark, folder, force), "pc_history")
    b = mg.upsert_counts(position_history_diff(spark, folder, force), "position_history")
    return a.unionByName(b)


def printed_products(spark, folder):
    """The product names that positions pages print, with their codes, pages and dates."""
    return tl.printed_products(landed(spark, folder), products(spark, folder))


def position_store_rebuild(spark, folder):
    """Write a positions store with unique keys and balanced nets; returns every key's origin.

    The store and the old rows of keys that nothing settles are tables of a fresh folder.
    """
    run = jobs.run_folder(spark, "position_store_rebuild")
    stored = table(spark, folder, "position_history")
    reparsed = pos.archive_reparse(table(spark, folder, "page_archive"), products(spark, folder),
                                   with_fetch=True)
    tl.rebuilt_positions(position_batch(spark, folder, force=True), reparsed,
                         stored).write.parquet(f"{run}/keys")
    keys = spark.read.parquet(f"{run}/keys")
    jobs.stored_table(spark, f"{run}/position_history", jobs.POS_KEYS).add(
        keys.where("origin <> 'unsettled'").select(*POSITION_HISTORY.fieldNames()))
    Table(spark, f"{run}/unsettled").add(
        stored.join(keys.where("origin = 'unsettled'"), jobs.POS_KEYS, "left_semi"))
    return keys


def figure_versions(spark, folder, force=False):
    """Every published figure with each value it has had and the time that value stood."""
    pages = landed(spark, folder)
    return tl.figure_versions(pc.dry_run(pages, force), pos.accepted_rows(
        pos.parse_positions(pages), products(spark, folder), force))


def refetch_days(spark, folder):
    """Trading days that both ingests leave incomplete: to load again from pages, or to fetch."""
    jobs.checkpoint_root(spark)
    pages = landed(spark, folder)
    put_call = pc.page_facts(pages).checkpoint(eager=True)  # each page is read once for both loads
    positions = pos.page_facts(pages, products(spark, folder)).checkpoint(eager=True)
    return tl.refetch_days(_put_call_job(spark, folder, False, None, "put_call_ingest", put_call),
                           _position_job(spark, folder, False, None, "position_ingest", positions),
                           pc.batch(pages, force=True, facts=put_call).drop("row_idx").checkpoint(eager=True),
                           pos.batch(positions, products(spark, folder), force=True).checkpoint(eager=True))


def market_days(spark, folder, force=False):
    """The report's headline figures as a daily series, with their changes."""
    return tl.market_days(put_call_ingest(spark, folder, force), position_ingest(spark, folder, force))


def landing_cleanup(spark, folder):
    """Write a landing table without what no load needs; returns what each file is needed for."""
    run = jobs.run_folder(spark, "landing_cleanup")
    rj.landing_cleanup(landed(spark, folder), products(spark, folder)).write.parquet(f"{run}/pages")
    pages = spark.read.parquet(f"{run}/pages")
    once = landing.read_landed_once(spark, _path(folder, "landed_pages"))
    gone = pages.where("status = 'superseded'").select("page_id")
    landing.write_landed(once.join(bounded_broadcast(gone), "page_id", "left_anti").select(*once.columns),
                         f"{run}/landed_pages.parquet")
    return pages


def biggest_moves(spark, folder, force=False):
    """The market in which each investor group moved its position most, on each trading day."""
    jobs.checkpoint_root(spark)
    return tl.biggest_moves(pos.page_facts(landed(spark, folder)).checkpoint(eager=True), force)


def extremes_since(spark, folder, force=False):
    """When each day's headline figures were last as high or as low."""
    return tl.extremes_since(market_days(spark, folder, force))


def overlapping_loads(spark, folder):
    """Run the scheduled positions load and a forced load of all other pages at once on one store."""
    run, pages = jobs.run_folder(spark, "overlapping_loads"), landed(spark, folder)
    scheduled = F.coalesce(~F.contains("url", F.lit("?")), F.lit(False))

    def load(which, force):
        return lambda: jobs.position_ingest(
            spark, pages.where(which), products(spark, folder), table(spark, folder, "position_history"),
            table(spark, folder, "page_archive"), f"{run}/position_history", f"{run}/page_archive",
            f"{run}/rejects", f"{run}/role_audit", force=force)

    jobs.at_once(spark, load(scheduled, False), load(~scheduled, True))
    return jobs.read_stored(spark, f"{run}/position_history", POSITION_HISTORY.fieldNames())


# ------------------------------------------------------------ streams

def put_call_ingest_stream(spark, folder):
    """The put/call job run incrementally in landing order, into a fresh folder."""
    return ingest.put_call_ingest_stream(spark, _path(folder, "landed_pages"), table(spark, folder, "pc_history"),
                                         jobs.run_folder(spark, "put_call_ingest_stream"))


def position_ingest_stream(spark, folder):
    """The positions job run incrementally in landing order, into a fresh folder."""
    return ingest.position_ingest_stream(
        spark, _path(folder, "landed_pages"), products(spark, folder), table(spark, folder, "position_history"),
        table(spark, folder, "page_archive"), jobs.run_folder(spark, "position_ingest_stream"))


def reject_stream(spark, folder):
    """Rejected pages set aside as they land, into a fresh folder."""
    return ingest.reject_stream(spark, _path(folder, "landed_pages"), products(spark, folder),
                                jobs.run_folder(spark, "reject_stream"))


def report_push_stream(spark, folder):
    """Each trading day's report, sent once as soon as landed pages hold its figures."""
    return reports.report_push_stream(spark, _path(folder, "landed_pages"), products(spark, folder),
                                      jobs.run_folder(spark, "report_push_stream"))


# ------------------------------------------------------------ stored tables

def stored_table_read(spark, folder):
    """The stored put/call history with its declared schema."""
    return table(spark, folder, "pc_history")


def key_filter(spark, folder, product=None, date=None):
    """Stored positions of one product, one date, both or neither."""
    return lt.filter_keys(table(spark, folder, "position_history"), product=product, date=date)


def latest_put_call(spark, folder, n=1):
    """The newest N put/call rows with their rank."""
    return lt.latest_put_call(table(spark, folder, "pc_history"), n)


def latest_positions(spark, folder, n=1, product=None):
    """The newest N positions of one product or all, with their rank."""
    return lt.latest_positions(table(spark, folder, "position_history"), n, product)


def latest_per_product(spark, folder):
    """The newest stored row of every product."""
    return lt.latest_per_product(table(spark, folder, "position_history"))


def archive_lookup(spark, folder, date=None):
    """The archived page of an exact date, or the newest one."""
    return lt.archive_lookup(table(spark, folder, "page_archive"), date)


def table_preview(spark, folder, table="pc_history"):
    """The five newest rows of a stored table as JSON records."""
    return rp.table_preview(read_table(spark, _path(folder, table), table))


def duplicate_key_audit(spark, folder):
    """Keys held by more than one stored row, with their distinct versions."""
    return rp.duplicate_key_audit(table(spark, folder, "pc_history"),
                                  table(spark, folder, "position_history"))


def net_sum_audit(spark, folder):
    """Stored position rows whose retail net does not balance the other three."""
    return rp.net_sum_audit(table(spark, folder, "position_history"))


def retail_net_derive(spark, folder):
    """Retail net derived as the negated sum of the institutional nets."""
    return rp.retail_net_derive(table(spark, folder, "position_history"))


def institutional_total(spark, folder):
    """The three institutions' net open interest together."""
    return rp.institutional_total(table(spark, folder, "position_history"))


def latest_snapshot(spark, folder):
    """The newest put/call, mtx and imtx rows side by side, each on its own."""
    return lt.latest_snapshot(table(spark, folder, "pc_history"),
                              table(spark, folder, "position_history"))


def snapshot_export(spark, folder):
    """The snapshot as one JSON document."""
    return rp.snapshot_export(table(spark, folder, "pc_history"),
                              table(spark, folder, "position_history"))


def json_records_export(spark, folder):
    """Write every stored position row as JSON lines in a fresh folder and return them."""
    pos_df = table(spark, folder, "position_history")
    path = f"{jobs.run_folder(spark, 'json_records_export')}/position_history.jsonl"
    rp.write_json_lines(rp.json_records(pos_df, pos_df.columns), path)
    return spark.read.text(path).withColumnRenamed("value", "json")


def daily_report(spark, folder, as_of=None):
    """The chat report; `as_of` defaults to 15:05 exchange time on the newest mtx day."""
    pc_df = table(spark, folder, "pc_history")
    pos_df = table(spark, folder, "position_history")
    return rp.daily_report(pc_df, pos_df, as_of)


def report_replay(spark, folder):
    """The report of every mtx trading day, each table read as of that day."""
    return rp.report_replay(table(spark, folder, "pc_history"),
                            table(spark, folder, "position_history"))


def signed_count_text(spark, folder):
    """Stored nets as signed counts with thousands separators."""
    return rp.signed_count_text(table(spark, folder, "position_history"))


def ratio_text(spark, folder):
    """Stored ratios with exactly two decimals."""
    return rp.ratio_texts(table(spark, folder, "pc_history"))


def date_label(spark, folder):
    """Trading dates labelled as the report prints them."""
    return rp.date_labels(table(spark, folder, "position_history"))


# DuckDB statement of local_date_clock: the fetch instant shifted to UTC+8.
LOCAL_DATE_CLOCK_SQL = """
select page_id,
       cast(timezone('UTC', fetched_at) + interval 8 hour as date) as local_date,
       strftime(timezone('UTC', fetched_at) + interval 8 hour, '%H:%M:%S') as local_clock
from (select distinct page_id, fetched_at from landed_pages)
"""

# DuckDB statement of weekend_gate.
WEEKEND_GATE_SQL = """
select page_id, local_date, dayofweek(local_date) in (0, 6) as is_weekend
from (select distinct page_id,
             cast(timezone('UTC', fetched_at) + interval 8 hour as date) as local_date
      from landed_pages where source = 'positions')
"""

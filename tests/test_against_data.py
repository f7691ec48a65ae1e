"""The jobs over the given tables, against plain-Python rules and DuckDB statements."""

import datetime as dt
import os

import duckdb
import pytest

import brute
from chipbook.plans import folder
from chipbook.sources import landing

FOLDERS = ["sf0.01", "odd"]


def folder_path(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    return path


def expected(path):
    con = duckdb.connect()
    pages = con.sql(f"select page_id, source, timezone('UTC', fetched_at), body "
                    f"from '{path}/landed_pages.parquet'").fetchall()
    dictionary = dict(con.sql(f"select * from '{path}/products.parquet'").fetchall())
    rejects, pc_rows, pos_rows = {}, set(), set()
    for pid, source, fetched, body in pages:
        local = (fetched + dt.timedelta(hours=8)).date()
        _, text = brute.decode(bytes(body))
        if source == "put_call":
            reason, rows = brute.put_call_page(text)
            if reason is None:
                pc_rows |= {(pid, i) + r for i, r in enumerate(rows)}
                if max(r[0] for r in rows) < local:
                    reason = "stale"
        else:
            reason, vals, date = brute.positions_page(text, dictionary)
            if reason is None:
                pos_rows |= {(pid, date, p, a, b, c, -(a + b + c)) for p, (a, b, c) in vals.items()}
            if local.weekday() >= 5:
                reason = "weekend"
        if reason:
            rejects[pid] = (source, reason)
    return rejects, pc_rows, pos_rows


@pytest.mark.parametrize("name", FOLDERS)
def test_pages_against_plain_rules(spark, data_dir, name):
    path = folder_path(data_dir, name)
    rejects, pc_rows, pos_rows = expected(path)
    got = {r.page_id: (r.source, r.reason) for r in folder.page_rejects(spark, path).collect()}
    assert got == rejects
    got = {tuple(r)[:1] + tuple(r)[2:] for r in folder.put_call_page_rows(spark, path).collect()}
    assert got == pc_rows
    got = {(r.page_id, r.date, r.product, r.prop_net, r.itf_net, r.foreign_net, r.retail_net)
           for r in folder.position_page_rows(spark, path).collect()}
    assert got == pos_rows


def test_every_page_is_accepted_or_rejected_once(spark, data_dir):
    path = folder_path(data_dir, "sf0.01")
    rejects = folder.page_rejects(spark, path).select("page_id")
    assert rejects.count() == rejects.distinct().count()
    accepted_pc = folder.put_call_dry_run(spark, path).select("page_id").distinct()
    accepted_pos = folder.position_page_rows(spark, path).where("date is not null")
    accepted = accepted_pc.union(folder.position_batch(spark, path).select("page_id")).distinct()
    assert accepted.join(rejects, "page_id").count() == 0
    assert accepted_pos.count() > 0


def normal(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


SQL_CHECKS = {
    "landing_dedupe": (folder.landing_dedupe, landing.LANDING_DEDUPE_SQL),
    "local_date_clock": (folder.local_date_clock, folder.LOCAL_DATE_CLOCK_SQL),
    "weekend_gate": (folder.weekend_gate, folder.WEEKEND_GATE_SQL),
}


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("query", sorted(SQL_CHECKS))
def test_against_duckdb(spark, data_dir, folder_name, query):
    path = folder_path(data_dir, folder_name)
    fn, sql = SQL_CHECKS[query]
    con = duckdb.connect()
    con.sql("set timezone = 'UTC'")
    for table in ["landed_pages", "products", "pc_history", "position_history", "page_archive"]:
        con.sql(f"create view {table} as select * from '{path}/{table}.parquet'")
    want = sorted((tuple(normal(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
    got = sorted((tuple(normal(v) for v in r) for r in fn(spark, path).collect()), key=repr)
    assert got == want


def test_tree_path_agrees_on_well_formed_pages(spark, data_dir):
    path = folder_path(data_dir, "sf0.01")
    tree = {tuple(r) for r in folder.broken_markup_positions(spark, path).collect()}
    regex = {tuple(r) for r in folder.position_page_rows(spark, path).collect()}
    assert tree == regex
    grid = {(r.page_id, r.table_idx, r.row_idx, r.is_header, tuple(r.cells))
            for r in folder.put_call_span_tables(spark, path).collect()}
    rows = {(r.page_id, r.table_idx, r.row_idx, r.is_header, tuple(r.cells))
            for r in folder.html_table_rows(spark, path).collect()}
    assert grid == rows


def test_table_preview_formats_timestamps_in_utc(spark, data_dir):
    import json
    path = folder_path(data_dir, "sf0.01")
    rows = folder.table_preview(spark, path, table="page_archive").orderBy("rank").collect()
    want = duckdb.sql(
        "select date, strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%fZ') "
        f"from '{path}/page_archive.parquet' order by date desc limit 5").fetchall()
    assert [r.rank for r in rows] == list(range(1, len(want) + 1))
    for r, (date, stamp) in zip(rows, want):
        doc = json.loads(r.record)
        assert list(doc) == ["date", "html_content", "fetched_at"]
        assert (doc["date"], doc["fetched_at"]) == (str(date), stamp)

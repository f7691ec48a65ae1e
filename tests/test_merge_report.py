"""Keyed merges, their counts, the snapshot and the report, on rows built here."""

import datetime as dt
import json
from chipbook.operators import merge as mg
from chipbook.plans import jobs
from chipbook.schemas import PAGE_ARCHIVE, PC_HISTORY, POSITION_HISTORY
from conftest import ts

D = dt.date


# Every page, figure and product row here is made up for the test.
def positions(spark, rows):
    return spark.createDataFrame(rows, POSITION_HISTORY)


def batch_of(spark, rows, at="2025-04-18 08:00:00", page=1):
    df = positions(spark, rows)
    return df.selectExpr("*", f"timestamp'{at}' as fetched_at", f"cast({page} as bigint) as page_id")


STORED = [(D(2025, 1, 1), "mtx", 1, 1, 1, -3), (D(2025, 1, 2), "mtx", 2, 2, 2, -6),
          (D(2025, 1, 3), "mtx", 3, 3, 3, -9)]
UPDATE = [(D(2025, 1, 2), "mtx", 2, 2, 2, -6), (D(2025, 1, 3), "mtx", 3, 3, 4, -10),
          (D(2025, 1, 4), "mtx", 4, 4, 4, -12)]
KEYS, VALUES = ["product", "date"], ["prop_net", "itf_net", "foreign_net", "retail_net"]


def test_upsert_counts_and_replay(spark, tmp_path):
    stored, batch = positions(spark, STORED), batch_of(spark, UPDATE)
    diff = mg.history_diff(stored, batch, KEYS, VALUES)
    counts = mg.upsert_counts(diff, "position_history").first()
    assert (counts.written, counts.inserted, counts.modified) == (3, 1, 1)
    status = {r.date: (r.status, r.stored_rows) for r in diff.collect()}
    assert status == {D(2025, 1, 1): ("kept", 1), D(2025, 1, 2): ("unchanged", 1),
                      D(2025, 1, 3): ("modified", 1), D(2025, 1, 4): ("inserted", 0)}
    target = str(tmp_path / "position_history")
    jobs.merge_into(spark, stored, batch, KEYS, POSITION_HISTORY.fieldNames(), target)
    after = jobs.read_stored(spark, target, POSITION_HISTORY.fieldNames())
    again = mg.upsert_counts(mg.history_diff(after, batch, KEYS, VALUES), "p").first()
    assert (again.written, again.inserted, again.modified) == (3, 0, 0)
    first = sorted(tuple(r) for r in after.collect())
    assert sorted(r[:6] for r in first) == sorted([STORED[0]] + UPDATE)
    jobs.merge_into(spark, after, batch, KEYS, POSITION_HISTORY.fieldNames(), target)
    replay = sorted(tuple(r) for r in jobs.read_stored(spark, target,
                                                       POSITION_HISTORY.fieldNames()).collect())
    assert replay == first


def test_merge_replaces_every_stored_row_of_a_key_and_keeps_repeats(spark):
    stored = positions(spark, STORED + [STORED[2], STORED[0]])
    batch = batch_of(spark, [(D(2025, 1, 3), "mtx", None, 0, 0, None)])
    merged = mg.merge_history(stored, batch, KEYS, POSITION_HISTORY.fieldNames())
    got = sorted((tuple(r)[:6] for r in merged.collect()), key=repr)
    assert got == sorted([STORED[0], STORED[0], STORED[1],
                          (D(2025, 1, 3), "mtx", None, 0, 0, None)], key=repr)


def test_later_than_stored(spark):
    stored = batch_of(spark, [STORED[0]], at="2025-04-18 09:00:00", page=5)
    older = batch_of(spark, [STORED[0]], at="2025-04-18 08:00:00", page=9)
    newer = batch_of(spark, [STORED[0]], at="2025-04-18 09:00:00", page=6)
    assert mg.later_than_stored(stored, older, KEYS).count() == 0
    assert mg.later_than_stored(stored, newer, KEYS).count() == 1


PC_ROW = (D(2025, 4, 18), 120000, 100000, 120.0, 90500, 100000, 90.5)
MTX = (D(2025, 4, 18), "mtx", -1500, 200, -3000, 4300)
REPORT = """📊 期貨籌碼報告 (15:05:09)
日期：2025/04/18 (Fri)
🧮 PC ratio 未平倉比：90.50

💼 散戶未平倉（口數）
小台：+4,300
微台：–

📝 小台成分分解
自營商：-1,500
投信：+200
外資：-3,000
三大法人：-4,300"""


def test_archive_reparse_diff(spark):
    from chipbook.operators import positions as pos
    from chipbook.schemas import PAGE_ARCHIVE
    from conftest import products_df
    from test_positions import BLOCK, page
    archive = spark.createDataFrame(
        [(D(2025, 4, 18), page(BLOCK), ts("2025-04-18 08:00:00")),
         (D(2025, 4, 21), page(BLOCK, "日期2025/04/18"), ts("2025-04-21 08:00:00")),
         (D(2025, 4, 22), "<p>查無資料</p>", ts("2025-04-22 08:00:00"))], PAGE_ARCHIVE)
    batch = pos.archive_reparse_batch(archive, products_df(spark)).collect()
    assert [(r.date, r.product, r.retail_net) for r in batch] == [(D(2025, 4, 18), "mtx", 4300)]
    assert batch[0].fetched_at == ts("2025-04-21 08:00:00").astimezone().replace(tzinfo=None)
    stored = positions(spark, [(D(2025, 4, 18), "mtx", -1500, 200, -3000, 4299),
                               (D(2025, 4, 17), "mtx", 1, 1, 1, -3)])
    diff = {(r.date, r.status) for r in mg.history_diff(
        stored, pos.archive_reparse_batch(archive, products_df(spark)), KEYS, VALUES).collect()}
    assert diff == {(D(2025, 4, 18), "modified"), (D(2025, 4, 17), "kept")}


def test_ingest_twice_changes_nothing(spark, tmp_path):
    from chipbook.schemas import PAGE_ARCHIVE
    from conftest import landed_df, products_df
    from test_positions import BLOCK, FRIDAY, page
    from test_put_call import COMMA, FRESH
    pages = landed_df(spark, [(1, "put_call", FRESH, COMMA), (2, "put_call", FRESH, "junk"),
                              (3, "positions", FRIDAY, page(BLOCK)),
                              (4, "positions", FRIDAY, page(BLOCK.replace("外資", "x")))])
    root = str(tmp_path)
    pc0 = spark.createDataFrame([], PC_HISTORY)
    pos0 = positions(spark, [])
    arch0 = spark.createDataFrame([], PAGE_ARCHIVE)
    snapshots = []
    for _ in range(2):
        pc_now = (jobs.read_stored(spark, root + "/pc", PC_HISTORY.fieldNames())
                  if jobs.table_exists(spark, root + "/pc") else pc0)
        counts = jobs.put_call_ingest(spark, pages, pc_now, root + "/pc", root + "/rejects")
        pos_now = (jobs.read_stored(spark, root + "/pos", POSITION_HISTORY.fieldNames())
                   if jobs.table_exists(spark, root + "/pos") else pos0)
        arch_now = (jobs.read_stored(spark, root + "/arch", jobs.ARCHIVE_COLUMNS + ["page_id"],
                                     bookkeeping=False)
                    if jobs.table_exists(spark, root + "/arch") else arch0)
        jobs.position_ingest(spark, pages, products_df(spark), pos_now, arch_now, root + "/pos",
                             root + "/arch", root + "/rejects", root + "/audit")
        tables = [jobs.read_stored(spark, root + "/pc", PC_HISTORY.fieldNames()),
                  jobs.read_stored(spark, root + "/pos", POSITION_HISTORY.fieldNames()),
                  jobs.read_stored(spark, root + "/arch", PAGE_ARCHIVE.fieldNames(), bookkeeping=False),
                  jobs.read_rejects(spark, root + "/rejects"), jobs.role_audit(spark, root + "/audit").read()]
        snapshots.append([sorted(map(tuple, t.collect()), key=repr) for t in tables])
        snapshots[-1].append(counts)
    assert snapshots[0][:5] == snapshots[1][:5]
    assert snapshots[0][5] == {"target": "pc_history", "written": 1, "inserted": 1, "modified": 0}
    assert snapshots[1][5] == {"target": "pc_history", "written": 1, "inserted": 0, "modified": 0}
    assert len(snapshots[1][3]) == 1 and len(snapshots[1][4]) == 1


def test_backfill_from_a_start_date(spark, tmp_path):
    from conftest import landed_df
    from test_put_call import COMMA
    two_days = COMMA + '2025/4/17,"5","6",1.0,"7","8",2.0\n'
    pages = landed_df(spark, [(1, "put_call", "2025-06-01 08:00:00", two_days)])
    stored = spark.createDataFrame([(D(2025, 4, 17), 1, 1, 1.0, 1, 1, 1.0),
                                    (D(2025, 4, 18), 1, 1, 1.0, 1, 1, 1.0)], PC_HISTORY)
    jobs.put_call_ingest(spark, pages, stored, str(tmp_path / "pc"), str(tmp_path / "rej"),
                         force=True, start="2025-04-18")
    got = {r.date: (r.put_volume, r.page_id) for r in
           jobs.read_stored(spark, str(tmp_path / "pc"), PC_HISTORY.fieldNames()).collect()}
    assert got == {D(2025, 4, 17): (1, None), D(2025, 4, 18): (120000, 1)}
    jobs.put_call_ingest(spark, pages, stored, str(tmp_path / "pc2"), str(tmp_path / "rej2"))
    stale = {r.date: r.page_id for r in
             jobs.read_stored(spark, str(tmp_path / "pc2"), PC_HISTORY.fieldNames()).collect()}
    assert stale == {D(2025, 4, 17): None, D(2025, 4, 18): None}
    assert [r.reason for r in jobs.read_rejects(spark, str(tmp_path / "rej2")).collect()] == ["stale"]


def test_command_line_passes_options(spark, data_dir):
    import os
    from chipbook.__main__ import parse_args, run
    path = os.path.join(data_dir, "sf0.001")
    df = run(spark, parse_args(["latest_positions", path, "--n", "3", "--product", "mtx"]))
    rows = df.collect()
    assert len(rows) <= 3 and {r.product for r in rows} <= {"mtx"}
    report = run(spark, parse_args(["daily_report", path, "--as-of", "2025-04-18 07:05:09"]))
    assert report.first().report.startswith("📊 期貨籌碼報告 (15:05:09)")


def test_report_replay_against_plain_rules(spark, data_dir):
    import os
    import duckdb
    path = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    pcs = con.sql(f"select date, pc_oi_ratio from '{path}/pc_history.parquet'").fetchall()
    pos = con.sql(f"select date, product, retail_net from '{path}/position_history.parquet'").fetchall()
    from chipbook.plans import folder
    got = {r.date: r.report for r in folder.report_replay(spark, path).collect()}
    mtx_days = sorted({d for d, p, _ in pos if p == "mtx"})
    assert sorted(got) == mtx_days
    for d in mtx_days:
        earlier = [(x, r) for x, r in pcs if x <= d]
        best = max(x for x, _ in earlier) if earlier else None
        ratios = {r for x, r in earlier if x == best}
        line = got[d].splitlines()[2]
        assert any(line.endswith("–" if r is None else f"{r:.2f}") for r in ratios) or not earlier


def test_position_backfill_from_a_start_date(spark, tmp_path):
    from chipbook.operators import positions as pos
    from chipbook.schemas import PAGE_ARCHIVE
    from conftest import landed_df, products_df
    from test_positions import BLOCK, page
    pages = landed_df(spark, [
        (1, "positions", "2025-04-19 02:00:00", page(BLOCK)),
        (2, "positions", "2025-04-20 02:00:00", page(BLOCK.replace("-1,500", "9"), "日期2025/04/17"))])
    stored = positions(spark, [(D(2025, 4, 17), "mtx", 1, 1, 1, -3)])
    archive = spark.createDataFrame([], PAGE_ARCHIVE)
    root = str(tmp_path)
    jobs.position_ingest(spark, pages, products_df(spark), stored, archive, root + "/pos",
                         root + "/arch", root + "/rej", root + "/audit", force=True,
                         start="2025-04-18")
    got = {r.date: (r.prop_net, r.page_id) for r in
           jobs.read_stored(spark, root + "/pos", POSITION_HISTORY.fieldNames()).collect()}
    assert got == {D(2025, 4, 17): (1, None), D(2025, 4, 18): (-1500, 1)}
    dates = [r.date for r in jobs.read_stored(spark, root + "/arch", PAGE_ARCHIVE.fieldNames(), bookkeeping=False).collect()]
    assert dates == [D(2025, 4, 18)]
    assert pos.batch(pos.parse_positions(pages), products_df(spark)).count() == 0


def test_decoding_keeps_the_text_exactly(spark):
    from chipbook.sources.landing import decode_landed_pages
    from conftest import landed_df
    text = "\ufeff日期\r\n 2025/4/18 ,1\r\n"
    big5 = "臺指選擇權".encode("big5")
    rows = {r.page_id: (r.charset, r.text) for r in decode_landed_pages(landed_df(spark, [
        (1, "put_call", "2025-04-18 08:00:00", text),
        (2, "put_call", "2025-04-18 08:00:00", big5),
        (2, "put_call", "2025-04-18 08:00:00", big5),
        (3, "positions", "2025-04-18 08:00:00", b"")])).collect()}
    assert rows == {1: ("utf-8", text), 2: ("big5", "臺指選擇權"), 3: ("utf-8", "")}

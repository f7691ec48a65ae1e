"""The landing table: each file once, what can be deleted, and reports sent as pages land.

All pages are made up for these tests.
"""

import datetime as dt

from chipbook.plans.rejects import landing_cleanup
from chipbook.sources import landing
from chipbook.streaming.reports import report_push_stream
from conftest import landed_df, products_df, ts
from test_plans import shuffled_columns
from test_positions import BLOCK, page
from test_put_call import COMMA


def test_each_file_once_without_moving_its_text(spark, tmp_path):
    path = str(tmp_path / "landed")
    rows = [(i, "put_call", "2025-04-18 08:00:00", f"page {i}") for i in (1, 2, 3, 2, 4, 2)]
    landing.write_landed(landed_df(spark, rows).repartition(3), path)
    landing.write_landed(landed_df(spark, []), path + "-empty")
    once = landing.decode_landed_pages(landing.read_landed_once(spark, path))
    assert sorted((r.page_id, r.text) for r in once.collect()) == [(i, f"page {i}") for i in (1, 2, 3, 4)]
    assert not shuffled_columns(once) & {"body", "text"}
    assert landing.read_landed_once(spark, path + "-empty").count() == 0


def test_what_landed_files_are_needed_for(spark):
    pages = [
        (1, "put_call", "2025-04-18 08:00:00", COMMA),  # a later page says the same
        (1, "put_call", "2025-04-18 08:00:00", COMMA),
        (2, "put_call", "2025-04-18 09:00:00", COMMA),
        (2, "put_call", "2025-04-18 09:00:00", COMMA),
        (3, "put_call", "2025-04-20 09:00:00", COMMA),  # stale, so only a forced load takes it
        (4, "put_call", "2025-04-18 09:00:00", "junk"),
        (5, "positions", "2025-04-18 08:00:00", page(BLOCK)),
        (6, "positions", "2025-04-18 09:00:00", page(BLOCK)),
        (6, "positions", "2025-04-18 09:00:00", page(BLOCK))]
    got = {r.page_id: (r.status, r.freed_rows, r.freed_bytes)
           for r in landing_cleanup(landed_df(spark, pages), products_df(spark)).collect()}
    size, positions = len(COMMA.encode()), len(page(BLOCK).encode())
    assert got == {1: ("superseded", 2, 2 * size), 2: ("in_use", 1, size), 3: ("in_use", 0, 0), 4: ("unreadable", 0, 0),
                   5: ("superseded", 1, positions), 6: ("in_use", 1, positions)}


def test_a_report_is_sent_once_when_its_day_is_complete(spark, tmp_path):
    later = COMMA.replace("90.50", "91.25")
    pages = [
        (1, "put_call", "2025-04-18 08:00:00", COMMA, "2025-04-18 08:00:05"),
        (2, "put_call", "2025-04-18 09:00:00", later, "2025-04-18 09:00:05"),
        (3, "positions", "2025-04-18 08:30:00", page(BLOCK), "2025-04-18 09:00:10"),
        (4, "put_call", "2025-04-18 10:00:00", COMMA, "2025-04-18 10:00:05"),  # too late to change it
        (5, "positions", "2025-04-17 08:30:00", page(BLOCK, "日期2025/04/17"), "2025-04-18 11:00:00")]
    path = str(tmp_path / "landed")
    landed_df(spark, pages).write.parquet(path)
    for batches in (1, 5):
        sent = report_push_stream(spark, path, products_df(spark), str(tmp_path / f"out{batches}"), batches).collect()
        assert [(r.date, r.ready_at) for r in sent] == [
            (dt.date(2025, 4, 18), ts("2025-04-18 09:00:10").astimezone().replace(tzinfo=None))]
        assert "(17:00:10)" in sent[0].report and "91.25" in sent[0].report and "小台：+4,300" in sent[0].report

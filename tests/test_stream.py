"""The streaming jobs end where the batch jobs end, across a stop and restart."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chipbook.operators import positions as pos
from chipbook.plans import jobs
from chipbook.plans.rejects import page_rejects
from chipbook.schemas import PAGE_ARCHIVE, PC_HISTORY, POSITION_HISTORY
from chipbook.streaming import ingest, reports
from chipbook.streaming.slices import run_in_landing_order
from conftest import landed_df, products_df
from test_positions import BLOCK, page
from test_put_call import COMMA

D = dt.date


# Every page, figure and product row here is made up for the test.
def put_call_pages():
    later = COMMA.replace('"120,000"', '"7"')
    return [
        (1, "put_call", "2025-04-18 08:00:00", COMMA, "2025-04-18 08:00:05"),
        (2, "put_call", "2025-04-18 09:00:00", later, "2025-05-20 00:00:00"),
        (3, "put_call", "2025-04-19 09:00:00", COMMA, "2025-04-19 09:00:01"),
        (1, "put_call", "2025-04-18 08:00:00", COMMA, "2025-04-18 08:00:05"),
        (4, "put_call", "2025-04-18 08:30:00", "junk", "2025-04-18 08:30:01"),
        (5, "positions", "2025-04-18 08:00:00", page(BLOCK), "2025-04-18 08:00:02"),
        (6, "positions", "2025-04-18 10:00:00", page(BLOCK.replace("-1,500", "5")),
         "2025-04-18 10:00:02"),
        (7, "positions", "2025-04-19 02:00:00", page(BLOCK), "2025-04-19 02:00:02"),
        (6, "positions", "2025-04-18 10:00:00", page(BLOCK.replace("-1,500", "5")),
         "2025-04-18 10:00:02"),
    ]


def land(spark, rows, path):
    landed_df(spark, rows).coalesce(1).write.mode("append").parquet(path)


def test_streams_equal_batch_after_restart(spark, tmp_path):
    rows = put_call_pages()
    landing = str(tmp_path / "landing")
    initial_pc = spark.createDataFrame(
        [(D(2025, 4, 18), 1, 1, 1.0, 1, 1, 1.0), (D(2020, 1, 2), 2, 2, 2.0, 2, 2, 2.0)], PC_HISTORY)
    initial_pos = spark.createDataFrame([(D(2025, 4, 18), "mtx", 0, 0, 0, 0)], POSITION_HISTORY)
    initial_archive = spark.createDataFrame([], PAGE_ARCHIVE)
    products = products_df(spark)
    root = str(tmp_path / "out")
    rows.sort(key=lambda r: r[4])  # pages land in time order, some long after they were fetched
    for chunk in (rows[:2], rows[2:4]):
        land(spark, chunk, landing)
    ingest.put_call_ingest_stream(spark, landing, initial_pc, root + "/pc", batches=2)
    ingest.position_ingest_stream(spark, landing, products, initial_pos, initial_archive,
                                  root + "/pos", batches=1)
    ingest.reject_stream(spark, landing, products, root + "/rej", batches=2)
    for chunk in (rows[4:6], rows[6:]):
        land(spark, chunk, landing)
    pc_out = ingest.put_call_ingest_stream(spark, landing, initial_pc, root + "/pc", batches=2)
    pos_out = ingest.position_ingest_stream(spark, landing, products, initial_pos,
                                            initial_archive, root + "/pos", batches=2)
    rej_out = ingest.reject_stream(spark, landing, products, root + "/rej", batches=2)

    all_pages = landed_df(spark, rows)
    jobs.put_call_ingest(spark, all_pages, initial_pc, root + "/b/pc", root + "/b/pc_rej")
    jobs.position_ingest(spark, all_pages, products, initial_pos, initial_archive,
                         root + "/b/pos", root + "/b/arch", root + "/b/pos_rej",
                         root + "/b/audit")
    pc_batch = jobs.read_stored(spark, root + "/b/pc", PC_HISTORY.fieldNames())
    pos_batch = jobs.read_stored(spark, root + "/b/pos", POSITION_HISTORY.fieldNames())

    def rows_of(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows_of(pc_out) == rows_of(pc_batch)
    assert rows_of(pos_out) == rows_of(pos_batch)
    assert rows_of(rej_out) == rows_of(page_rejects(all_pages, products))
    got = {r.date: (r.put_volume, r.page_id) for r in pc_out.collect()}
    assert got[D(2025, 4, 18)] == (7, 2) and got[D(2020, 1, 2)] == (2, None)
    assert {(r.product, r.prop_net, r.page_id) for r in pos_out.collect()} == {("mtx", 5, 6)}
    archive = jobs.read_stored(spark, root + "/pos/page_archive", PAGE_ARCHIVE.fieldNames(),
                               bookkeeping=False).collect()
    assert [(r.date, "5</font>" in r.html_content) for r in archive] == [(D(2025, 4, 18), True)]


def test_pages_come_in_landing_order_also_after_a_restart(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    seen = []

    def take(pages, batch_id):
        if len(seen) == 5 and not failed:
            failed.append(batch_id)
            raise RuntimeError("made up: the job dies within a batch")
        seen.append((batch_id, sorted((r.landed_at, r.page_id) for r in pages.select("landed_at", "page_id").collect())))

    def minutes(which):
        return [(i, "put_call", "2025-04-18 08:00:00", "x", f"2025-04-18 09:{i // 2:02}:00") for i in which]

    failed = [0]
    land(spark, minutes([11, 3, 8, 1, 6]), landing)  # the files are in no order
    land(spark, minutes([0, 10, 2, 9, 4, 7, 5]), landing)
    run_in_landing_order(spark, landing, take, checkpoint, "order", batches=4)
    assert len(seen) == 4
    land(spark, minutes(range(12, 24)), landing)
    failed.clear()
    with pytest.raises(StreamingQueryException):
        run_in_landing_order(spark, landing, take, checkpoint, "order", batches=8)
    run_in_landing_order(spark, landing, take, checkpoint, "order", batches=8)
    run_in_landing_order(spark, landing, take, checkpoint, "order", batches=8)
    assert [i for i, _ in seen] == list(range(len(seen))) and len(seen) > 6
    pages = [page for _, batch in seen for page in batch]
    assert [i for _, i in pages] == list(range(24))  # each once, in order
    assert all(a[-1][0] < b[0][0] for (_, a), (_, b) in zip(seen, seen[1:]))


def test_a_span_in_few_files_is_shared_out(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for day in range(1, 9):  # a file a day; every page here is made up for the test
        land(spark, [(100 * day + i, "put_call", f"2025-04-0{day} 08:00:{i:02}", "junk") for i in range(20)], landing)
    shares = []

    def batch(pages, batch_id):
        shares.append(sorted(r["count"] for r in pages.groupBy(F.spark_partition_id()).count().collect()))

    run_in_landing_order(spark, landing, batch, str(tmp_path / "checkpoint"), "shares", batches=4)
    cores = spark.sparkContext.defaultParallelism
    assert sum(map(sum, shares)) == 160
    assert len(shares) == 4 and all(len(share) >= cores and share[-1] <= sum(share) / 2 for share in shares)


def test_reports_read_only_known_products(spark, monkeypatch):
    asked, parse = [], pos.parse_positions
    monkeypatch.setattr(pos, "parse_positions",
                        lambda landed, tree=False, names=None: asked.append(names) or parse(landed, tree, names))
    pages = landed_df(spark, [(1, "positions", "2025-04-18 08:00:00", page(BLOCK))])  # made up for the test
    found = reports.landed_figures(pages, products_df(spark)).collect()
    assert [(r.date, r.series, r["last"].prop_net) for r in found] == [(D(2025, 4, 18), "mtx", -1500)]
    assert [sorted(names) for names in asked] == [["小型臺指期貨", "微型臺指期貨", "臺指選擇權"]]

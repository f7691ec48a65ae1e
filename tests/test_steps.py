"""Stored tables: several writers, merged steps, reads of one date. All rows are made up."""

import datetime as dt
import threading

import pytest

from chipbook.plans import jobs
from chipbook.plans.steps import MERGE_AT, Table, VersionTaken
from chipbook.schemas import PAGE_ARCHIVE, POSITION_HISTORY

D = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(60)]
ROW = "date date, value long, fetched_at timestamp, page_id long"


def rows(spark, *values):
    """Rows of (date, value, hour of the fetch, page_id)."""
    at = [(d, v, h and dt.datetime(2024, 5, 1, h), p) for d, v, h, p in values]
    return spark.createDataFrame(at, ROW)


def table(spark, tmp_path, order=("fetched_at", "page_id")):
    return Table(spark, str(tmp_path / "table"), ("date",), order)


def found(df):
    return sorted((r.date, r.value) for r in df.collect())


def test_the_page_fetched_last_counts_whoever_writes_last(spark, tmp_path):
    t = table(spark, tmp_path)
    t.add(rows(spark, (D[0], 0, None, None), (D[0], 0, None, None), (D[1], 1, None, None)))
    t.add(rows(spark, (D[1], 3, 9, 7)))
    t.add(rows(spark, (D[1], 2, 8, 9), (D[2], 2, 8, 9)))
    assert found(t.read()) == [(D[0], 0), (D[0], 0), (D[1], 3), (D[2], 2)]


def test_without_an_order_the_later_write_counts(spark, tmp_path):
    t = table(spark, tmp_path, ())
    for value in range(3 * MERGE_AT):
        t.add(rows(spark, (D[0], value, 1, 1), (D[1 + value % 2], value, 1, 1)))
    last = 3 * MERGE_AT - 1
    assert found(t.read()) == [(D[0], last), (D[1], last - 1), (D[2], last)]


def test_many_writes_leave_few_steps(spark, tmp_path):
    t = table(spark, tmp_path)
    t.add(rows(spark, *[(d, -1, None, None) for d in D]))
    most = 0
    for i in range(50):
        t.add(rows(spark, (D[i], i, 9, i)))
        most = max(most, len(t.current()[1]))
    assert most <= 2 * MERGE_AT
    assert found(t.read()) == [(d, i if i < 50 else -1) for i, d in enumerate(D)]


def test_a_merge_that_dies_or_comes_late_loses_nothing(spark, tmp_path, monkeypatch):
    t = table(spark, tmp_path)
    for i in range(MERGE_AT - 1):
        t.add(rows(spark, (D[i], i, 9, i)))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_settled", lambda *args: 1 / 0)  # while the steps are put together
        with pytest.raises(ZeroDivisionError):
            t.add(rows(spark, (D[20], 20, 9, 20)))
    want = [(D[i], i) for i in (*range(MERGE_AT - 1), 20)]
    assert found(t.read()) == want
    old = t.current()[1]
    t._merge(old)
    t._merge(old)  # another writer's merge of the same steps
    assert len(t.current()[1]) == 1 and found(t.read()) == want


def test_only_one_writer_adds_a_version(spark, tmp_path):
    t = table(spark, tmp_path)
    t.add(rows(spark, (D[0], 0, 1, 1)))
    version, steps = t.current()
    t._add_version(version + 1, steps)
    with pytest.raises(VersionTaken):
        t._add_version(version + 1, [])
    assert t.current() == (version + 1, steps)


def test_writers_at_once_all_keep_their_rows(spark, tmp_path):
    t = table(spark, tmp_path)
    batches = [rows(spark, (D[i], i, 9, i), (D[59], i, 9, i)).coalesce(1) for i in range(12)]
    threads = [threading.Thread(target=t.add, args=(b,)) for b in batches]
    for x in threads:
        x.start()
    for x in threads:
        x.join()
    assert found(t.read()) == [(D[i], i) for i in range(12)] + [(D[59], 11)]


def test_a_lookup_by_date_opens_only_the_steps_that_hold_it(spark, tmp_path):
    path = str(tmp_path / "archive")
    for i in range(5):
        page = spark.createDataFrame([(D[i], f"page {i}", dt.datetime(2024, 5, 1, 9), i), (D[i + 30], "x", None, i)],
                                     "date date, html_content string, fetched_at timestamp, page_id long")
        jobs.archive_into(spark, spark.createDataFrame([], PAGE_ARCHIVE), page, path)
    one = jobs.read_stored(spark, path, jobs.ARCHIVE_COLUMNS, bookkeeping=False, day=str(D[3]))
    assert [r.html_content for r in one.collect()] == ["page 3"]
    assert len({f.rsplit("/", 2)[1] for f in one.inputFiles()}) == 1
    assert jobs.read_stored(spark, path, jobs.ARCHIVE_COLUMNS, day="1999-01-01").count() == 0


def test_two_loads_at_once_that_both_begin_the_history(spark, tmp_path):
    start = spark.createDataFrame([(D[0], "mtx", 1, 1, 1, -3), (D[0], "mtx", 1, 1, 1, -3), (D[1], "mtx", 1, 1, 1, -3)],
                                  POSITION_HISTORY)
    path, columns = str(tmp_path / "positions"), POSITION_HISTORY.fieldNames()
    t = jobs.stored_table(spark, path, jobs.POS_KEYS)
    for hour, day in ((8, D[1]), (9, D[2])):  # neither has seen the other's rows
        batch = spark.createDataFrame([(day, "mtx", hour, 0, 0, -hour, dt.datetime(2024, 5, 1, hour), hour)],
                                      start.schema.simpleString()[7:-1].replace(":", " ") + ", fetched_at timestamp, page_id long")
        t.add(jobs.mg.merge_history(start, batch, jobs.POS_KEYS, columns))
    got = sorted((r.date, r.prop_net) for r in jobs.read_stored(spark, path, columns).collect())
    assert got == [(D[0], 1), (D[0], 1), (D[1], 8), (D[2], 9)]

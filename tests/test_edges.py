"""Inputs at the edges of the page rules. All pages and histories here are made up."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from chipbook.functions import text as tx
from chipbook.operators import put_call as pc
from chipbook.plans import jobs
from chipbook.schemas import PC_FIELDS, PC_HISTORY
from conftest import landed_df


def one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


@pytest.mark.parametrize("line, fields", [
    (",a,b,c", ["", "a", "b", "c"]),
    ('"120"000,x', ["120000", "x"]),
    ('"1,234","say ""so""",', ["1,234", 'say "so"', ""]),
    ("a", ["a"]),
])
def test_comma_fields_keep_every_piece(spark, line, fields):
    assert one(spark, pc.split_comma, line) == fields


@pytest.mark.parametrize("source, text", [
    ("&ndash;&ensp;&times;", "– ×"), ("&#38;lt;", "&lt;"), ("&amp;amp;", "&amp;"),
    ("&#000000000065;&#x0000000041;", "AA"), ("&#99999999999;", "�"), ("&nosuch; & &;", "&nosuch; & &;"),
])
def test_character_references_are_decoded_once(spark, source, text):
    assert one(spark, tx.decode_entities, source) == text


def test_trim_is_linear_in_inner_white_space(spark):
    long = "　a" + " " * 1_000_000 + "b\t"
    one(spark, tx.trim_ws, "warm")
    start = time.time()
    assert one(spark, tx.trim_ws, long) == long[1:-1]
    assert time.time() - start < 5


def test_upper_case_header_cells_and_lone_commas(spark):
    head = "<table><tr><TH>title</TH></tr>"
    row = "<tr><td>2024/5/2</td>" + "<td>1</td>" * 5 + "<td>{}</td></tr></table>"
    df = landed_df(spark, [(1, "put_call", "2024-05-02 08:00:00", head + row.format("2")),
                           (2, "put_call", "2024-05-02 08:00:00", head + row.format(","))])
    got = {r.page_id: r.reason for r in
           pc.parse_put_call(df).select("page_id", pc.reject_reason().alias("reason")).collect()}
    assert got == {1: None, 2: "bad_value"}


def put_call_page(day, volume):
    return f"{day},{volume},2,50,3,4,75\n"


def test_a_write_that_died_leaves_the_history(spark, tmp_path):
    target, rejects = str(tmp_path / "pc"), str(tmp_path / "rejects")
    start = spark.createDataFrame([(dt.date(2020, 1, 2), 1, 1, 1.0, 1, 1, 1.0)], PC_HISTORY)

    def ingest(stored, day, page_id):
        page = landed_df(spark, [(page_id, "put_call", f"{day} 08:00:00", put_call_page(day.replace("-", "/"), 1))])
        jobs.put_call_ingest(spark, page, stored, target, rejects)
        return {str(r.date) for r in jobs.read_stored(spark, target, PC_FIELDS).collect()}

    (tmp_path / "pc" / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "pc" / "step-00" / "_temporary").mkdir(parents=True)
    assert not jobs.table_exists(spark, target)
    assert ingest(start, "2024-05-02", 1) == {"2020-01-02", "2024-05-02"}
    (tmp_path / "pc" / "step-02" / "_temporary").mkdir(parents=True)
    start.write.parquet(str(tmp_path / "pc" / "step-03"))  # whole, but in no version
    stored = jobs.read_stored(spark, target, PC_FIELDS)
    assert ingest(stored, "2024-05-03", 2) == {"2020-01-02", "2024-05-02", "2024-05-03"}


def test_an_accepted_page_leaves_the_quarantine(spark, tmp_path):
    target, rejects = str(tmp_path / "pc"), str(tmp_path / "rejects")
    start = spark.createDataFrame([], PC_HISTORY)
    page = landed_df(spark, [(7, "put_call", "2024-05-03 08:00:00", put_call_page("2024/5/2", 1))])
    jobs.put_call_ingest(spark, page, start, target, rejects)
    assert [(r.page_id, r.reason) for r in jobs.read_rejects(spark, rejects).collect()] == [(7, "stale")]
    counts = jobs.put_call_ingest(spark, page, start, target, rejects, force=True)
    assert jobs.read_rejects(spark, rejects).count() == 0
    assert counts["inserted"] == 1

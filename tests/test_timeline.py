"""Rebuilt stores, versions, gaps and daily changes on small rows made up for the tests."""

import random
from datetime import date, datetime, timedelta

from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from chipbook.operators import timeline as tl
from chipbook.plans import folder
from chipbook.schemas import STORED
from conftest import landed_df, products_df
from test_positions import BLOCK, page, row
from test_put_call import COMMA

PC = "date date, put_volume long, call_volume long, pc_volume_ratio double, put_oi long, call_oi long, pc_oi_ratio double"
NETS = "prop_net long, itf_net long, foreign_net long"
D = [date(2024, 5, day) for day in range(1, 8)]


def at(hour, day=1):
    return datetime(2024, 6, day, hour)


def test_rebuilt_positions_prefers_pages_and_keeps_every_key(spark):
    batch = spark.createDataFrame([(D[0], "mtx", 1, 2, 3, at(5)), (D[1], "mtx", 4, 4, 4, at(5))],
                                  f"date date, product string, {NETS}, fetched_at timestamp")
    archived = spark.createDataFrame(
        [(D[0], D[0], "mtx", 9, 9, 9, at(5)), (D[1], D[1], "mtx", 7, 7, 7, at(6)), (D[2], D[3], "mtx", 5, 5, 5, at(6))],
        f"archive_date date, date date, product string, {NETS}, fetched_at timestamp")
    stored = spark.createDataFrame(
        [(D[0], "mtx", 0, 0, 0), (D[4], "mtx", 1, 1, 1), (D[4], "mtx", 1, 1, 1),
         (D[5], "mtx", 1, 1, 1), (D[5], "mtx", 1, 1, None), (D[6], "mtx", 1, None, 1)],
        f"date date, product string, {NETS}")
    rows = {r.date: tuple(r)[2:] for r in tl.rebuilt_positions(batch, archived, stored).collect()}
    unsettled = (None, None, None, None, "unsettled")
    assert rows == {D[0]: (1, 2, 3, -6, "page"), D[1]: (7, 7, 7, -21, "page"),
                    D[4]: (1, 1, 1, -3, "stored"), D[5]: unsettled, D[6]: unsettled}


def test_figure_versions_merge_equal_neighbours_across_days(spark):
    values = [(1, at(1), 0, 10), (2, at(2), 0, 10), (3, at(2), 0, 11), (4, at(3, 2), 0, 11),
              (5, at(4, 2), 0, None), (6, at(5, 3), 0, None), (7, at(6, 3), 0, 10)]
    put_call = spark.createDataFrame(
        [(p, f, i, D[0], v, 1, 1.0, 1, 1, 1.0) for p, f, i, v in values],
        f"page_id long, fetched_at timestamp, row_idx int, {PC}")
    positions = spark.createDataFrame([], f"page_id long, fetched_at timestamp, date date, product string, {NETS}, retail_net long")
    found = tl.figure_versions(put_call, positions).where("figure = 'put_volume'").orderBy("version")
    assert [tuple(r)[4:] for r in found.collect()] == [
        (1, 10.0, at(1), at(2)), (2, 11.0, at(2), at(4, 2)), (3, None, at(4, 2), at(6, 3)),
        (4, 10.0, at(6, 3), None)]


def test_gaps_and_changes(spark):
    full = (1, 1, 1.0, 1, 1)
    put_call = spark.createDataFrame([(D[0], *full, 100.0), (D[2], *full, None), (D[3], *full, 90.0)], PC)
    schema = f"date date, product string, {NETS}, retail_net long"
    positions = spark.createDataFrame(
        [(D[1], "mtx", 1, 1, 1, -3), (D[2], "mtx", 1, 1, 1, -3), (D[2], "mtx", 1, 1, 2, -4), (D[3], "mtx", 1, 1, 1, 5),
         (D[3], "imtx", 1, 1, 1, 7)], schema)
    pages = spark.createDataFrame([(D[1], *full, 1.0), (D[2], *full, None)], PC)
    gaps = tl.refetch_days(put_call, positions, pages, spark.createDataFrame([], schema))
    assert {tuple(r) for r in gaps.collect()} == {("put_call", None, D[1], "no_row", "backfill"),
                                                  ("put_call", None, D[2], "null_value", "fetch")}
    days = tl.market_days(put_call, positions).orderBy("date").collect()
    assert [tuple(r) for r in days] == [
        (D[0], 100.0, None, None, None, None, None), (D[1], None, -3, None, None, None, None),
        (D[2], None, None, None, None, None, None), (D[3], 90.0, 5, 7, None, None, None)]


def test_extremes_since_equals_a_plain_search(spark):
    rng = random.Random(4)
    days = [(date(2020, 1, 1) + timedelta(i), rng.choice([None, *map(float, range(6))]), rng.randint(-3, 3), None)
            for i in range(120)]
    df = spark.createDataFrame(days, "date date, pc_oi_ratio double, mtx_retail long, imtx_retail long").repartition(3)
    want = set()
    for k, figure in enumerate(["pc_oi_ratio", "mtx_retail"], 1):
        series = [(d[0], float(d[k])) for d in days if d[k] is not None]
        for i, (day, value) in enumerate(series):
            high = max((d for d, v in series[:i] if v >= value), default=None)
            low = max((d for d, v in series[:i] if v <= value), default=None)
            want.add((day, figure, value, high, low))
    assert {tuple(r) for r in tl.extremes_since(df).collect()} == want


def test_biggest_moves_and_printed_products(spark):
    def block(name, *nets):
        return "".join(row(label, net, name if i == 0 else None)
                       for i, (label, net) in enumerate(zip(("自營商", "投信", "外資"), nets)))

    pages = landed_df(spark, [
        (1, "positions", "2025-04-16 08:00:00", page(block("B", 0, 0, 0) + block("A", 1, 1, 1), "日期2025/04/16")),
        (2, "positions", "2025-04-17 08:00:00", page(block("小型臺指期貨", 9, 9, 9), "日期2025/04/17")),
        (3, "positions", "2025-04-18 08:00:00", page(block("B", 5, -7, 0) + block("A", -4, 8, 1), "日期2025/04/18")),
        (3, "positions", "2025-04-18 08:00:00", page(block("B", 5, -7, 0) + block("A", -4, 8, 1), "日期2025/04/18"))])
    moves = {tuple(r)[1:] for r in tl.biggest_moves(pos.page_facts(pages)).collect()}
    assert moves == {("prop", "A", -4, -5), ("itf", "A", 8, 7), ("foreign", "A", 1, 0), ("retail", "A", -5, -2)}
    shown = {tuple(r) for r in tl.printed_products(pages, products_df(spark)).collect()}
    first, last = date(2025, 4, 16), date(2025, 4, 18)
    assert shown == {("A", None, 2, first, last), ("B", None, 2, first, last), ("臺指選擇權", "txo", 0, None, None),
                     ("小型臺指期貨", "mtx", 1, date(2025, 4, 17), date(2025, 4, 17)), ("微型臺指期貨", "imtx", 0, None, None)}


def test_refetch_days_parses_each_page_once(spark, tmp_path, monkeypatch):
    # The pages are made up for the test.
    tables = {"landed_pages": landed_df(spark, [(1, "put_call", "2025-04-18 08:00:00", COMMA),
                                                (2, "positions", "2025-04-18 08:00:00", page(BLOCK))]),
              "products": products_df(spark), **{name: spark.createDataFrame([], schema) for name, schema in STORED.items()
                                                 if name != "products"}}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    parses = []
    for module, name in ((pc, "parse_put_call"), (pos, "parse_positions")):
        monkeypatch.setattr(module, name, lambda *a, f=getattr(module, name), name=name: parses.append(name) or f(*a))
    assert folder.refetch_days(spark, str(tmp_path)).count() == 0
    assert sorted(parses) == ["parse_positions", "parse_put_call"]

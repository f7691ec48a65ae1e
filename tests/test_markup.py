"""Grids of spanning tables and positions read from broken markup."""

from pyspark.sql import functions as F

from chipbook.functions import markup
from chipbook.functions import text as tx
from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from conftest import landed_df, products_df
from test_positions import BLOCK, FRIDAY, MTX, page, row
from test_put_call import FRESH


# Every page, figure and product row here is made up for the test.
def test_grid_expands_sections_and_spans():
    html = """<table><thead><tr><th colspan="2">a</th><th>b</th></tr></thead>
    <tbody><tr><td rowspan="2">x</td><td>1</td><td>2</td></tr>
    <tr><td>3</td><td>4</td></tr></tbody></table>"""
    assert markup.page_grids(html) == [[(True, ["a", "a", "b"]), (False, ["x", "1", "2"]),
                                        (False, ["x", "3", "4"])]]


def test_span_tables_pick_the_data_table(spark):
    html = ('<table><thead><tr><th colspan="7">Put/Call</th></tr></thead><tbody>'
            '<tr><td>日期</td><td colspan="2">volume</td><td>r</td><td colspan="2">oi</td>'
            '<td>r</td></tr>'
            '<tr><td>2025/4/18</td><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td>'
            '<td>6</td></tr></tbody></table>')
    landed = landed_df(spark, [(1, "put_call", FRESH, html)])
    grid = sorted((r.row_idx, r.is_header, len(r.cells)) for r in
                  pc.span_table_rows(landed).collect())
    assert grid == [(0, True, 7), (1, False, 7), (2, False, 7)]
    assert [tuple(r) for r in pc.span_table_pick(landed).collect()] == [(1, 0, 1)]


def test_broken_markup_positions(spark):
    nested_anchor = BLOCK.replace(
        '<td class="left_tit" rowspan="3"><div align="center">小型臺指期貨</div></td>',
        '<td class="left_tit" rowspan="3"><table><tr><td><div align="center">小型臺指期貨'
        '</div></td></tr></table></td>')
    unclosed = (row("自營商", "-1,500", "小型臺指期貨") + row("投信", "200")
                + row("外資", "-3,000")).replace("</td>", "")
    landed = landed_df(spark, [(1, "positions", FRIDAY, page(nested_anchor)),
                               (2, "positions", FRIDAY, page(unclosed))])
    got = {r.page_id: (r.date, r.product, r.prop_net, r.itf_net, r.foreign_net, r.retail_net)
           for r in pos.broken_markup_positions(landed, products_df(spark)).collect()}
    assert got == {1: MTX, 2: MTX}


def test_only_closed_flat_markup_is_tidy(spark):
    cases = {"<table><tr><td>1</td><TH>2</TH></tr></table>": True, "no markup": True, "": True,
             "<table><tr><td><table></table></td></tr></table>": False,
             "<table><tr><td>1<td>2</td></tr></table>": False,
             "<table><tr><td>1</td></table>": False,
             "<table><tr><td><font>1</td></tr></table>": False,
             "<!-- <td> --><table></table>": True}
    rows = spark.createDataFrame([(x,) for x in cases], "text string")
    assert {r[0]: r[1] for r in rows.select("text", tx.is_tidy(F.col("text"))).collect()} == cases


def test_tidy_tables_give_the_rows_of_their_grids(spark):
    html = ("<table><tr><th>a</th></tr><tr><td>1</td></tr><tr><th>b</th></tr><tr></tr></table>"
            "<table></table><table><tr><th>only</th></tr></table>")
    landed = landed_df(spark, [(1, "put_call", FRESH, html)])
    got = sorted((r.table_idx, r.row_idx, r.is_header, r.cells)
                 for r in pc.span_table_rows(landed).collect())
    assert got == [(t, i, header, cells) for t, grid in enumerate(markup.page_grids(html))
                   for i, (header, cells) in enumerate(grid)]


def test_markup_is_judged_once_per_page(spark):
    landed = landed_df(spark, [(1, "positions", FRIDAY, page(BLOCK))])
    plan = pos.broken_markup_positions(landed, products_df(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"(?:<font\b|\z)") == 1

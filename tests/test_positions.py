"""Positions pages built here, one rule at a time."""

import datetime as dt

from chipbook.operators import positions as pos
from conftest import landed_df, products_df

# Every page, figure and product row here is made up for the test.
FRIDAY = "2025-04-18 08:00:00"
SATURDAY = "2025-04-19 02:00:00"
CELLS = '<td align="right" nowrap>0</td>' * 12


def row(label, net, anchor=None, extra=""):
    head = (f'<td class="left_tit" rowspan="3"><div align="center">{anchor}</div></td>'
            if anchor else "")
    cell = f'<td align="right" nowrap><font>{net}</font></td>' if net is not None else ""
    return f'<tr class="12bk">{head}<td>{label}</td>{CELLS}{cell}{extra}</tr>\n'


def page(body, date="日期2025/04/18"):
    return f"<html><p>{date}</p>\n<table>\n{body}</table></html>"


BLOCK = row("自營商", "-1,500", "小型臺指期貨") + row("投信", "200") + row("外資", "-3,000")
MTX = (dt.date(2025, 4, 18), "mtx", -1500, 200, -3000, 4300)


def page_rows(spark, pages, force=False):
    landed = landed_df(spark, pages)
    prods = products_df(spark)
    rows = {(r.page_id, r.product): (r.date, r.product, r.prop_net, r.itf_net, r.foreign_net,
                                     r.retail_net)
            for r in pos.accepted_rows(pos.parse_positions(landed), prods, force).collect()}
    parsed = pos.parse_positions(landed)
    status = pos.page_status(parsed, pos.blocks_of(parsed, prods), force)
    reasons = {r.page_id: r.reason for r in status.collect() if r.reason}
    return rows, reasons


def test_the_basic_block(spark):
    rows, reasons = page_rows(spark, [(1, "positions", FRIDAY, page(BLOCK))])
    assert reasons == {} and rows == {(1, "mtx"): MTX}


def test_variations_that_keep_the_row(spark):
    plain = '<tr><td>note</td></tr>\n'
    with_plain = BLOCK.replace("</tr>\n", "</tr>\n" + plain, 1)
    more_cells = BLOCK.replace("</font></td></tr>", "</font></td>"
                               '<td align="right" nowrap><font>9</font></td></tr>')
    quoting = BLOCK.replace('<td align="right" nowrap>', "<TD nowrap align='right'>")
    rows, reasons = page_rows(spark, [(1, "positions", FRIDAY, page(with_plain)),
                                      (2, "positions", FRIDAY, page(more_cells)),
                                      (3, "positions", FRIDAY, page(quoting))])
    assert reasons == {}
    assert rows == {(1, "mtx"): MTX, (2, "mtx"): MTX, (3, "mtx"): MTX}


def test_short_swapped_and_defaulted_blocks(spark):
    short = row("自營商", "-1,500", "小型臺指期貨") + row("投信", "200")
    swapped = row("自營商", "-1,500", "小型臺指期貨") + row("外資", "-3,000") + row("投信", "200")
    no_font = BLOCK.replace("<font>200</font>", "200")
    twelve = row("自營商", "-1,500", "小型臺指期貨") + row("投信", None) + row("外資", "-3,000")
    pages = [(1, "positions", FRIDAY, page(short)), (2, "positions", FRIDAY, page(swapped)),
             (3, "positions", FRIDAY, page(no_font)), (4, "positions", FRIDAY, page(twelve))]
    rows, reasons = page_rows(spark, pages)
    assert reasons == {}
    assert rows[(1, "mtx")][2:] == (-1500, 200, 0, 1300)
    assert rows[(2, "mtx")][2:] == (-1500, -3000, 200, 4300)
    assert rows[(3, "mtx")][2:] == (-1500, 0, -3000, 4500)
    landed = landed_df(spark, pages)
    audit = sorted(tuple(r) for r in pos.role_label_audit(landed, products_df(spark)).collect())
    assert audit == [(1, "mtx", "foreign", None), (2, "mtx", "foreign", 2), (2, "mtx", "itf", 1)]
    dflt = sorted(tuple(r) for r in pos.defaulted_value_audit(landed, products_df(spark)).collect())
    assert dflt == [(1, "mtx", "foreign", "no_row"), (3, "mtx", "itf", "no_font"),
                    (4, "mtx", "itf", "no_cell")]


def test_repeated_product_keeps_its_last_block(spark):
    again = BLOCK + BLOCK.replace("-1,500", "7")
    rows, _ = page_rows(spark, [(1, "positions", FRIDAY, page(again))])
    assert rows[(1, "mtx")][2:] == (7, 200, -3000, 2793)


def test_reject_reasons(spark):
    suffix = BLOCK.replace("小型臺指期貨", "小型臺指期貨X")
    other_first = BLOCK.replace('<td class="left_tit" rowspan="3">',
                                '<td class="left_tit" rowspan="3"><div align="center">其他</div>'
                                '</td><td class="left_tit" rowspan="3">')
    pages = [(1, "positions", FRIDAY, page(suffix)), (2, "positions", FRIDAY, page(other_first)),
             (3, "positions", FRIDAY, page(BLOCK, "日期 2025/04/18")),
             (4, "positions", FRIDAY, page(BLOCK, "日期2025/4/18")),
             (5, "positions", FRIDAY, page(BLOCK.replace("-3,000", "-"))),
             (6, "positions", SATURDAY, page(BLOCK)),
             (7, "positions", FRIDAY, "<html><p>查無資料</p></html>")]
    rows, reasons = page_rows(spark, pages)
    assert rows == {}
    assert reasons == {1: "no_product", 2: "no_product", 3: "no_page_date", 4: "no_page_date",
                       5: "bad_value", 6: "weekend", 7: "no_page_date"}
    rows, reasons = page_rows(spark, pages, force=True)
    assert rows == {(6, "mtx"): MTX} and 6 not in reasons


def test_nets_balance_and_other_products(spark):
    micro = (row("自營商", "(1,234)", "微型臺指期貨") + row("投信", "１２") + row("外資", "12.5"))
    rows, _ = page_rows(spark, [(1, "positions", FRIDAY, page(BLOCK + micro))])
    assert rows[(1, "imtx")][2:] == (1234, 12, 125, -1371)
    for r in rows.values():
        assert sum(r[2:]) == 0


def test_block_row_views(spark):
    landed = landed_df(spark, [(1, "positions", FRIDAY, page(BLOCK))])
    rows = sorted(tuple(r) for r in pos.position_block_rows(landed).collect())
    assert [r[:4] for r in rows] == [(1, 0, 13, "-1,500"), (1, 1, 13, "200"),
                                     (1, 2, 13, "-3,000")]
    assert rows[0][4].startswith("小型臺指期貨自營商")
    anchors = [tuple(r) for r in pos.product_anchor_find(landed).collect()]
    assert anchors == [(1, 0, "小型臺指期貨")]
    assign = [tuple(r) for r in pos.role_block_assign(landed, products_df(spark)).collect()]
    assert assign == [(1, "mtx", 0, 1, 2)]
    assert [tuple(r) for r in pos.position_page_date(landed).collect()] == [
        (1, dt.date(2025, 4, 18))]


def test_only_blocks_of_known_products_are_read(spark):
    other = row("自營商", "1", "他種期貨") + row("投信", "2") + row("外資", "3")
    cut = row("自營商", "4", "小型臺指期貨") + row("投信", "5") + other  # the foreign row is the next block's first
    landed = landed_df(spark, [(1, "positions", FRIDAY, page(other + BLOCK + other)), (2, "positions", FRIDAY, page(cut)),
                               (3, "positions", FRIDAY, page(other + BLOCK[:BLOCK.rindex("<tr")]))])
    prods = products_df(spark)
    read = {r.page_id: [x is not None for x in r.rows]
            for r in pos.parse_positions(landed, names=["小型臺指期貨"]).select("page_id", "rows").collect()}
    assert read == {1: [False] * 3 + [True] * 3 + [False] * 3, 2: [True] * 3 + [False] * 2, 3: [False] * 3 + [True] * 2}
    narrow, whole = (sorted(map(tuple, pos.blocks_of(facts, prods).collect()))
                     for facts in (pos.page_facts(landed, prods), pos.page_facts(landed)))
    assert narrow == whole and len(whole) == 3

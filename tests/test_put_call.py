"""Put/call pages built here, one rule at a time."""

import datetime as dt

from chipbook.operators import put_call as pc
from chipbook.plans import rejects as rj
from conftest import landed_df

# Every page, figure and product row here is made up for the test.
FRESH = "2025-04-18 08:00:00"
ROW = (dt.date(2025, 4, 18), 120000, 100000, 120.0, 90500, 100000, 90.5)

COMMA = 'Daily put/call statistics\n2025/4/18,"120,000","100,000",120.00,"90,500","100,000",90.50\n'
SPACES = "2025/04/18   120000  100000  120.00  90500  100000  90.50\n"
HTML = """<table><tr><td>menu</td></tr></table>
<table>
<tr><td>日期</td><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td><td>f</td></tr>
<tr><td>2025/4/18</td><td>120,000</td><td>100,000</td><td>120.00</td><td>90,500</td><td>100,000</td><td>90.50</td></tr>
</table>"""


def rows_and_reasons(spark, pages, force=False):
    landed = landed_df(spark, pages)
    rows = {r.page_id: tuple(r)[3:] for r in pc.dry_run(landed, force).collect()}
    reasons = {r.page_id: r.reason for r in rj.put_call_rejects(landed, force).collect()}
    return rows, reasons


def test_three_formats_give_the_same_row(spark):
    pages = [(1, "put_call", FRESH, COMMA), (2, "put_call", FRESH, SPACES),
             (3, "put_call", FRESH, HTML)]
    rows, reasons = rows_and_reasons(spark, pages)
    assert reasons == {}
    assert rows == {1: ROW, 2: ROW, 3: ROW}


def test_variations_that_keep_the_row(spark):
    bom_crlf = "\ufeff" + COMMA.replace("\n", "\r\n\r\n  \r\n")
    th_header = HTML.replace("<tr><td>日期</td>", "<tr><th>x</th></tr><tr><td>日期</td>")
    second_table = HTML + "<table><tr><td>2025/4/17</td><td>1</td></tr></table>"
    upper = HTML.replace("<td>", "<TD align='right'>").replace("</td>", "</TD>")
    pages = [(1, "put_call", FRESH, bom_crlf), (2, "put_call", FRESH, th_header),
             (3, "put_call", FRESH, second_table), (4, "put_call", FRESH, upper)]
    rows, reasons = rows_and_reasons(spark, pages)
    assert reasons == {}
    assert rows == {1: ROW, 2: ROW, 3: ROW, 4: ROW}


def test_reject_reasons(spark):
    pages = [
        (1, "put_call", FRESH, "no dates here\njust words\n"),
        (2, "put_call", FRESH, COMMA.replace("90.50\n", "90.50,\n")),
        (3, "put_call", FRESH, "2025/04/18   120,000  100000  120.00  90500  100000  90.50\n"),
        (4, "put_call", FRESH, COMMA + "Source: exchange\n"),
        (5, "put_call", FRESH, COMMA.replace("2025/4/18", "2025/2/30")),
        (6, "put_call", FRESH, COMMA.replace('"90,500"', "-")),
        (7, "put_call", FRESH, "<table><tr><td>2025/4/18</td><td>1</td><td>2</td><td>3</td>"
                               "<td>4</td><td>5</td></tr></table>"),
        (8, "put_call", FRESH, ""),
        (9, "put_call", FRESH, COMMA.replace('"120,000"', "12.5")),
    ]
    _, reasons = rows_and_reasons(spark, pages)
    assert reasons == {1: "no_date_row", 2: "bad_width", 3: "bad_width", 4: "bad_value",
                       5: "bad_value", 6: "bad_value", 7: "no_table", 8: "no_date_row",
                       9: "bad_value"}


def test_freshness_boundary_in_exchange_time(spark):
    pages = [(1, "put_call", "2025-04-18 15:59:59", COMMA),
             (2, "put_call", "2025-04-18 16:00:00", COMMA)]
    rows, reasons = rows_and_reasons(spark, pages)
    assert set(rows) == {1} and reasons == {2: "stale"}
    rows, reasons = rows_and_reasons(spark, pages, force=True)
    assert set(rows) == {1, 2} and reasons == {}


def test_shorter_later_lines_are_padded(spark):
    page = COMMA + "2025/4/17,1,2\n"
    rows, reasons = rows_and_reasons(spark, [(1, "put_call", FRESH, page)])
    assert reasons == {}
    landed = landed_df(spark, [(1, "put_call", FRESH, page)])
    got = sorted(tuple(r)[2:] for r in pc.put_call_page_rows(landed).collect())
    assert got == [(0,) + ROW, (1, dt.date(2025, 4, 17), 1, 2, None, None, None, None)]


def test_keep_last_write_orders_by_fetch_then_page_then_row(spark):
    later = COMMA.replace('"120,000"', '"1"')
    twice = COMMA + '2025/4/18,"2","100,000",120.00,"90,500","100,000",90.50\n'
    pages = [(10, "put_call", "2025-04-18 08:00:00", COMMA),
             (11, "put_call", "2025-04-18 09:00:00", later),
             (12, "put_call", "2025-04-18 09:00:00", twice),
             (12, "put_call", "2025-04-18 09:00:00", twice)]
    landed = landed_df(spark, pages)
    win = pc.keep_last_write(landed).collect()
    assert [(r.page_id, r.row_idx, r.candidates) for r in win] == [(12, 1, 4)]
    batch = pc.batch(landed).collect()
    assert [r.put_volume for r in batch] == [2]


def test_page_views(spark):
    page = "\ufefftitle\n日期,a\n\n2025/4/18,\"1,000\",2,3,4,5,6\n"
    landed = landed_df(spark, [(1, "put_call", FRESH, page), (2, "put_call", FRESH, HTML)])
    assert {(r.page_id, r.format) for r in pc.page_format_route(landed).collect()} == {
        (1, "delimited"), (2, "html")}
    lines = sorted((r.line_idx, r.line) for r in pc.page_clean_lines(landed).collect())
    assert lines == [(0, "title"), (1, "日期,a"), (2, '2025/4/18,"1,000",2,3,4,5,6')]
    assert [tuple(r) for r in pc.preamble_skip(landed).collect()] == [(1, 2)]
    split = [tuple(r) for r in pc.field_split(landed).collect()]
    assert split == [(1, 2, "comma", ["2025/4/18", "1,000", "2", "3", "4", "5", "6"])]
    assert [tuple(r) for r in pc.width_check(landed).collect()] == [(1, 7, 7, True)]
    assert [tuple(r) for r in pc.data_table_pick(landed).collect()] == [(2, 1, 1)]
    tables = sorted((r.table_idx, r.row_idx, r.is_header) for r in
                    pc.html_table_rows(landed).collect())
    assert tables == [(0, 0, False), (1, 0, False), (1, 1, False)]


def test_pages_from_a_folder_of_raw_files(spark, tmp_path):
    from chipbook.sources.landing import read_landing_files
    (tmp_path / "a.csv").write_bytes(COMMA.encode("utf-8"))
    (tmp_path / "b.csv").write_bytes(COMMA.replace("Daily put/call statistics",
                                                   "臺指選擇權").encode("big5"))
    landed = read_landing_files(spark, str(tmp_path), "put_call")
    facts = pc.page_facts(landed).select("page_id", "typed").collect()
    assert len(facts) == 2 and len({r.page_id for r in facts}) == 2
    assert all(tuple(r.typed[0])[1:8] == ROW for r in facts)
    assert sorted(r.charset for r in pc.put_call_pages(landed).collect()) == ["big5", "utf-8"]


def test_format_probe_edges(spark):
    pages = [(1, "put_call", FRESH, "\t\n " * 3000 + "<p>x</p>"),
             (2, "put_call", FRESH, "\ufeffx <TABLE>"),
             (3, "put_call", FRESH, "x" * 4096 + "<table>"),
             (4, "put_call", FRESH, "x" * 4090 + "<table>"),
             (5, "put_call", FRESH, "")]
    got = {r.page_id: r.format for r in pc.page_format_route(landed_df(spark, pages)).collect()}
    assert got == {1: "html", 2: "html", 3: "delimited", 4: "html", 5: "delimited"}

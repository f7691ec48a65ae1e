"""Column expressions on small rows built here."""

import datetime as dt
import html

from pyspark.sql import functions as F

from chipbook.functions import formats, numbers, text
from conftest import ts


def col_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_lenient_integer(spark):
    cases = {"1,234": 1234, "-1,234": -1234, "(1,234)": 1234, "12.5": 125, "１２": 12,
             "\u22125": 5, "": 0, None: 0, "N/A": 0, "-": None, "1-2": None, "--5": None,
             "99999999999999999999": None, "-9223372036854775808": -9223372036854775808}
    got = col_values(spark, list(cases), numbers.lenient_int)
    assert got == list(cases.values())


def test_signed_count(spark):
    got = col_values(spark, [None, 0, 4300, -1500, 7, 1234567], formats.signed_count, "bigint")
    assert got == ["–", "0", "+4,300", "-1,500", "+7", "+1,234,567"]


def test_ratio_text_rounds_like_python(spark):
    values = [90.5, 2.675, 1234.5, None, 0.125, 0.375, -0.001, 100.0]
    got = col_values(spark, values, formats.ratio_text, "double")
    assert got == [("–" if v is None else f"{v:.2f}") for v in values]


def test_local_date_and_clock_ignore_session_zone(spark):
    df = spark.createDataFrame([(ts("2025-04-18 15:59:59"),), (ts("2025-04-18 16:00:00"),),
                                (ts("1969-12-31 23:59:59"),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(formats.local_date(F.col("t")), formats.local_clock(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [(dt.date(2025, 4, 18), "23:59:59"),
                                        (dt.date(2025, 4, 19), "00:00:00"),
                                        (dt.date(1970, 1, 1), "07:59:59")]


def test_date_label(spark):
    got = col_values(spark, [dt.date(2025, 4, 18), dt.date(2024, 2, 29)], formats.date_label, "date")
    assert got == ["2025/04/18 (Fri)", "2024/02/29 (Thu)"]


def test_date_token_shape(spark):
    lines = ["2021/2/30", "2021/04/06", "2021-04-06", "1999/1/1", "2021/4/6x", "２０２１/4/6"]
    got = col_values(spark, lines, text.is_date_token)
    assert got == [True, True, False, False, False, False]


def test_first_token(spark):
    got = col_values(spark, ["2025/4/18,1,2", ",x", "2025/4/18   1  2", "a b,c"], text.first_token)
    assert got == ["2025/4/18", "", "2025/4/18", "a"]


def test_html_text_decodes_entities(spark):
    got = col_values(spark, ["<b>a&amp;b</b> &#20013;&#x6587; &lt;x&gt; &amp;lt;"], text.html_text)
    assert got == ["a&b 中文 <x> &lt;"]


def test_trim_matches_python_strip(spark):
    samples = ["\t x \u3000", "\x1c y\x1f", "\ufeff z", "\xa0w\u2029"]
    got = col_values(spark, samples, text.trim_ws)
    assert got == [s.strip() for s in samples]


def test_huge_pages_neither_overflow_nor_slow_down(spark):
    from chipbook.functions import markup
    from chipbook.operators import put_call
    # Made-up oversized inputs: one table of 60,000 rows and one 200,000-digit quoted field.
    table = "<table>" + "".join(f"<tr><td>{i}</td></tr>" for i in range(60000)) + "</table>"
    line = '2025/4/18,"' + "1" * 200000 + '",2,3,4,5,6'
    df = spark.createDataFrame([(table, line)], "t string, l string")
    got = df.select(F.size(text.elements(F.col("t"), "tr")),
                    F.size(put_call.split_comma(F.col("l")))).first()
    assert tuple(got) == (60000, 7)
    deep = "<table><tr class='12bk'><td>" + "<b>" * 5000 + "x</td></tr></table>"
    assert markup.block_rows(deep)[0][3] == "x"


def test_character_references_equal_the_standard_rules(spark):
    odd = ["&nbsp", "a&nbspb", "&notit;", "&notin;", "&not", "&amp;lt;", "&amplt;", "&ampamp;", "&copy2025", "&#65", "&#65b",
           "&#x41", "&#X41g;", "&#0;", "&#000", "&#128;", "&#150", "&#x9f;", "&#129;", "&#1;", "&#11;", "&#127;", "&#xD800;",
           "&#x110000;", "&#99999999999;", "&#xFDD0;", "&#xFFFE;", "&#x1FFFF;", "&#13;", "&#9;", "&;", "&", "&&", "&#", "&#;",
           "&#x;", "&zz;", "&LT", "&lt&gt", "&Aacute&aacutex;", "1 & 2", "&thetasym;", "&fjlig;", "&NotEqualTilde;", "&nbsp;;"]
    assert col_values(spark, odd, text.decode_entities) == [html.unescape(x) for x in odd]


def test_attributes_are_found_in_one_match(spark):
    tags = ['<td align="right" nowrap>', "<td nowrap ALIGN = 'right'>x", "<td align=right>", '<td align="Right">',
            '<td valign="right">', '<td align="left" align="right">', "<td align=rights>", '<td>align="right"',
            '<td title="a"align="right">', "<td align= right/>", '<td align="" align=right>', "<td align='right align=right>"]
    rows = spark.createDataFrame([(t,) for t in tags], "tag string")
    value = F.coalesce(text.attr_value(text.start_tag(F.col("tag")), "align") == "right", F.lit(False))
    got = rows.select(text.attr_is(F.col("tag"), "align", "right").alias("one"), value.alias("two")).collect()
    assert [r.one for r in got] == [r.two for r in got]
    assert [r.one for r in got[:4]] == [True, True, True, False]


def test_elements_that_match_all_patterns(spark):
    html = '<td align=right>1</td><td nowrap align=right>2</td><td align=left <td nowrap align=right>3</td><TD align="right" NOWRAP>4'
    where = (text.with_attr("nowrap"), text.with_value("align", "right"))
    row = spark.createDataFrame([(html,)], "html string").select(text.elements(F.col("html"), "td", where=where).alias("e"))
    assert row.first().e == ["<td nowrap align=right>2", '<TD align="right" NOWRAP>4']

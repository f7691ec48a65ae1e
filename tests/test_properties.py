"""Round trips and laws on generated pages (all values are made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from conftest import landed_df, products_df
from test_positions import row

FETCH = "2030-01-01 00:00:00"

days = st.dates(min_value=dt.date(2013, 1, 1), max_value=dt.date(2026, 12, 31))
counts = st.integers(min_value=0, max_value=9_999_999)
ratios = st.integers(min_value=0, max_value=99_999).map(lambda x: x / 100)
pc_rows = st.tuples(days, counts, counts, ratios, counts, counts, ratios)


def render(rows, style):
    def d(x):
        return f"{x.year}/{x.month}/{x.day}"
    if style == "comma":
        body = "\r\n".join(f'{d(r[0])},"{r[1]:,}","{r[2]:,}",{r[3]:.2f},"{r[4]:,}","{r[5]:,}",'
                           f"{r[6]:.2f}" for r in rows)
        return "\ufeff日期,a,b,c,d,e,f\r\n\r\n" + body + "\r\n"
    if style == "spaces":
        return "title\n" + "\n".join(
            f"{d(r[0])}   {r[1]}  {r[2]}  {r[3]:.2f}  {r[4]}  {r[5]}  {r[6]:.2f}" for r in rows)
    cells = "".join("<tr>" + "".join(f"<td>{v}</td>" for v in (d(r[0]), f"{r[1]:,}", f"{r[2]:,}",
                                                               f"{r[3]:.2f}", f"{r[4]:,}",
                                                               f"{r[5]:,}", f"{r[6]:.2f}"))
                    + "</tr>\n" for r in rows)
    return f"<table><tr><th>日期</th></tr>{cells}</table>"


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(pc_rows, min_size=1, max_size=6), min_size=3, max_size=12))
def test_put_call_extraction_inverts_rendering(spark, pages):
    built = []
    for i, rows in enumerate(pages):
        for k, style in enumerate(("comma", "spaces", "html")):
            built.append((3 * i + k, "put_call", FETCH, render(rows, style), rows))
    landed = landed_df(spark, [b[:4] for b in built])
    got = {}
    for r in pc.dry_run(landed, force=True).collect():
        got.setdefault(r.page_id, []).append((r.row_idx, tuple(r)[3:]))
    for pid, _, _, _, rows in built:
        assert [v for _, v in sorted(got[pid])] == [tuple(x) for x in rows]


nets = st.integers(min_value=-99_999, max_value=99_999)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(nets, nets, nets), min_size=1, max_size=10))
def test_position_nets_round_trip_and_sum_to_zero(spark, triples):
    pages = []
    for i, (a, b, c) in enumerate(triples):
        block = (row("自營商", f"{a:,}", "小型臺指期貨") + row("投信", f"{b:,}")
                 + row("外資", f"{c:,}"))
        pages.append((i, "positions", "2025-04-18 08:00:00",
                      f"<p>日期2025/04/18</p><table>{block}</table>"))
    got = {r.page_id: r for r in pos.position_page_rows(landed_df(spark, pages),
                                                        products_df(spark)).collect()}
    for i, (a, b, c) in enumerate(triples):
        r = got[i]
        assert (r.prop_net, r.itf_net, r.foreign_net) == (a, b, c)
        assert r.prop_net + r.itf_net + r.foreign_net + r.retail_net == 0

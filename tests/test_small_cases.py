"""Hand-built rows with hand-derived answers: dirty text, ties and boundaries."""

import datetime as dt

import pyarrow as pa
import pytest

from pricecast.functions.parsing import clean_market, parse_date, parse_number
from pricecast.operators import calendars as cal
from pricecast.operators import daily as daily_ops
from pricecast.operators import summaries as summ
from pricecast.sources import report_pages
from pricecast.sources.report_pages import report_page_extract

D = dt.date


def test_parse_dirty_text(spark):
    rows = [(" 9,500", "1/2/2024"), ("NaN", "01/02/2024"), ("12d", "2024-02-01"), (".00", "31/02/2019"),
            ("  250 ", "n.d."), ("-", ""), ("3100.50", " 5/11/2003\t"), (None, None)]
    df = spark.createDataFrame(rows, "num string, d string")
    got = df.select(parse_number("num").alias("n"), parse_date("d").alias("d")).collect()
    assert [r.n for r in got] == [None, None, None, 0.0, 250.0, None, 3100.5, None]
    assert [r.d for r in got] == [D(2024, 2, 1), D(2024, 2, 1), D(2024, 2, 1), None, None, None,
                                  D(2003, 11, 5), None]


def test_parse_date_at_the_edges(spark):
    texts = ["1/1/0000", "0000-01-01", "0/1/2020", "1/13/2020", "29/2/2023", "29/2/2024", "1/1/20201", "2020-02-30", "9/12/0099", "\v2020-1-1", "\f31/12/9999\r\n"]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").alias("d")).collect()]
    assert got == [None] * 5 + [D(2024, 2, 29), None, None, D(99, 12, 9), None, D(9999, 12, 31)]


def test_clean_market_strips_tabs_and_blanks(spark):
    df = spark.createDataFrame([(" northgate\t",), ("\t ",), (None,), ("Riverside",)], "m string")
    assert [r.c for r in df.select(clean_market("m").alias("c")).collect()] == ["NORTHGATE", None, None, "RIVERSIDE"]


def test_weighted_daily_price_weights_and_fallbacks(spark):
    rows = [
        # weighted: (100*10 + 200*30) / 40, with the 1e-9 weights negligible
        ("A", D(2024, 1, 1), "g1", 10.0, 90.0, 110.0, 100.0),
        ("A", D(2024, 1, 1), "g2", 30.0, 190.0, None, 200.0),
        # no arrivals at all: plain mean of modal, arrivals 0
        ("A", D(2024, 1, 2), "g1", None, None, None, 100.0),
        ("A", D(2024, 1, 2), "g2", 0.0, None, None, 300.0),
        # a null arrivals row weighs (almost) nothing next to a positive one
        ("B", D(2024, 1, 1), "g1", None, None, None, 500.0),
        ("B", D(2024, 1, 1), "g2", 5.0, None, None, 100.0),
    ]
    clean = spark.createDataFrame(rows, "market string, date date, grade string, arrivals double, "
                                        "min_price double, max_price double, modal double")
    got = {(r.market, r.date): r for r in daily_ops.weighted_daily_price(clean).collect()}
    a1 = got[("A", D(2024, 1, 1))]
    assert a1.modal == pytest.approx(175.0) and a1.arrivals == 40.0
    assert a1.min_price == 140.0 and a1.max_price == 110.0
    a2 = got[("A", D(2024, 1, 2))]
    assert a2.modal == 200.0 and a2.arrivals == 0.0 and a2.min_price is None
    assert got[("B", D(2024, 1, 1))].modal == pytest.approx(100.0, rel=1e-6)


def test_festival_days_overlap_and_priority(spark):
    hol = spark.createDataFrame([
        (D(2024, 3, 10), "Spring Fair", None),
        (D(2024, 3, 15), "River Feast", 1),
        (D(2024, 3, 15), "Lamp Night", 2),
    ], "holiday_date date, name string, priority int")
    days = {r.date: r.nearest_festival for r in cal.festival_days(hol).collect()}
    assert min(days) == D(2024, 2, 29) and max(days) == D(2024, 3, 15)
    assert len(days) == 16
    assert days[D(2024, 3, 1)] == "Spring Fair"      # only the first window covers it
    assert days[D(2024, 3, 10)] == "River Feast"     # both cover it; a set priority wins
    assert days[D(2024, 3, 15)] == "River Feast"     # two names on one day: least priority


def test_next_tender_is_strictly_after(spark):
    markets = spark.createDataFrame([
        ("MON_ONLY", [0]), ("WED_SAT", [2, 5]), ("NONE", []), ("NULL", None),
    ], "market string, weekdays array<int>")
    # 2026-08-24 is a Monday
    got = {r.market: r.next_tender for r in cal.next_tender_date(markets, "2026-08-24").collect()}
    assert got == {"MON_ONLY": D(2026, 8, 31), "WED_SAT": D(2026, 8, 26)}


def test_recipient_list_splits_and_keeps_repeats(spark):
    subs = spark.createDataFrame([
        (1, "+1001", "+1002, +1003,,+1002"),
        (2, " ", "+2001  +2002"),
        (3, "+3001", None),
    ], "subscriber_id long, primary_recipient string, extra_recipients string")
    got = [(r.subscriber_id, r.position, r.recipient)
           for r in summ.recipient_list(subs).orderBy("subscriber_id", "position").collect()]
    assert got == [(1, 1, "+1001"), (1, 2, "+1002"), (1, 3, "+1003"), (1, 4, "+1002"),
                   (2, 1, "+2001"), (2, 2, "+2002"), (3, 1, "+3001")]


HEAD = ("<tr><th>Sl No</th><th>Market</th><th>Date</th><th>District</th><th>Variety</th><th>Grade</th>"
        "<th>Arrivals</th><th>Unit</th><th>Min</th><th>Max</th><th>Modal</th></tr>")


def _row(*cells):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def test_report_page_extract_on_dirty_pages(spark):
    # Made-up report pages for the test: a decoy table, a script naming the id,
    # summary rows, a blank row, fill-down markets, short and long rows.
    page1 = (
        "<html><script>var t = '<table id=\"report_grid\">';</script>"
        "<table id='decoy'>" + HEAD + _row("9", "DECOY", "01/01/2024", "", "", "", "", "", "", "", "") + "</table>"
        "<table id='report_grid'>" + HEAD
        + _row("1", " Northgate&nbsp;", "01/02/2024", "Tumkur", "MILLING", "FAQ", "12", "Quintal", "9,000", "9,500", "<b>9,200</b>")
        + _row("2", "", "02/02/2024", "Tumkur", "MILLING", "FAQ", "3", "Quintal", "9,100", "9,600", "9,300")
        + _row("", "Sub Total", "", "", "", "", "15", "", "", "", "")
        + _row("", " ", "", "", "", "", "", "", "", "", "")
        + _row("3", "Riverside", "03/02/2024", "Hassan", "BALL")
        + _row("4", "", "04/02/2024", "Hassan", "BALL", "FAQ", "1", "Quintal", "1", "2", "3", "extra")
        + _row("", "Grand TOTAL", "", "", "", "", "16", "", "", "", "")
        + "</table></html>"
    )
    page2 = "<html><p>No report for this month.</p></html>"
    page3 = "<table id='report_grid'>" + _row("Market", "Date") + _row("Northgate", "01/03/2024") + "</table>"
    pages = spark.createDataFrame([
        (1, "NORTHGATE", 2024, "FEBRUARY", page1), (2, "NORTHGATE", 2024, "MARCH", page2),
        (3, "NORTHGATE", 2024, "APRIL", page3),
    ], "page_id long, query_market string, query_year int, query_month string, html string")
    got = report_page_extract(pages).orderBy("page_id", "row_pos").collect()
    assert [(r.page_id, r.row_pos) for r in got] == [(1, 1), (1, 2), (1, 3), (1, 4)]
    first = got[0]
    assert (first.market, first.date, first.modal, first.min_price, first.unit) == \
        ("Northgate", "01/02/2024", "9,200", "9,000", "Quintal")
    assert got[1].market == "Northgate"                      # filled down from the row above
    assert (got[2].market, got[2].variety, got[2].grade, got[2].modal) == ("Riverside", "BALL", "", "")
    assert (got[3].market, got[3].modal) == ("Riverside", "3")
    assert {r.query_month for r in got} == {"FEBRUARY"}


def test_report_page_extract_missing_modal_header(spark):
    head = "<tr><th>Market</th><th>Date</th><th>Min</th></tr>"
    html = "<table id='report_grid'>" + head + _row("Northgate", "01/02/2024", "9000") + "</table>"
    pages = spark.createDataFrame([(7, "NORTHGATE", 2024, "FEBRUARY", html)],
                                  "page_id long, query_market string, query_year int, query_month string, "
                                  "html string")
    (row,) = report_page_extract(pages).collect()
    assert (row.market, row.min_price, row.modal, row.unit) == ("Northgate", "9000", "", "")


def test_tender_horizon_flags_festival_days(spark):
    markets = spark.createDataFrame([("M", [0])], "market string, weekdays array<int>")
    hol = spark.createDataFrame([(D(2026, 9, 4), "Harvest Day", None)],
                                "holiday_date date, name string, priority int")
    rows = cal.tender_horizon(markets, hol, "2026-08-22", 3).orderBy("step").collect()
    assert [(r.step, r.tender_date, r.is_festival_window, r.festival) for r in rows] == [
        (1, D(2026, 8, 24), 0, ""), (2, D(2026, 8, 31), 1, "Harvest Day"), (3, D(2026, 9, 7), 0, "")]
    assert rows[0].tender_date > D(2026, 8, 22)


def _price_page(modal):
    """A made-up report page with one price."""
    return f'<table id="report_grid"><tr><th>Market</th><th>Modal</th></tr><tr><td>NORTHGATE</td><td>{modal}</td></tr></table>'


def test_a_task_holds_the_rows_of_few_pages_at_a_time():
    n = 3 * report_pages.PAGES_AT_ONCE + 5
    batch = pa.record_batch({"html": [_price_page(i) for i in range(n)], "page_id": list(range(n))})
    found = list(report_pages._tokenise("report_grid")(iter([batch])))
    assert max(b.num_rows for b in found) == report_pages.PAGES_AT_ONCE
    assert [(r["page_id"], r["rows"][0]["cells"]) for b in found for r in b.to_pylist()] == [(i, ["NORTHGATE", str(i)]) for i in range(n)]


def test_pages_of_a_large_batch_all_give_their_rows(spark, monkeypatch):
    monkeypatch.setattr(report_pages, "PAGES_AT_ONCE", 3)
    pages = spark.createDataFrame([(i, _price_page(100 + i), "M", "MAY", 2020) for i in range(10)],
                                  "page_id long, html string, query_market string, query_month string, query_year int").coalesce(1)
    seen = report_page_extract(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.row_pos, r.modal) for r in seen] == [(i, 1, str(100 + i)) for i in range(10)]
    batches = pages.select("html", "page_id").mapInArrow(
        lambda found: (pa.record_batch({"pages": [b.num_rows]}) for b in report_pages._tokenise("report_grid")(found)), "pages long")
    assert sorted(r.pages for r in batches.collect()) == [1, 3, 3, 3]

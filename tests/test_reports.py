"""Report, message and outbox tables on hand-built rows; upsert idempotence."""

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pricecast.operators import reports as rep
from pricecast.operators import summaries as summ

D = dt.date


def test_outlook_direction_labels(spark):
    horizon = spark.createDataFrame([
        ("UP", 1, D(2026, 8, 24), 101), ("UP", 2, D(2026, 8, 31), 105),
        ("DOWN", 1, D(2026, 8, 25), 90), ("FLAT", 1, D(2026, 8, 26), 100),
    ], "market string, step int, tender_date date, modal bigint")
    last = spark.createDataFrame([("UP", 100.4), ("DOWN", 99.5), ("FLAT", 100.2)],
                                 "market string, last_modal double")
    got = {r.market: r for r in rep.outlook_direction(horizon, last).collect()}
    assert (got["UP"].last_actual, got["UP"].final, got["UP"].drift, got["UP"].label) == (100, 105, 5, "up")
    assert got["UP"].end_date == D(2026, 8, 31)
    assert (got["DOWN"].last_actual, got["DOWN"].drift, got["DOWN"].label) == (100, -10, "down")  # 99.5 rounds to even
    assert got["FLAT"].label == "flat"


def test_actual_forecast_series_joins_at_last_actual(spark):
    recent = spark.createDataFrame([("M", D(2026, 8, 1), 100.0), ("M", D(2026, 8, 8), 110.0),
                                    ("NOFC", D(2026, 8, 1), 50.0)], "market string, date date, modal double")
    horizon = spark.createDataFrame([("M", 1, D(2026, 8, 24), 111), ("M", 2, D(2026, 8, 31), 112)],
                                    "market string, step int, tender_date date, modal bigint")
    rows = [(r.kind, r.position, r.date, r.value)
            for r in rep.actual_forecast_series(recent, horizon).orderBy("kind", "position").collect()]
    assert rows == [("actual", 1, D(2026, 8, 1), 100.0), ("actual", 2, D(2026, 8, 8), 110.0),
                    ("forecast", 1, D(2026, 8, 8), 110.0), ("forecast", 2, D(2026, 8, 24), 111.0),
                    ("forecast", 3, D(2026, 8, 31), 112.0)]


def _locales(spark):
    # Made-up wording for the test; the second locale has no festival template.
    return spark.createDataFrame([
        ("en", ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"],
         ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"],
         [("title", "{market} outlook"), ("next", "{weekday} {date}: Rs {price}"),
          ("best", "Best {month} ({index}%)"), ("festival", "Festival {festival}"), ("disclaimer", "Estimate.")]),
        ("xx", ["d1", "d2", "d3", "d4", "d5", "d6", "d7"], [f"m{i}" for i in range(1, 13)],
         [("title", "{market}!"), ("next", "{date} {price}"), ("disclaimer", "E")]),
    ], "locale string, day_names array<string>, month_names array<string>, "
       "templates array<struct<name:string,text:string>>")


def test_localized_message_lines(spark):
    forecast = spark.createDataFrame([("NORTHGATE", D(2026, 8, 27), 31376), ("RIVERSIDE", D(2026, 8, 24), 9000)],
                                     "market string, target_date date, predicted bigint")
    horizon = spark.createDataFrame([("NORTHGATE", 1, 1, "Ganesha"), ("RIVERSIDE", 1, 0, "")],
                                    "market string, step int, is_festival_window int, festival string")
    best = spark.createDataFrame([("NORTHGATE", 3, 4.2), ("RIVERSIDE", None, None)],
                                 "market string, best_month int, best_index double")
    wanted = spark.createDataFrame([("NORTHGATE", "en"), ("NORTHGATE", "xx"), ("RIVERSIDE", "en"), ("NORTHGATE", "zz")],
                                   "market string, locale string")
    got = {(r.market, r.locale): r.message
           for r in rep.localized_message(forecast, horizon, best, _locales(spark), wanted).collect()}
    assert set(got) == {("NORTHGATE", "en"), ("NORTHGATE", "xx"), ("RIVERSIDE", "en")}
    assert got[("NORTHGATE", "en")] == ("NORTHGATE outlook\nThu 27 Aug 2026: Rs 31,376\nBest Mar (+4.2%)\n"
                                     "Festival Ganesha\nEstimate.")
    assert got[("NORTHGATE", "xx")] == "NORTHGATE!\n27 m8 2026 31,376\nE"
    assert got[("RIVERSIDE", "en")] == "RIVERSIDE outlook\nMon 24 Aug 2026: Rs 9,000\nEstimate."


def test_notification_outbox_orders_recipients_and_skips_empty(spark):
    messages = spark.createDataFrame([("M", "en", "hello"), ("M", "kn", "namaskara"), ("Q", "en", "hi")],
                                     "market string, locale string, message string")
    subs = spark.createDataFrame([
        (2, "M", "en", "+2", "+2b"), (1, "M", "en", "+1", "+1b, +2"), (3, "M", None, "+3", None),
        (4, "Q", "en", " ", ""), (5, None, "en", "+5", None),
    ], "subscriber_id long, market string, locale string, primary_recipient string, extra_recipients string")
    out = rep.notification_outbox(messages, subs, summ.recipient_list(subs)).collect()
    assert [(r.market, r.locale) for r in out] == [("M", "en")]
    assert out[0].recipients == ["+1", "+1b", "+2", "+2", "+2b"]
    assert json.loads(out[0].payload) == {"message": "hello", "recipients": ["+1", "+1b", "+2", "+2", "+2b"]}

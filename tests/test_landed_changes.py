"""Jobs over tables that are folders of files, grow, or hold values beyond the usual range.

The rows are made up for the tests.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from pricecast.operators import factors as fac
from pricecast.plans import factors, features, history, models
from pricecast.sources.payloads import download_link_extract, weather_array_mismatches
from pricecast.sources.report_pages import EXTRACT_COLUMNS, as_landed_quotes
from pricecast.sources.tables import read_table
from pricecast.streaming.pages import apply_page_batch, stored_rows


@pytest.fixture()
def folder(spark, data_root, tmp_path):
    """A copy of the smallest tables whose quotes and report pages are folders of two files."""
    source, target = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for name in os.listdir(source):
        if name.split(".")[0] in ("quotes", "report_pages"):
            spark.read.parquet(f"{source}/{name}").repartition(2).write.parquet(f"{target}/{name}")
        elif name.split(".")[0] in ("markets", "sheet_cells", "fx_payloads", "weather_payloads", "holidays"):
            shutil.copy(f"{source}/{name}", f"{target}/{name}")
    return target


def test_page_batches_look_only_beside_their_own_ids(spark, tmp_path):
    table = "<table id='report_grid'><tr><th>Market</th></tr><tr><td>Northfield</td></tr><tr><td>Eastham</td></tr></table>"
    schema, out, far = "page_id long, html string, query_market string, query_month string, query_year int", str(tmp_path / "rows"), 5 << 20
    batch = lambda *pages: apply_page_batch(spark, spark.createDataFrame([(i, html, "", "May", 2024) for i, html in pages], schema), out, "report_grid")
    batch((1, "<p>No table</p>"))
    assert stored_rows(spark, out).count() == 0
    for _ in range(2):
        batch((2, table), (2, table), (far, table))
        batch((3, table), (far, table), (far + 1, None))
    assert sorted((r.page_id, r.row_pos, r.id_range) for r in stored_rows(spark, out).collect()) == [(i, n, i >> 20) for i in (2, 3, far) for n in (1, 2)]
    assert {name for name in os.listdir(out) if name.startswith("id_range")} == {"id_range=0", "id_range=5"}


def add_quote(spark, folder, date):
    row = read_table(spark, folder, "quotes").where("upper(trim(variety)) = 'MILLING' AND trim(market) != ''").limit(1)
    row = row.withColumns({"batch": F.lit(10**9).cast("long"), "date": F.lit(date), "modal": F.lit("9000"), "variety": F.lit("MILLING")})
    row.write.mode("append").parquet(f"{folder}/quotes.parquet")


def test_new_quotes_show_within_a_session_and_have_factors(spark, folder):
    before = models.market_feature_table(spark, folder).count()
    add_quote(spark, folder, "2026-09-15")
    after = models.market_feature_table(spark, folder)
    assert after.count() == before + 1
    late = features.market_factor_features(spark, folder).where("date = '2026-09-15'").first()
    assert late.usd_inr_rate is not None and late.benchmark_usd_per_mt is not None


def test_horizon_has_as_many_steps_as_asked(spark, folder):
    assert models._horizon(spark, folder, "2026-08-22", 15).agg(F.max("step")).first()[0] == 15


def test_weather_of_unlisted_locations_counts(spark, folder):
    extra = read_table(spark, folder, "weather_payloads").limit(1).withColumn("location", F.lit("Nowhere"))
    weather = read_table(spark, folder, "weather_payloads").union(extra)
    locations = weather.select("location").distinct().count()
    weather.write.parquet(f"{folder}/more")
    os.remove(f"{folder}/weather_payloads.parquet")
    shutil.move(f"{folder}/more", f"{folder}/weather_payloads.parquet")
    count = factors.coverage_summary(spark, folder).where("source = 'weather'").first().markets
    assert count == locations
    assert any(fac._safe_name("Nowhere") in c for c in factors.daily_factor_wide(spark, folder).columns)


def test_landed_rows_of_any_page_have_their_own_order(spark):
    rows = spark.createDataFrame([(2, 1), (1, 1_000_001), (1, 1), (2**62, 5)], "page_id long, row_pos int")
    rows = rows.select("*", *(F.lit(None).cast("string").alias(c) for c in EXTRACT_COLUMNS if c not in rows.columns))
    landed = as_landed_quotes(rows, 7).orderBy("seq").collect()
    assert [(r.page_id, r.row_pos) for r in landed] == [(1, 1), (1, 1_000_001), (2, 1), (2**62, 5)]
    assert len({r.seq for r in landed}) == 4


@pytest.mark.parametrize("html, link", [
    ('<a data-href="/no/f.xlsx" HREF = "/yes/f.xlsx">', "https://x.org/yes/f.xlsx"),
    ("""<a href="/it's/f.xlsx">""", "https://x.org/it's/f.xlsx"),
    ('<a data-href="/no/f.xlsx">', None),
])
def test_download_links(spark, html, link):
    pages = spark.createDataFrame([(1, "https://x.org/page", html)], "page_id long, url string, html string")
    assert download_link_extract(pages, "f.xlsx").first().download_url == link


def test_absent_weather_arrays_count_as_empty(spark):
    days = '"time":["2024-01-01","2024-01-02"]'
    bodies = ['{"daily":{%s,"precipitation_sum":[1,null],"temperature_2m_mean":[20,21]}}' % days,
              '{"daily":{%s,"precipitation_sum":[1]}}' % days, '{}', None]
    payloads = spark.createDataFrame([(i, "Here", None, b) for i, b in enumerate(bodies)],
                                     "payload_id long, location string, fetched_at timestamp, body string")
    assert [tuple(r) for r in weather_array_mismatches(payloads).collect()] == [(1, "Here", 2, 1, 0)]

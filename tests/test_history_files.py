"""The history's stored forms: CSV export, month partitions, and page rows on top."""

import datetime as dt

from pyspark.sql import functions as F

from pricecast.operators import history as ops
from pricecast.plans import history
from pricecast.session import shared_dir
from pricecast.sources.exports import HISTORY_EXPORT, read_csv_export
from pricecast.sources.report_pages import report_page_extract
from tests.compare import assert_same, duck

D = dt.date


def test_csv_export_comes_back_whole(spark, tmp_path):
    texts = ["007", "", None, "  padded\t", 'say "hi", twice', "back\\slash\\", "\\", '"', "two\nlines", "cr\r\nlf", "lone\rcr", "ನಾರು", "#x", "null", ",", "a\\\"b"]
    rows = [(D(2024, 1, 1 + i), "M", t, t, t, 1.5, None, 0.1 + 0.2, 1e-7, t, t, t, None if i % 2 else 2024, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, HISTORY_EXPORT).repartition(3)
    ops.write_csv_export(df, f"{tmp_path}/export")
    got = read_csv_export(spark, f"{tmp_path}/export")
    assert got.schema == HISTORY_EXPORT
    assert sorted(got.collect(), key=lambda r: r.position) == [tuple(r) for r in rows]
    assert read_csv_export(spark, f"{tmp_path}/missing").schema == HISTORY_EXPORT


def test_reload_equals_export(spark, data_root):
    data = f"{data_root}/sf0.001"
    assert_same(history.quote_history_reload(spark, data), duck(data, history.QUOTE_HISTORY_EXPORT_SQL), ["position"])


UPSERT_SQL = f"""
WITH p AS (SELECT *, date_trunc('month', date)::DATE AS m FROM ({history.PARSED_QUOTES_SQL}) WHERE date IS NOT NULL AND market IS NOT NULL),
k AS (SELECT m, date, market, variety, grade, bool_or(batch >= 8900) AS landed, bool_or(batch < 8900) AS was,
      arg_max(to_json(struct_pack(district, unit, query_market, query_month, query_year, arrivals, min_price, max_price, modal)), (batch, seq)) AS after,
      arg_max(to_json(struct_pack(district, unit, query_market, query_month, query_year, arrivals, min_price, max_price, modal)), (batch, seq))
        FILTER (batch < 8900) AS before
      FROM p GROUP BY ALL)
SELECT m AS month_start, count(*) FILTER (was) AS rows_before, count(*) AS rows_after, count(*) FILTER (NOT was) AS added,
       count(*) FILTER (was AND landed AND before != after) AS updated, count(*) FILTER (was AND landed AND before = after) AS unchanged
FROM k GROUP BY m HAVING bool_or(landed)
"""


def test_upsert_of_the_last_landings(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data = f"{data_root}/{folder}"
        assert_same(history.stored_history_upsert(spark, data), duck(data, UPSERT_SQL), ["month_start"])


def test_page_rows_shuffle_without_headers_and_in_one_window(spark):
    # Made-up pages: a blank market means the one above, and page 1 was stored twice.
    table = lambda *rows: "<table id='report_grid'><tr><th>Market</th><th>Modal</th></tr>" + "".join(f"<tr><td>{m}</td><td>{p}</td></tr>" for m, p in rows) + "</table>"
    one, two = table(("", 1), ("Northfield", 2), ("", 3), ("Sub Total", 6), ("Eastham", 4)), table(("", 7))
    pages = spark.createDataFrame([(1, one), (2, two), (1, one), (3, None)], "page_id long, html string") \
        .select("*", *(F.lit(None).cast(kind).alias(c) for c, kind in (("query_market", "string"), ("query_month", "string"), ("query_year", "int"))))
    extracted = report_page_extract(pages)
    rows = sorted((r.page_id, r.row_pos, r.market, r.modal, r.grade) for r in extracted.collect())
    assert rows == [(1, 1, None, "1", ""), (1, 2, None, "1", ""), (1, 3, "Northfield", "2", ""), (1, 4, "Northfield", "2", ""), (1, 5, "Northfield", "3", ""),
                    (1, 6, "Northfield", "3", ""), (1, 7, "Eastham", "4", ""), (1, 8, "Eastham", "4", ""), (2, 1, None, "7", "")]
    above, *below = extracted._jdf.queryExecution().optimizedPlan().toString().split("Window [")
    assert len(below) == 1 and "headers" not in above


def test_refresh_keeps_every_key(spark, data_root):
    data = f"{data_root}/sf0.001"
    merged, refreshed = history.quote_history_merge(spark, data), history.report_history_refresh(spark, data)
    assert refreshed.groupBy(*ops.KEY).count().where("count > 1").isEmpty()
    kept = refreshed.where("page_id IS NULL").drop("page_id")
    assert kept.exceptAll(merged.select(kept.columns)).isEmpty()
    assert merged.select(*ops.KEY).exceptAll(refreshed.select(*ops.KEY)).isEmpty()
    assert refreshed.where(F.col("page_id").isNotNull()).count() > 0


def test_a_refresh_merges_the_quotes_once(spark, data_root, tmp_path, monkeypatch):
    count, seen = ops.refresh_counts, []
    monkeypatch.setattr(ops, "refresh_counts", lambda before, after: seen.append(before) or count(before, after))
    history.refreshed_history(spark, f"{data_root}/sf0.001", f"{tmp_path}/refreshed")
    assert seen and not any("quotes.parquet" in path for path in seen[0].inputFiles())

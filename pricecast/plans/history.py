"""Queries over the landed quote history: merge, rejects, audits, plans, export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import history as ops
from pricecast.operators import store
from pricecast.plans.common import DEFAULT_AS_OF, HISTORY_SQL, PARSED_QUOTES_SQL
from pricecast.session import shared_dir, stored_copy
from pricecast.sources.exports import read_csv_export
from pricecast.sources.report_pages import report_page_extract
from pricecast.sources.tables import read_table


def _quotes(spark, data_dir):
    return read_table(spark, data_dir, "quotes")


def quote_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed quotes into a month-partitioned history table.

    Writes the rejects (one table per run: folders per batch would number in
    the thousands), upserts valid rows (only touched months are
    rewritten) and returns the stored history read back from Parquet.
    """
    out = f"{shared_dir(spark)}/quote-history-{uuid.uuid4().hex}"
    quotes = _quotes(spark, data_dir)
    ops.quote_rejects(quotes).write.mode("overwrite").parquet(f"{out}/rejects")
    parsed = ops.valid_quotes(ops.parse_quotes(quotes))
    store.upsert_history(spark, parsed, f"{out}/history", f"{out}/_staging")
    return store.read_history(spark, f"{out}/history").select(*ops.HISTORY_COLUMNS)


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows without a usable date or market, written to a table of their own."""
    out = f"{shared_dir(spark)}/quote-rejects-{uuid.uuid4().hex}"
    ops.quote_rejects(_quotes(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def quote_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.high_water_mark(_quotes(spark, data_dir))


def refresh_plan(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    marks = ops.high_water_mark(_quotes(spark, data_dir))
    return ops.refresh_plan(read_table(spark, data_dir, "markets"), marks, as_of)


def replayed_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.replayed_landings(_quotes(spark, data_dir))


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.correction_history(_quotes(spark, data_dir))


def ingest_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.change_audit(ops.classify_changes(_quotes(spark, data_dir)))


def touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.touched_months(ops.classify_changes(_quotes(spark, data_dir)))


def quote_history_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ordered export with positions; also writes the CSV folder (replacing it)."""
    exported = ops.history_export(ops.merge_history(_quotes(spark, data_dir)))
    target = path or f"{shared_dir(spark)}/quote-history-export-{uuid.uuid4().hex}"
    ops.write_csv_export(exported, target)
    return exported


def quote_history_reload(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The history as its CSV export holds it; without ``path``, that of the current history is written first."""
    if not path:
        path = f"{shared_dir(spark)}/quote-history-export-{uuid.uuid4().hex}"
        quote_history_export(spark, data_dir, path)
    return read_csv_export(spark, path)


def stored_history_upsert(spark: SparkSession, data_dir: str, from_batch: int = 8900) -> DataFrame:
    """Merge the landings from ``from_batch`` on into the stored history of all earlier ones; report the months rewritten."""
    out = f"{shared_dir(spark)}/stored-history-{uuid.uuid4().hex}"
    quotes = _quotes(spark, data_dir)
    # The rejects, the report and the merge all read the landing; without a copy each would scan all quotes for it.
    landing = stored_copy(quotes.where(F.col("batch") >= from_batch), "landing")
    parsed = lambda rows: ops.valid_quotes(ops.parse_quotes(rows))
    store.upsert_history(spark, parsed(quotes.where(F.col("batch") < from_batch)), f"{out}/history", f"{out}/_staging")
    ops.quote_rejects(landing).write.parquet(f"{out}/rejects")
    return store.upsert_with_report(spark, parsed(landing), f"{out}/history", f"{out}/_staging", f"{out}/report")


def refreshed_history(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The merged quotes with all report pages on top, written under ``out`` with its rejects and counts."""
    pages = read_table(spark, data_dir, "report_pages")
    # Each is read twice.
    extracted = stored_copy(ops.parse_quotes(report_page_extract(pages, carry=("fetched_at",)), ops.PAGE_ORDER), "page-rows")
    stored = stored_copy(ops.merge_history(_quotes(spark, data_dir)), "merged-history")
    ops.refresh_from_pages(stored, extracted).write.parquet(f"{out}/history")
    extracted.where("date IS NULL OR market IS NULL").write.parquet(f"{out}/rejects")
    refreshed = spark.read.parquet(f"{out}/history")
    ops.refresh_counts(stored, refreshed).write.json(f"{out}/counts")
    return refreshed


def report_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all report pages into the stored history; their rows replace older values."""
    refreshed = refreshed_history(spark, data_dir, f"{shared_dir(spark)}/refreshed-history-{uuid.uuid4().hex}")
    return refreshed.select(*[c for c in ops.HISTORY_COLUMNS if c not in ("batch", "seq")], "page_id")


# ---- DuckDB cross-checks -------------------------------------------------

QUOTE_HISTORY_MERGE_SQL = HISTORY_SQL

QUOTE_REJECTS_SQL = f"""
SELECT DISTINCT batch, seq, raw_date AS date, raw_market AS market,
       CASE WHEN date IS NULL THEN 'bad_date' ELSE 'no_market' END AS reason
FROM ({PARSED_QUOTES_SQL}) p
WHERE date IS NULL OR market IS NULL
"""

QUOTE_HIGH_WATER_MARK_SQL = f"""
SELECT market, max(date) AS last_date
FROM ({PARSED_QUOTES_SQL}) p
WHERE date IS NOT NULL AND market IS NOT NULL
GROUP BY market
"""

REFRESH_PLAN_SQL = f"""
WITH marks AS ({QUOTE_HIGH_WATER_MARK_SQL}),
starts AS (
  SELECT m.market,
         CASE WHEN k.last_date IS NOT NULL
              THEN CAST(date_trunc('month', k.last_date) - INTERVAL 2 MONTH AS DATE)
              ELSE make_date(year(DATE '{DEFAULT_AS_OF}'), greatest(1, month(DATE '{DEFAULT_AS_OF}') - 3), 1)
         END AS start
  FROM markets m LEFT JOIN marks k ON m.market = k.market
)
SELECT market, CAST(unnest(generate_series(start, CAST(date_trunc('month', DATE '{DEFAULT_AS_OF}') AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month_start
FROM starts
WHERE start <= CAST(date_trunc('month', DATE '{DEFAULT_AS_OF}') AS DATE)
"""

REPLAYED_LANDINGS_SQL = """
SELECT batch, count(*) AS rows, count(*) - count(DISTINCT seq) AS copies
FROM quotes GROUP BY batch HAVING count(*) - count(DISTINCT seq) > 0
"""

CORRECTION_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT date, market, variety, grade, batch, seq, modal
  FROM ({PARSED_QUOTES_SQL}) p WHERE date IS NOT NULL AND market IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, market, variety, grade ORDER BY batch, seq) AS up,
            row_number() OVER (PARTITION BY date, market, variety, grade ORDER BY batch DESC, seq DESC) AS down,
            count(*) OVER (PARTITION BY date, market, variety, grade) AS versions
  FROM v
)
SELECT f.date, f.market, f.variety, f.grade, f.versions,
       f.batch AS first_batch, l.batch AS latest_batch, f.modal AS first_modal, l.modal AS latest_modal,
       f.modal IS DISTINCT FROM l.modal AS changed
FROM r f JOIN r l ON f.date = l.date AND f.market = l.market AND f.variety = l.variety AND f.grade = l.grade
WHERE f.up = 1 AND l.down = 1 AND f.versions >= 2
"""

_CLASSIFIED_SQL = f"""
SELECT batch, seq, date,
  CASE WHEN lag(batch) OVER w IS NULL AND lag(seq) OVER w IS NULL THEN 'added'
       WHEN (district, unit, query_market, query_month, query_year, arrivals, min_price, max_price, modal)
            IS NOT DISTINCT FROM
            (lag(district) OVER w, lag(unit) OVER w, lag(query_market) OVER w, lag(query_month) OVER w,
             lag(query_year) OVER w, lag(arrivals) OVER w, lag(min_price) OVER w, lag(max_price) OVER w,
             lag(modal) OVER w)
       THEN 'unchanged' ELSE 'updated' END AS status
FROM ({PARSED_QUOTES_SQL}) p
WHERE date IS NOT NULL AND market IS NOT NULL
WINDOW w AS (PARTITION BY date, market, variety, grade ORDER BY batch, seq)
"""

INGEST_CHANGE_AUDIT_SQL = f"""
SELECT batch, count(*) FILTER (WHERE status = 'added') AS added,
       count(*) FILTER (WHERE status = 'updated') AS updated,
       count(*) FILTER (WHERE status = 'unchanged') AS unchanged
FROM ({_CLASSIFIED_SQL}) c GROUP BY batch
"""

TOUCHED_MONTHS_SQL = f"""
SELECT DISTINCT batch, CAST(date_trunc('month', date) AS DATE) AS month_start
FROM ({_CLASSIFIED_SQL}) c WHERE status <> 'unchanged'
"""

QUOTE_HISTORY_EXPORT_SQL = f"""
SELECT date, market, district, variety, grade, arrivals, min_price, max_price, modal, unit,
       query_market, query_month, query_year,
       row_number() OVER (ORDER BY market, date, variety, grade) AS position
FROM ({HISTORY_SQL}) h
"""

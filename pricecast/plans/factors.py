"""Queries over external factor payloads and the daily factor calendar."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import calendars as cal
from pricecast.operators import factor_store as fs
from pricecast.operators import factors as fac
from pricecast.plans.common import DEFAULT_AS_OF, HISTORY_SQL, history, written_once
from pricecast.session import shared_dir
from pricecast.sources import payloads as pay
from pricecast.sources.tables import read_optional, read_table

DEFAULT_FILE_NAME = "monthly_prices_2026_08.xlsx"


def monthly_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.benchmark_monthly_prices(pay.benchmark_sheet_extract(read_optional(spark, data_dir, "sheet_cells")))


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.fx_rate_flatten(read_optional(spark, data_dir, "fx_payloads"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.weather_flatten(read_optional(spark, data_dir, "weather_payloads"))


def factor_table(spark: SparkSession, data_dir: str, start: str = cal.DEFAULT_START,
                 end: str = cal.DEFAULT_END) -> DataFrame:
    spine = cal.calendar_spine(spark, start, end)
    return fac.daily_factor_table(spine, monthly_benchmark(spark, data_dir), fx_rates(spark, data_dir),
                                  read_optional(spark, data_dir, "holidays"))


def factor_table_for(spark: SparkSession, data_dir: str, daily: DataFrame) -> DataFrame:
    """The factor table up to the default end or the last day of ``daily``, whichever is later."""
    last = daily.agg(F.max("date").cast("string")).first()[0]
    return factor_table(spark, data_dir, end=max(last or "", cal.DEFAULT_END))


def stored_factors(spark: SparkSession, data_dir: str, daily: DataFrame) -> DataFrame:
    """All factor values up to the last price, written once as a factor table for the jobs that build features."""
    def build():
        return fs.factor_values(factor_table_for(spark, data_dir, daily), weather(spark, data_dir))
    return written_once(spark, data_dir, "factor-values", build)


def factor_table_refresh(spark: SparkSession, data_dir: str, since: str = "2026-01-04", old_workbook: str = "monthly_prices_2025_12.xlsx",
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the factor table as it was before ``since``, then bring it up to ``as_of``; returns the values that changed."""
    def values(end, workbook, known):
        spine = cal.calendar_spine(spark, cal.DEFAULT_START, end)
        table = fac.daily_factor_table(spine, monthly_benchmark(spark, data_dir), pay.fx_rate_flatten(known(read_optional(spark, data_dir, "fx_payloads"))),
                                       read_optional(spark, data_dir, "holidays"), workbook)
        rain = pay.weather_flatten(known(read_optional(spark, data_dir, "weather_payloads")))
        return fs.factor_values(table, rain.join(F.broadcast(spine), "date", "left_semi"))

    out = f"{shared_dir(spark)}/factor-table-{uuid.uuid4().hex}"
    before = F.to_date(F.lit(since))
    day_before = str(date.fromisoformat(since) - timedelta(days=1))
    fs.write_factors(values(day_before, old_workbook, lambda payloads: payloads.where(F.col("fetched_at") < before)), f"{out}/values")
    return fs.refresh_factors(spark, values(as_of, None, lambda payloads: payloads), f"{out}/values", f"{out}/scratch")


def download_link_extract(spark: SparkSession, data_dir: str, file_name: str = DEFAULT_FILE_NAME,
                          fallback: str | None = None) -> DataFrame:
    return pay.download_link_extract(read_table(spark, data_dir, "landing_pages"), file_name, fallback)


def benchmark_sheet_extract(spark: SparkSession, data_dir: str, problems: str | None = None) -> DataFrame:
    """The benchmark column of each workbook; those without it are reported in the table ``problems``."""
    benchmark_sheet_problems(spark, data_dir).write.mode("overwrite").parquet(problems or f"{shared_dir(spark)}/sheet-problems-{uuid.uuid4().hex}")
    return pay.benchmark_sheet_extract(read_table(spark, data_dir, "sheet_cells"))


def benchmark_sheet_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.benchmark_missing_label(read_table(spark, data_dir, "sheet_cells"))


def benchmark_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_benchmark(spark, data_dir)


def fx_rate_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx_rates(spark, data_dir)


def weather_flatten(spark: SparkSession, data_dir: str, problems: str | None = None) -> DataFrame:
    """Daily weather by location; responses with arrays of unequal length are reported in the table ``problems``."""
    weather_payload_mismatch(spark, data_dir).write.mode("overwrite").parquet(problems or f"{shared_dir(spark)}/weather-problems-{uuid.uuid4().hex}")
    return weather(spark, data_dir)


def weather_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.weather_array_mismatches(read_table(spark, data_dir, "weather_payloads"))


def festival_calendar(spark: SparkSession, data_dir: str, start: str = cal.DEFAULT_START,
                      end: str = cal.DEFAULT_END) -> DataFrame:
    return cal.festival_calendar(cal.calendar_spine(spark, start, end), read_table(spark, data_dir, "holidays"))


def daily_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark, exchange rate and festivals of every day, written once as a table."""
    return written_once(spark, data_dir, "daily-factor-table", lambda: factor_table(spark, data_dir))


def daily_factor_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    w = weather(spark, data_dir)
    # Column names must be fixed before planning; the location list is a small dimension.
    locations = sorted(r.location for r in w.where(F.col("location").isNotNull()).select("location").distinct().collect())
    return fac.daily_factor_wide(daily_factor_table(spark, data_dir), w, locations)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    festivals = cal.festival_calendar(cal.calendar_spine(spark), read_optional(spark, data_dir, "holidays"))
    return fac.coverage_summary(history(spark, data_dir), monthly_benchmark(spark, data_dir),
                                fx_rates(spark, data_dir), weather(spark, data_dir), festivals)


def factor_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return fac.factor_freshness(monthly_benchmark(spark, data_dir), fx_rates(spark, data_dir),
                                weather(spark, data_dir), as_of)


# ---- DuckDB cross-checks -------------------------------------------------

SPINE_SQL = ("SELECT CAST(unnest(generate_series(DATE '2002-01-01', DATE '2026-08-22', INTERVAL 1 DAY)) AS DATE)"
             " AS date")

DOWNLOAD_LINK_EXTRACT_SQL = """
WITH h AS (
  SELECT page_id, url,
         list_filter(regexp_extract_all(html, 'href\\s*=\\s*["'']([^"'']*)["'']', 1),
                     lambda x: ends_with(x, 'monthly_prices_2026_08.xlsx'))[1] AS hit
  FROM landing_pages
)
SELECT page_id,
       CASE WHEN hit IS NULL THEN NULL
            WHEN starts_with(hit, '//') THEN 'https:' || hit
            WHEN starts_with(hit, '/') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || hit
            ELSE hit END AS download_url
FROM h
"""

_CELLS_SQL = """
WITH c AS (SELECT DISTINCT ON (workbook, sheet, row_idx, col_idx) * FROM sheet_cells),
pick AS (
  SELECT workbook, CASE WHEN bool_or(sheet = 'Monthly Prices') THEN 'Monthly Prices'
                        ELSE arg_min(sheet, sheet_pos) END AS sheet
  FROM c GROUP BY workbook
),
s AS (SELECT c.* FROM c JOIN pick USING (workbook, sheet)),
lab AS (
  SELECT workbook, row_idx AS lr, col_idx AS lc FROM (
    SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY row_idx, col_idx) AS rn
    FROM s WHERE contains(lower(value), 'coconut oil')) WHERE rn = 1
)
"""

BENCHMARK_SHEET_EXTRACT_SQL = _CELLS_SQL + """
SELECT s.workbook, s.row_idx,
       max(CASE WHEN s.col_idx = 0 THEN s.value END) AS period,
       max(CASE WHEN s.col_idx = lab.lc THEN s.value END) AS value
FROM s JOIN lab ON s.workbook = lab.workbook AND s.row_idx > lab.lr
GROUP BY s.workbook, s.row_idx
HAVING period IS NOT NULL AND value IS NOT NULL
"""

BENCHMARK_MONTHLY_PRICES_SQL = f"""
WITH e AS ({BENCHMARK_SHEET_EXTRACT_SQL}),
p AS (
  SELECT workbook, row_idx, regexp_replace(period, '^\\s+|\\s+$', '', 'g') AS per,
         regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS val FROM e
),
q AS (
  SELECT workbook, row_idx,
         CAST(regexp_extract(per, '^([0-9]{{4}})M([0-9]{{1,2}})', 1) AS INTEGER) AS y,
         CAST(regexp_extract(per, '^([0-9]{{4}})M([0-9]{{1,2}})', 2) AS INTEGER) AS m,
         CASE WHEN regexp_matches(val, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST(val AS DOUBLE) END AS price
  FROM p WHERE regexp_matches(per, '^([0-9]{{4}})M([0-9]{{1,2}})')
)
SELECT workbook, make_date(y, m, 1) AS month, price AS price_usd_per_mt
FROM q WHERE m BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY workbook, y, m ORDER BY row_idx DESC) = 1
"""

FX_RATE_FLATTEN_SQL = """
WITH j AS (SELECT payload_id, fetched_at, CAST(json_extract(body, '$.rates') AS MAP(VARCHAR, MAP(VARCHAR, DOUBLE))) AS rates
           FROM fx_payloads),
e AS (SELECT payload_id, fetched_at, unnest(map_entries(rates)) AS kv FROM j),
r AS (SELECT payload_id, fetched_at, TRY_CAST(kv.key AS DATE) AS rate_date, kv.value['INR'] AS rate FROM e)
SELECT rate_date, rate, payload_id
FROM r WHERE rate_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

WEATHER_FLATTEN_SQL = """
WITH j AS (
  SELECT payload_id, location, fetched_at,
         CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS r,
         CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS tm
  FROM weather_payloads
),
e AS (
  SELECT payload_id, location, fetched_at, TRY_CAST(t[i] AS DATE) AS date, r[i] AS rain, tm[i] AS temp
  FROM j, range(1, len(t) + 1) g(i)
)
SELECT location, date, rain AS rainfall_mm, temp AS temp_c
FROM e WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

_FESTIVAL_DAYS_SQL = """
SELECT date, arg_min(name, (priority IS NULL, priority, holiday_date, name)) AS nearest_festival
FROM (SELECT DISTINCT holiday_date, name, priority,
             CAST(unnest(generate_series(holiday_date - INTERVAL 10 DAY, holiday_date, INTERVAL 1 DAY)) AS DATE) AS date
      FROM holidays)
GROUP BY date
"""

FESTIVAL_CALENDAR_SQL = f"""
SELECT s.date, CASE WHEN f.date IS NULL THEN 0 ELSE 1 END AS is_festival_window,
       coalesce(f.nearest_festival, '') AS nearest_festival
FROM ({SPINE_SQL}) s LEFT JOIN ({_FESTIVAL_DAYS_SQL}) f ON s.date = f.date
"""

DAILY_FACTOR_TABLE_SQL = f"""
WITH bm AS ({BENCHMARK_MONTHLY_PRICES_SQL}),
b AS (SELECT month AS date, price_usd_per_mt FROM bm
      WHERE workbook = (SELECT max(workbook) FROM bm) AND price_usd_per_mt IS NOT NULL),
fx AS (SELECT rate_date AS date, rate FROM ({FX_RATE_FLATTEN_SQL}) x WHERE rate IS NOT NULL)
SELECT s.date,
       (SELECT arg_max(price_usd_per_mt, date) FROM b WHERE b.date <= s.date) AS benchmark_usd_per_mt,
       (SELECT arg_max(rate, date) FROM fx WHERE fx.date <= s.date) AS usd_inr_rate,
       f.is_festival_window, f.nearest_festival
FROM ({SPINE_SQL}) s JOIN ({FESTIVAL_CALENDAR_SQL}) f ON s.date = f.date
"""

COVERAGE_SUMMARY_SQL = f"""
WITH h AS ({HISTORY_SQL}), bm AS ({BENCHMARK_MONTHLY_PRICES_SQL}),
fx AS ({FX_RATE_FLATTEN_SQL}), w AS ({WEATHER_FLATTEN_SQL}), f AS ({FESTIVAL_CALENDAR_SQL})
SELECT 'history' AS source, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT market) AS markets FROM h
UNION ALL
SELECT 'benchmark', count(*), min(month), max(month), NULL FROM bm
WHERE workbook = (SELECT max(workbook) FROM bm) AND price_usd_per_mt IS NOT NULL
UNION ALL
SELECT 'fx', count(*), min(rate_date), max(rate_date), NULL FROM fx WHERE rate IS NOT NULL
UNION ALL
SELECT 'weather', count(*), min(date), max(date), count(DISTINCT location) FROM w
UNION ALL
SELECT 'festival', count(*), min(date), max(date), NULL FROM f WHERE is_festival_window = 1
"""

FACTOR_FRESHNESS_SQL = f"""
WITH bm AS ({BENCHMARK_MONTHLY_PRICES_SQL}), fx AS ({FX_RATE_FLATTEN_SQL}), w AS ({WEATHER_FLATTEN_SQL}),
u AS (
  SELECT 'benchmark' AS source, '' AS location, max(month) AS last_date FROM bm
  WHERE workbook = (SELECT max(workbook) FROM bm) AND price_usd_per_mt IS NOT NULL
  UNION ALL SELECT 'fx', '', max(rate_date) FROM fx WHERE rate IS NOT NULL
  UNION ALL SELECT 'rainfall', location, max(date) FROM w WHERE rainfall_mm IS NOT NULL GROUP BY location
  UNION ALL SELECT 'temperature', location, max(date) FROM w WHERE temp_c IS NOT NULL GROUP BY location
)
SELECT source, location, last_date, CAST(DATE '{DEFAULT_AS_OF}' - last_date AS INTEGER) AS days_stale FROM u
"""

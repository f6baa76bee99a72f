"""Shared pieces of the query entry points and their DuckDB cross-checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import daily as daily_ops
from pricecast.operators import history as history_ops
from pricecast.session import shared_dir
from pricecast.sources.tables import files_version, read_table

DEFAULT_AS_OF = "2026-08-22"
DEFAULT_VARIETY = "MILLING"


_WRITTEN: dict[tuple, str] = {}


def _key(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Changes with every input file, so results follow the data within a session."""
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), name, files_version(spark, data_dir))


def is_written(spark: SparkSession, data_dir: str, name: str) -> bool:
    return _key(spark, data_dir, name) in _WRITTEN


def written_once(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """Write ``build()`` once per session and input folder; read it back after."""
    key = _key(spark, data_dir, name)
    if key not in _WRITTEN:
        path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
        build().write.mode("overwrite").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key])


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_ops.merge_history(read_table(spark, data_dir, "quotes"))


def daily_prices(spark: SparkSession, data_dir: str, variety: str = DEFAULT_VARIETY) -> DataFrame:
    """One weighted price per market and day of one variety.

    The landed rows of the variety are hashed once on ``(market, date)``:
    that partitioning satisfies both the history merge (its key contains
    market and date) and the daily collapse, so the quotes shuffle once.
    Dates spread even a market holding a large share of rows.
    """
    parsed = history_ops.valid_quotes(history_ops.parse_quotes(read_table(spark, data_dir, "quotes")))
    rows = history_ops.by_market_day(parsed.where(F.upper("variety") == F.lit(variety)))
    cols = history_ops.KEY + history_ops.MEASURES + ["batch", "seq"]
    current = history_ops.latest_per_key(rows.select(*cols), cols)
    return daily_ops.weighted_daily_price(daily_ops.clean_quotes(current, variety))


def shared_daily_prices(spark: SparkSession, data_dir: str, variety: str = DEFAULT_VARIETY) -> DataFrame:
    """The daily panel, written once per session and input folder, for plans that read it several times.

    Without this, each use would re-scan and re-shuffle the quotes, the
    largest table; the panel is far smaller (one row per market and day).
    """
    return written_once(spark, data_dir, f"daily-prices-{variety}", lambda: daily_prices(spark, data_dir, variety))


# DuckDB building blocks mirroring pricecast.functions.parsing, used by the
# cross-check SQL of every query that reads quotes.
SQL_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def sql_strip(c: str) -> str:
    return SQL_STRIP.format(c=c)


def sql_date(c: str) -> str:
    s = sql_strip(c)
    return (f"CASE WHEN regexp_matches({s}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END")


def sql_number(c: str) -> str:
    s = sql_strip(c)
    return (f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def sql_market(c: str) -> str:
    s = f"upper({sql_strip(c)})"
    return f"CASE WHEN length({s}) > 0 THEN {s} END"


PARSED_QUOTES_SQL = f"""
SELECT batch, seq, {sql_date('date')} AS date, {sql_market('market')} AS market,
       variety, grade, district,
       {sql_number('arrivals')} AS arrivals, {sql_number('min_price')} AS min_price,
       {sql_number('max_price')} AS max_price, {sql_number('modal')} AS modal,
       unit, query_market, query_month, query_year,
       date AS raw_date, market AS raw_market
FROM quotes
"""

HISTORY_SQL = f"""
SELECT date, market, variety, grade, district, arrivals, min_price, max_price, modal, unit,
       query_market, query_month, query_year, batch, seq
FROM ({PARSED_QUOTES_SQL}) p
WHERE date IS NOT NULL AND market IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, market, variety, grade ORDER BY batch DESC, seq DESC) = 1
"""

DAILY_SQL = f"""
SELECT market, date,
       CASE WHEN sum(coalesce(arrivals, 0)) > 0
            THEN sum(modal * (coalesce(arrivals, 0) + 1e-9)) / sum(coalesce(arrivals, 0) + 1e-9)
            ELSE avg(modal) END AS modal,
       avg(min_price) AS min_price, avg(max_price) AS max_price,
       coalesce(sum(arrivals), 0) AS arrivals
FROM ({HISTORY_SQL}) h
WHERE upper(variety) = 'MILLING' AND modal IS NOT NULL
GROUP BY market, date
"""

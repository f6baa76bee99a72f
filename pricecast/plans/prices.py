"""Queries over daily prices: cleaning, collapse, monthly and seasonal views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import daily as daily_ops
from pricecast.operators import seasonality as season_ops
from pricecast.plans.common import DAILY_SQL, DEFAULT_VARIETY, HISTORY_SQL, daily_prices, history


def clean_quotes(spark: SparkSession, data_dir: str, variety: str = DEFAULT_VARIETY) -> DataFrame:
    return daily_ops.clean_quotes(history(spark, data_dir), variety)


def weighted_daily_price(spark: SparkSession, data_dir: str, variety: str = DEFAULT_VARIETY) -> DataFrame:
    return daily_prices(spark, data_dir, variety)


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ops.monthly_price_summary(daily_prices(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_ops.seasonal_index(daily_prices(spark, data_dir))


def best_selling_month(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_prices(spark, data_dir)
    return season_ops.best_selling_month(daily)


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_ops.seasonality_matrix(season_ops.seasonal_index(daily_prices(spark, data_dir)))


# ---- DuckDB cross-checks -------------------------------------------------

CLEAN_QUOTES_SQL = f"""
SELECT market, date, variety, grade, arrivals, min_price, max_price, modal
FROM ({HISTORY_SQL}) h WHERE upper(variety) = 'MILLING' AND modal IS NOT NULL
"""

WEIGHTED_DAILY_PRICE_SQL = DAILY_SQL

MONTHLY_PRICE_SUMMARY_SQL = f"""
SELECT market, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS days,
       avg(modal) AS mean_modal, min(min_price) AS low_price, max(max_price) AS high_price,
       sum(arrivals) AS total_arrivals
FROM ({DAILY_SQL}) d GROUP BY ALL
"""

SEASONAL_INDEX_SQL = f"""
WITH d AS ({DAILY_SQL}),
r AS (SELECT market, date, CASE WHEN avg(modal) OVER (PARTITION BY market, year(date)) <> 0
                THEN modal / avg(modal) OVER (PARTITION BY market, year(date)) END AS ratio FROM d),
m AS (SELECT market, CAST(month(date) AS INTEGER) AS month, count(ratio) AS rows, avg(ratio) AS mean_ratio
      FROM r GROUP BY ALL HAVING count(ratio) >= 3)
SELECT market, month, strftime(make_date(2000, month, 1), '%B') AS month_name, rows, mean_ratio,
       round_even((mean_ratio - 1) * 100, 1) + 0.0 AS index
FROM m
"""

BEST_SELLING_MONTH_SQL = f"""
WITH s AS ({SEASONAL_INDEX_SQL}),
b AS (SELECT market, month, index, row_number() OVER (PARTITION BY market ORDER BY mean_ratio DESC, month) AS rb,
             row_number() OVER (PARTITION BY market ORDER BY mean_ratio, month) AS rw FROM s),
mk AS (SELECT DISTINCT market FROM ({DAILY_SQL}) d)
SELECT mk.market, b1.month AS best_month, b1.index AS best_index, b2.month AS worst_month, b2.index AS worst_index
FROM mk LEFT JOIN b b1 ON b1.market = mk.market AND b1.rb = 1
        LEFT JOIN b b2 ON b2.market = mk.market AND b2.rw = 1
"""

SEASONALITY_MATRIX_SQL = f"""
WITH s AS ({SEASONAL_INDEX_SQL})
SELECT market,
""" + ",\n".join(
    f"       coalesce(max(index) FILTER (WHERE month = {m}), 0.0) AS m{m:02d}" for m in range(1, 13)
) + """
FROM s GROUP BY market
"""

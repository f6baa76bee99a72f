"""Daily external factors aligned to a calendar, and their per-market view.

Sparse series (monthly benchmark, business-day exchange rates) are
forward-filled onto the daily spine.  The fill is one ordered pass over
spine days plus source points; both are bounded by the calendar length
(decades of days), independent of quote volume, so the single ordered
partition it needs stays small at any scale.  Factor tables join the
market panel on date; Spark broadcasts them when its size estimate allows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.calendars import festival_calendar
from pricecast.operators.features import by_market


def forward_fill(spine: DataFrame, points: DataFrame, value: str, name: str) -> DataFrame:
    """Latest non-null ``value`` dated on or before each spine day (else null).

    Points dated before the spine start still seed the fill.
    """
    pts = points.where(F.col(value).isNotNull()).select("date", F.col(value).alias("v"), F.lit(0).alias("kind"))
    days = spine.select("date", F.lit(None).cast("double").alias("v"), F.lit(1).alias("kind"))
    w = Window.orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.unionByName(pts)
        .withColumn(name, F.last("v", ignorenulls=True).over(w))
        .where(F.col("kind") == 1)
        .select("date", name)
    )


def default_workbook(monthly: DataFrame) -> DataFrame:
    """The benchmark rows of the greatest workbook name."""
    latest = monthly.agg(F.max("workbook").alias("workbook"))
    return monthly.join(F.broadcast(latest), "workbook", "left_semi")


def daily_factor_table(spine: DataFrame, monthly: DataFrame, fx: DataFrame, holidays: DataFrame,
                       workbook: str | None = None) -> DataFrame:
    """Benchmark price, exchange rate and festival columns per spine day."""
    bench = monthly.where(F.col("workbook") == workbook) if workbook else default_workbook(monthly)
    bench = bench.select(F.col("month").alias("date"), "price_usd_per_mt")
    rates = fx.select(F.col("rate_date").alias("date"), "rate")
    return (
        spine
        .join(forward_fill(spine, bench, "price_usd_per_mt", "benchmark_usd_per_mt"), "date", "left")
        .join(forward_fill(spine, rates, "rate", "usd_inr_rate"), "date", "left")
        .join(festival_calendar(spine, holidays), "date", "left")
        .select("date", "benchmark_usd_per_mt", "usd_inr_rate",
                F.coalesce("is_festival_window", F.lit(0)).alias("is_festival_window"),
                F.coalesce("nearest_festival", F.lit("")).alias("nearest_festival"))
    )


def _safe_name(location: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", location.lower()).strip("_")


def daily_factor_wide(factors: DataFrame, weather: DataFrame, locations: list[str]) -> DataFrame:
    """The factor table with ``rainfall_<location>_mm`` and ``temp_<location>_c`` columns.

    ``locations`` fixes the pivot columns (and their order) up front, so
    the pivot needs no extra job to discover them.
    """
    wide = weather.where(F.col("location").isin(locations)).groupBy("date").pivot("location", locations).agg(
        F.first("rainfall_mm").alias("rain"), F.first("temp_c").alias("temp"))
    cols = []
    for loc in locations:
        cols.append(F.col(f"`{loc}_rain`").alias(f"rainfall_{_safe_name(loc)}_mm"))
        cols.append(F.col(f"`{loc}_temp`").alias(f"temp_{_safe_name(loc)}_c"))
    return factors.join(wide, "date", "left").select(
        "date", "benchmark_usd_per_mt", "usd_inr_rate", *cols, "is_festival_window", "nearest_festival")


def market_factor_features(daily: DataFrame, factors: DataFrame, markets: DataFrame, weather: DataFrame) -> DataFrame:
    """Factors and the market's own weather per market-day, plus rolling terms.

    ``factors`` holds one row per calendar day of a fixed range, so its
    size is bounded by that range and it is broadcast rather than shuffling
    the panel by date.

    ``rainfall_roll_90`` averages the market's last 90 rows (current one
    included, nulls skipped); ``benchmark_change`` is the difference from
    the market's previous row.
    """
    rows = (
        daily.select("market", "date")
        .join(F.broadcast(factors.select("date", "benchmark_usd_per_mt", "usd_inr_rate", "is_festival_window")),
              "date", "left")
        .join(markets.select("market", "location"), "market", "left")
        .join(weather.select("location", "date", "rainfall_mm", "temp_c"), ["location", "date"], "left")
    )
    return rows.select(
        "market", "date", "benchmark_usd_per_mt", "usd_inr_rate",
        F.coalesce("is_festival_window", F.lit(0)).alias("is_festival_window"),
        "rainfall_mm", "temp_c",
        F.avg("rainfall_mm").over(by_market().rowsBetween(-89, 0)).alias("rainfall_roll_90"),
        (F.col("benchmark_usd_per_mt") - F.lag("benchmark_usd_per_mt").over(by_market())).alias("benchmark_change"),
    )


def coverage_summary(history: DataFrame, monthly: DataFrame, fx: DataFrame, weather: DataFrame,
                     festivals: DataFrame) -> DataFrame:
    """Rows, first and last date of each aligned source (and market counts)."""
    hist = history.agg(F.lit("history").alias("source"), F.count(F.lit(1)).alias("rows"),
                       F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                       F.count_distinct("market").alias("markets"))
    bench = default_workbook(monthly).where(F.col("price_usd_per_mt").isNotNull()).agg(
        F.lit("benchmark").alias("source"), F.count(F.lit(1)).alias("rows"),
        F.min("month").alias("first_date"), F.max("month").alias("last_date"),
        F.lit(None).cast("long").alias("markets"))
    rates = fx.where(F.col("rate").isNotNull()).agg(
        F.lit("fx").alias("source"), F.count(F.lit(1)).alias("rows"),
        F.min("rate_date").alias("first_date"), F.max("rate_date").alias("last_date"),
        F.lit(None).cast("long").alias("markets"))
    wth = weather.agg(
        F.lit("weather").alias("source"), F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("location").alias("markets"))
    fest = festivals.where(F.col("is_festival_window") == 1).agg(
        F.lit("festival").alias("source"), F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.lit(None).cast("long").alias("markets"))
    return hist.unionByName(bench).unionByName(rates).unionByName(wth).unionByName(fest)


def factor_freshness(monthly: DataFrame, fx: DataFrame, weather: DataFrame, as_of: str) -> DataFrame:
    """Last day with a value per factor source (and weather location)."""
    d = F.to_date(F.lit(as_of))
    bench = default_workbook(monthly).where(F.col("price_usd_per_mt").isNotNull()).agg(
        F.lit("benchmark").alias("source"), F.lit("").alias("location"), F.max("month").alias("last_date"))
    rates = fx.where(F.col("rate").isNotNull()).agg(
        F.lit("fx").alias("source"), F.lit("").alias("location"), F.max("rate_date").alias("last_date"))
    rain = weather.where(F.col("rainfall_mm").isNotNull()).groupBy("location").agg(
        F.lit("rainfall").alias("source"), F.max("date").alias("last_date"))
    temp = weather.where(F.col("temp_c").isNotNull()).groupBy("location").agg(
        F.lit("temperature").alias("source"), F.max("date").alias("last_date"))
    out = bench.unionByName(rates).unionByName(rain.select("source", "location", "last_date")) \
        .unionByName(temp.select("source", "location", "last_date"))
    return out.withColumn("days_stale", F.datediff(d, "last_date"))

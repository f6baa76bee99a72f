"""Calendars: the daily spine, festival windows and tender schedules.

Festival windows are a range join (day within ``[holiday - k, holiday]``).
Instead of a nested-loop join, each holiday is expanded into its ``k + 1``
days and joined on equality; the expansion is bounded by the holiday list
times the window length, not by any fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.functions.parsing import weekday0

DEFAULT_START = "2002-01-01"
DEFAULT_END = "2026-08-22"
FESTIVAL_DAYS_BEFORE = 10


def calendar_spine(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row per calendar day, both ends included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))


def festival_days(holidays: DataFrame, days_before: int = FESTIVAL_DAYS_BEFORE) -> DataFrame:
    """Every day covered by some holiday window, with the naming holiday.

    The name comes from the covering holiday with the least priority
    (null last), then the earliest date, then the least name.
    """
    h = holidays.select("holiday_date", "name", "priority").distinct()
    days = h.select(
        F.explode(F.sequence(F.date_sub("holiday_date", days_before), F.col("holiday_date"))).alias("date"),
        "holiday_date", "name", "priority",
    )
    rank = F.struct(F.col("priority").isNull().alias("p_null"), "priority", "holiday_date", "name")
    return days.groupBy("date").agg(F.min_by("name", rank).alias("nearest_festival")) \
        .withColumn("is_festival_window", F.lit(1))


def festival_calendar(spine: DataFrame, holidays: DataFrame, days_before: int = FESTIVAL_DAYS_BEFORE) -> DataFrame:
    covered = festival_days(holidays, days_before)
    return spine.join(covered, "date", "left").select(
        "date",
        F.coalesce("is_festival_window", F.lit(0)).alias("is_festival_window"),
        F.coalesce("nearest_festival", F.lit("")).alias("nearest_festival"),
    )


def _scheduled(markets: DataFrame) -> DataFrame:
    return markets.select("market", "weekdays").where(F.size("weekdays") > 0)


def next_tender_date(markets: DataFrame, as_of: str) -> DataFrame:
    """First listed weekday strictly after ``as_of`` (holidays not skipped)."""
    d = F.to_date(F.lit(as_of))
    ahead = F.array_min(F.transform("weekdays", lambda wd: F.pmod(wd - weekday0(d) - 1, F.lit(7)) + 1))
    return _scheduled(markets).select("market", F.date_add(d, ahead).alias("next_tender"))


def tender_dates(markets: DataFrame, as_of: str, n: int = 10) -> DataFrame:
    """The next ``n`` scheduled dates per market, ``step`` 1..n in date order."""
    d = F.to_date(F.lit(as_of))
    window = F.sequence(F.date_add(d, 1), F.date_add(d, 7 * n))
    chosen = F.slice(F.filter(window, lambda x: F.array_contains(F.col("weekdays"), weekday0(x))), 1, n)
    return _scheduled(markets).select("market", F.posexplode(chosen).alias("pos", "tender_date")) \
        .select("market", (F.col("pos") + 1).alias("step"), "tender_date")


def tender_horizon(markets: DataFrame, holidays: DataFrame, as_of: str, n: int = 10) -> DataFrame:
    covered = festival_days(holidays)
    return tender_dates(markets, as_of, n).join(
        covered.withColumnRenamed("date", "tender_date"), "tender_date", "left"
    ).select(
        "market", "step", "tender_date",
        F.coalesce("is_festival_window", F.lit(0)).alias("is_festival_window"),
        F.coalesce("nearest_festival", F.lit("")).alias("festival"),
    )


def upcoming_festivals(horizon: DataFrame, k: int = 3) -> DataFrame:
    firsts = horizon.where(F.col("is_festival_window") == 1).groupBy("market", "festival") \
        .agg(F.min("tender_date").alias("first_tender"))
    w = Window.partitionBy("market").orderBy("first_tender", "festival")
    return firsts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("market", "rank", "festival", "first_tender")

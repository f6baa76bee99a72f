"""Seasonal price index per market and calendar month.

Each daily price is divided by its market's mean in that calendar year
(partial years count), then ratios are averaged per calendar month over
rows.  The input is the daily panel (at most one row per market and day),
so a (market, year) window holds at most 366 rows however many raw quotes
a market has; the yearly mean is a window over it, and the daily panel is
computed once for the index, the ranking and the list of markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.labels import english_month_name

MIN_ROWS = 3  # a month needs at least this many daily rows to get an index


def yearly_ratio(daily: DataFrame) -> DataFrame:
    """Adds ``ratio`` = modal / mean modal of the market's calendar year.

    A year whose mean is 0 leaves its ratios undefined (null); such rows
    are not counted by the per-month statistics.
    """
    with_year = daily.withColumn("year", F.year("date"))
    year_mean = F.avg("modal").over(Window.partitionBy("market", "year"))
    return with_year.withColumn("ratio", F.try_divide(F.col("modal"), year_mean))


def month_ratios(daily: DataFrame) -> DataFrame:
    """Per market and calendar month: rows with a ratio and their mean ratio.

    Every market of ``daily`` appears, even when no month has enough rows.
    """
    per_month = yearly_ratio(daily).groupBy("market", F.month("date").alias("month")).agg(
        F.count("ratio").alias("rows"), F.avg("ratio").alias("mean_ratio"))
    return per_month.select("*", F.bround((F.col("mean_ratio") - 1) * 100, 1).alias("index"))


def seasonal_index(daily: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    return month_ratios(daily).where(F.col("rows") >= min_rows).select(
        "market", "month", english_month_name("month").alias("month_name"), "rows", "mean_ratio", "index")


def best_selling_month(daily: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Best and worst month per market on the unrounded mean ratio.

    Ties go to the earlier month; months with fewer than ``min_rows`` rows
    do not compete (a null ordering value is skipped), and a market with
    no qualifying month gets nulls.
    """
    ok = (F.col("rows") >= min_rows) & F.col("mean_ratio").isNotNull()
    agg = month_ratios(daily).groupBy("market").agg(
        F.max_by(F.struct("month", "index"), F.when(ok, F.struct("mean_ratio", -F.col("month")))).alias("best"),
        F.min_by(F.struct("month", "index"), F.when(ok, F.struct("mean_ratio", "month"))).alias("worst"),
    )
    return agg.select(
        "market",
        F.col("best.month").alias("best_month"), F.col("best.index").alias("best_index"),
        F.col("worst.month").alias("worst_month"), F.col("worst.index").alias("worst_index"),
    )


def seasonality_matrix(index: DataFrame) -> DataFrame:
    """Market x month grid, 0.0 where a month was not kept.

    The pivot values are fixed (1..12), so no extra job discovers them.
    """
    grid = index.groupBy("market").pivot("month", list(range(1, 13))).agg(F.first("index"))
    return grid.select("market", *[
        F.coalesce(F.col(str(m)), F.lit(0.0)).alias(f"m{m:02d}") for m in range(1, 13)])


def festival_price_effect(daily: DataFrame, festival_days: DataFrame) -> DataFrame:
    """Detrended price inside versus outside festival windows, per market."""
    rows = yearly_ratio(daily).join(festival_days.select("date", "is_festival_window"), "date", "left") \
        .withColumn("flag", F.coalesce("is_festival_window", F.lit(0)))
    out = rows.groupBy("market").agg(
        F.count_if(F.col("flag") == 1).alias("festival_days"),
        F.count_if(F.col("flag") == 0).alias("other_days"),
        F.avg(F.when(F.col("flag") == 1, F.col("ratio"))).alias("festival_ratio"),
        F.avg(F.when(F.col("flag") == 0, F.col("ratio"))).alias("other_ratio"),
    )
    return out.withColumn("lift", F.col("festival_ratio") - F.col("other_ratio"))

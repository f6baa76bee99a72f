"""Per-market summaries used by reports and by the next-step forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.parsing import weekday0


def market_staleness(markets: DataFrame, history: DataFrame, as_of: str) -> DataFrame:
    last = history.groupBy("market").agg(F.max("date").alias("last_quote_date"))
    return markets.select("market").join(last, "market", "left").select(
        "market", "last_quote_date",
        F.datediff(F.to_date(F.lit(as_of)), "last_quote_date").alias("days_stale"))


def schedule_adherence(markets: DataFrame, history: DataFrame) -> DataFrame:
    days = history.select("market", "date").distinct()
    sched = markets.select("market", "weekdays").where(F.size("weekdays") > 0)
    on = F.array_contains("weekdays", weekday0("date"))
    return days.join(sched, "market").groupBy("market").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(on).alias("on_schedule"),
    ).withColumn("share", F.col("on_schedule") / F.col("days"))


def recent_history(daily: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` latest rows per market, numbered oldest first.

    The descending rank filter lets Spark apply a per-partition group
    limit before the shuffle, so only ``n`` rows per market move.
    """
    newest = Window.partitionBy("market").orderBy(F.col("date").desc())
    top = daily.withColumn("rk", F.row_number().over(newest)).where(F.col("rk") <= n)
    oldest = Window.partitionBy("market").orderBy("date")
    return top.select("market", F.row_number().over(oldest).alias("position"), "date", "modal")


SPLIT = r"[,\s]+"


def recipient_list(subscribers: DataFrame) -> DataFrame:
    """Primary recipient first, then the pieces of the extra list, blanks dropped."""
    primary = F.col("primary_recipient")
    primary = F.when(F.length(F.regexp_replace(primary, r"^\s+|\s+$", "")) > 0, primary)
    extras = F.coalesce(F.split(F.col("extra_recipients"), SPLIT), F.array().cast("array<string>"))
    all_ = F.filter(F.concat(F.array(primary), extras), lambda x: x.isNotNull() & (F.length(x) > 0))
    return subscribers.select("subscriber_id", F.posexplode(all_).alias("pos", "recipient")).select(
        "subscriber_id", (F.col("pos") + 1).alias("position"), "recipient")


def last_non_null(col: str):
    """Value of ``col`` on the latest date where it is not null."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("date")))


def latest_known_values(rows: DataFrame) -> DataFrame:
    """Per market: date range, last row's price and arrivals, last known factors."""
    return rows.groupBy("market").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max_by("modal", "date").alias("last_modal"),
        F.max_by("arrivals", "date").alias("last_arrivals"),
        last_non_null("benchmark_usd_per_mt").alias("last_benchmark"),
        last_non_null("benchmark_change").alias("last_benchmark_change"),
        last_non_null("usd_inr_rate").alias("last_usd_inr_rate"),
        last_non_null("rainfall_roll_90").alias("last_rainfall_roll_90"),
        last_non_null("peer_price").alias("last_peer_price"),
    )


def trailing_summary(rows: DataFrame) -> DataFrame:
    """Statistics over each market's latest 4, 12 and 30 rows (latest included)."""
    newest = Window.partitionBy("market").orderBy(F.col("date").desc())
    top = rows.withColumn("rk", F.row_number().over(newest)).where(F.col("rk") <= 30)

    def last(k, c):
        return F.when(F.col("rk") <= k, F.col(c))

    return top.groupBy("market").agg(
        F.avg(last(4, "modal")).alias("mean_4"),
        F.stddev_samp(last(4, "modal")).alias("std_4"),
        F.avg(last(12, "modal")).alias("mean_12"),
        F.avg(last(4, "arrivals")).alias("arrivals_mean_4"),
        F.avg("rainfall_mm").alias("rainfall_mean_30"),
        F.avg("temp_c").alias("temp_mean_30"),
    )

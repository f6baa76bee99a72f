"""From history rows to one daily price per market.

``clean_quotes`` selects one variety (upper-cased, deliberately not trimmed,
so ``'MILLING '`` is a different variety) and drops rows without a modal
price.  ``weighted_daily_price`` collapses grades per market and day with
an arrivals-weighted modal written as plain sums, so Spark's partial
aggregation combines map-side before the shuffle on ``(market, date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT_EPSILON = 1e-9  # added to every arrivals weight


def clean_quotes(history: DataFrame, variety: str = "MILLING") -> DataFrame:
    return (
        history.where((F.upper("variety") == F.lit(variety)) & F.col("modal").isNotNull())
        .select("market", "date", "variety", "grade", "arrivals", "min_price", "max_price", "modal")
    )


def weighted_daily_price(clean: DataFrame) -> DataFrame:
    arrivals0 = F.coalesce(F.col("arrivals"), F.lit(0.0))
    weight = arrivals0 + F.lit(WEIGHT_EPSILON)
    total = F.sum(arrivals0)
    modal = F.when(total > 0, F.sum(F.col("modal") * weight) / F.sum(weight)).otherwise(F.avg("modal"))
    return clean.groupBy("market", "date").agg(
        modal.alias("modal"),
        F.avg("min_price").alias("min_price"),
        F.avg("max_price").alias("max_price"),
        F.coalesce(F.sum("arrivals"), F.lit(0.0)).alias("arrivals"),
    )


def monthly_price_summary(daily: DataFrame) -> DataFrame:
    return daily.groupBy("market", F.trunc("date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("modal").alias("mean_modal"),
        F.min("min_price").alias("low_price"),
        F.max("max_price").alias("high_price"),
        F.sum("arrivals").alias("total_arrivals"),
    )

"""The point-in-time feature table: one row per market and day.

Price history features, the market's own weather and the aligned factors
are computed in one pass over the shared market window (one sort per
market); the peer price comes from its own reduced computation and the
calendar columns are row-wise expressions plus broadcast lookups.  The
factor table has one row per day of a fixed calendar range, a size bound
independent of the price data, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.parsing import weekday0
from pricecast.operators.features import LAG_COLUMNS, ROLLING_COLUMNS, by_market, lag_exprs, rolling_exprs

FACTOR_COLUMNS = ["benchmark_usd_per_mt", "usd_inr_rate", "is_festival_window", "rainfall_mm", "temp_c",
                  "rainfall_roll_90", "benchmark_change"]
CALENDAR_COLUMNS = ["day_of_week", "month", "year", "days_since_start", "is_tender_day"]
FEATURE_COLUMNS = (["market", "date", "modal", "min_price", "max_price", "arrivals"] + LAG_COLUMNS
                   + ROLLING_COLUMNS + ["peer_price"] + CALENDAR_COLUMNS + FACTOR_COLUMNS)


def calendar_exprs(origin_col: str = "origin") -> dict:
    return {
        "day_of_week": weekday0("date"),
        "month": F.month("date"),
        "year": F.year("date"),
        "days_since_start": F.datediff("date", origin_col),
        "is_tender_day": F.coalesce(F.array_contains("weekdays", weekday0("date")), F.lit(False)).cast("int"),
    }


def feature_table(daily: DataFrame, factors: DataFrame, markets: DataFrame, weather: DataFrame,
                  peer: DataFrame, origin: DataFrame) -> DataFrame:
    """All model features per market-day (``FEATURE_COLUMNS``)."""
    base = (
        daily.join(F.broadcast(factors.select("date", "benchmark_usd_per_mt", "usd_inr_rate",
                                              "is_festival_window")), "date", "left")
        .join(markets.select("market", "location", "weekdays"), "market", "left")
        .join(weather.select("location", "date", "rainfall_mm", "temp_c"), ["location", "date"], "left")
        .crossJoin(F.broadcast(origin))
    )
    e = {**lag_exprs(), **rolling_exprs(), **calendar_exprs()}
    e["is_festival_window"] = F.coalesce("is_festival_window", F.lit(0))
    e["rainfall_roll_90"] = F.avg("rainfall_mm").over(by_market().rowsBetween(-89, 0))
    e["benchmark_change"] = F.col("benchmark_usd_per_mt") - F.lag("benchmark_usd_per_mt").over(by_market())
    keep = ["market", "date", "modal", "min_price", "max_price", "arrivals", "benchmark_usd_per_mt",
            "usd_inr_rate", "rainfall_mm", "temp_c"]
    wide = base.select(*keep, *[v.alias(k) for k, v in e.items()])
    return wide.join(peer.select("market", "date", "peer_price"), ["market", "date"], "left") \
        .select(*FEATURE_COLUMNS)

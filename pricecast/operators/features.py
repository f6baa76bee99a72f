"""Point-in-time features of each market's daily price series.

All history features look only at earlier rows of the same market (lags
and frames ending at -1), so changing a later price never changes an
earlier feature.  Every window shares one specification, partitioned by
market and ordered by date, so Spark sorts each market once and evaluates
all of them in a single ``Window`` operator.  A market's daily series is
bounded by the number of calendar days in its history, whatever the
volume of raw quotes, so per-market partitions cannot outgrow a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.parsing import weekday0

def by_market():
    """The shared window: each market's rows in date order."""
    return Window.partitionBy("market").orderBy("date")

LAG_COLUMNS = ["modal_lag_1", "modal_lag_2", "modal_lag_3", "modal_lag_4", "modal_lag_5",
               "arrivals_lag_1", "price_momentum", "gap_days"]
ROLLING_COLUMNS = ["modal_roll_mean_4", "modal_roll_std_4", "modal_roll_mean_12",
                   "modal_roll_median_8", "arrivals_roll_mean_4", "price_vs_trend_ratio"]


def previous(k: int):
    """Frame of the previous ``k`` rows, current row excluded."""
    return by_market().rowsBetween(-k, -1)


def lag_exprs() -> dict:
    lags = {f"modal_lag_{k}": F.lag("modal", k).over(by_market()) for k in range(1, 6)}
    return {
        **lags,
        "arrivals_lag_1": F.lag("arrivals", 1).over(by_market()),
        "price_momentum": lags["modal_lag_1"] - lags["modal_lag_2"],
        "gap_days": F.datediff("date", F.lag("date", 1).over(by_market())),
    }


def rolling_exprs() -> dict:
    mean12 = F.avg("modal").over(previous(12))
    lag1 = F.lag("modal", 1).over(by_market())
    return {
        "modal_roll_mean_4": F.avg("modal").over(previous(4)),
        "modal_roll_std_4": F.stddev_samp("modal").over(previous(4)),
        "modal_roll_mean_12": mean12,
        "modal_roll_median_8": F.percentile("modal", F.lit(0.5)).over(previous(8)),
        "arrivals_roll_mean_4": F.avg("arrivals").over(previous(4)),
        "price_vs_trend_ratio": F.when(mean12 != 0, F.try_divide(lag1, mean12)),
    }


def price_lag_features(daily: DataFrame) -> DataFrame:
    e = lag_exprs()
    return daily.select("market", "date", *[e[c].alias(c) for c in LAG_COLUMNS])


def price_rolling_stats(daily: DataFrame) -> DataFrame:
    e = rolling_exprs()
    return daily.select("market", "date", *[e[c].alias(c) for c in ROLLING_COLUMNS])


def history_features(daily: DataFrame) -> DataFrame:
    """Daily rows with every lag and rolling column, in one window pass."""
    e = {**lag_exprs(), **rolling_exprs()}
    return daily.select("*", *[e[c].alias(c) for c in LAG_COLUMNS + ROLLING_COLUMNS])


def _newest_rows(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """The two greatest markets of each date, with ``alt``: the newest row so far of another market than the row's own."""
    per_date = Window.partitionBy(*group_cols, "date").orderBy(F.col("market").desc())
    top2 = rows.withColumn("rn", F.row_number().over(per_date)).where(F.col("rn") <= 2)

    ordered = Window.partitionBy(*group_cols).orderBy("date", "market")
    prev_row = F.struct(F.lag("market").over(ordered).alias("market"),
                        F.lag("date").over(ordered).alias("date"),
                        F.lag("modal").over(ordered).alias("modal"))
    with_prev = top2.withColumn("prev", prev_row)
    alt_seed = F.when(F.col("prev.market").isNotNull() & (F.col("prev.market") != F.col("market")), F.col("prev"))
    return with_prev.withColumn(
        "alt", F.last(alt_seed, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))


def newest_peer_price(daily: DataFrame) -> DataFrame:
    """Per market and day, the newest price of any other market up to and on that day; ``peer_market_price`` leaves the day out."""
    last = _newest_rows(daily.select("market", "date", "modal"), []).where("rn = 1")
    newest = last.select("date", F.struct("market", "modal").alias("newest"), F.col("alt.modal").alias("alt_modal"))
    other = F.when(F.col("newest.market") == F.col("market"), F.col("alt_modal")).otherwise(F.col("newest.modal"))
    return daily.select("market", "date").join(newest, "date").select("market", "date", other.alias("peer_price"))


def peer_market_price(daily: DataFrame, markets: DataFrame | None = None,
                      by_peer_group: bool = False) -> DataFrame:
    """Latest price of any other market on a strictly earlier date.

    A direct inequality join is quadratic.  Instead, only the two greatest
    market names per date can ever answer (one of them differs from any
    given market), so the series is reduced to at most two rows per date
    and ordered by ``(date, market)``.  For each reduced row, ``alt`` is the
    latest earlier reduced row of a different market (carried forward over
    runs of the same market).  A row ``(m, d)`` then looks at the last
    reduced row before ``d``: its own values if that market differs from
    ``m``, else its ``alt``.  The ordered pass sees at most two rows per
    calendar day (per peer group), a bound set by the calendar, not by
    data volume; the answer is attached with an equi-join on date.
    """
    rows = daily.select("market", "date", "modal")
    group_cols = []
    if by_peer_group:
        groups = markets.select("market", "peer_group")
        rows = rows.join(groups, "market", "left").where(F.col("peer_group").isNotNull())
        group_cols = ["peer_group"]
    with_alt = _newest_rows(rows, group_cols)
    ordered = Window.partitionBy(*group_cols).orderBy("date", "market")
    # For date d, the last reduced row before d is the row preceding d's first row.
    before = with_alt.select(
        *group_cols, "date", "market",
        F.lag("market").over(ordered).alias("r_market"),
        F.lag("date").over(ordered).alias("r_date"),
        F.lag("modal").over(ordered).alias("r_modal"),
        F.lag("alt").over(ordered).alias("r_alt"),
    )
    first_of_date = before.withColumn(
        "first", F.row_number().over(Window.partitionBy(*group_cols, "date").orderBy("market"))
    ).where(F.col("first") == 1).drop("first", "market")

    target = daily.select("market", "date")
    if by_peer_group:
        target = target.join(markets.select("market", "peer_group"), "market", "left")
    joined = target.join(first_of_date, group_cols + ["date"], "left")
    use_alt = F.col("r_market") == F.col("market")
    pick = F.when(use_alt, F.col("r_alt")).otherwise(
        F.struct(F.col("r_market").alias("market"), F.col("r_date").alias("date"), F.col("r_modal").alias("modal")))
    return joined.select(
        "market", "date",
        pick["market"].alias("peer_market"),
        pick["date"].alias("peer_date"),
        pick["modal"].alias("peer_price"),
    )


def market_lead_lag(targets: DataFrame) -> DataFrame:
    """How closely each market's returns follow the latest earlier return of every other market.

    A return of the leader counts from the next day up to and on the day of its following one.
    Written out for these days, at most one row per market and calendar day, it meets the
    followers' rows by date alone, without a range join.
    """
    last_day = targets.agg(F.max("date").alias("last_day"))
    until = F.coalesce(F.lead("date").over(by_market()), F.col("last_day"))
    leading = targets.crossJoin(F.broadcast(last_day)).select("market", "target", F.date_add("date", 1).alias("first"), until.alias("until"))
    standing = leading.where("first <= until").select(
        F.col("market").alias("leader"), F.col("target").alias("led"), F.explode(F.sequence("first", "until")).alias("date"))
    pairs = targets.select(F.col("market").alias("follower"), "date", "target").join(standing, "date").where("leader != follower")
    flat = (F.max("led") - F.min("led") < 1e-9) | (F.max("target") - F.min("target") < 1e-9)
    correlation = F.try_divide(F.covar_pop("led", "target"), F.stddev_pop("led") * F.stddev_pop("target"))
    return pairs.groupBy("leader", "follower").agg(F.count(F.lit(1)).alias("matches"), F.when(~flat, correlation).alias("correlation"))


def history_origin(daily: DataFrame) -> DataFrame:
    """One row: the earliest date of the whole input, over all markets."""
    return daily.agg(F.min("date").alias("origin"))


def calendar_features(daily: DataFrame, markets: DataFrame, origin: DataFrame | None = None) -> DataFrame:
    """Weekday (Monday = 0), month, year, days since the history began, tender flag.

    ``origin`` (one row) may come from training so forecasts count days
    from the same first date; by default it is this input's earliest date.
    The one-row origin is broadcast, so no global window is needed.
    """
    origin = origin if origin is not None else history_origin(daily)
    schedules = markets.select("market", "weekdays")
    rows = daily.select("market", "date").join(schedules, "market", "left").crossJoin(F.broadcast(origin))
    tender = F.coalesce(F.array_contains("weekdays", weekday0("date")), F.lit(False)).cast("int")
    return rows.select(
        "market", "date",
        weekday0("date").alias("day_of_week"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.datediff("date", "origin").alias("days_since_start"),
        tender.alias("is_tender_day"),
    )

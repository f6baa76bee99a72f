"""Next-tender and multi-step forecasts from the registered per-market models.

A forecast step builds the inputs of a future tender with exactly the
training feature definitions: a placeholder row at the target date is
appended to the market's recent rows and the shared window expressions
compute its lags and rolling statistics.  The recursive horizon repeats
this: each step appends its *unrounded* predicted price, so later steps'
lags and rolling statistics see it.  Factors stay at their last known
values and arrivals repeat the last value.  Weather can't be known ahead,
so its mean over the latest rows stands for it.

State per market is small (the last 12 rows plus predictions), the loop
runs a fixed number of rounds, and each round's output is stored in the
session's checkpoint folder so the plan does not grow with the steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.features import LAG_COLUMNS, ROLLING_COLUMNS, history_features, newest_peer_price
from pricecast.operators.modeling import fold_memberships, score_rows
from pricecast.operators.panel import calendar_exprs
from pricecast.operators.summaries import last_non_null, trailing_summary
from pricecast.session import stored_copy

TAIL_ROWS = 12  # the longest look-back of any price feature
FROZEN = ["benchmark_usd_per_mt", "usd_inr_rate", "rainfall_mm", "temp_c", "rainfall_roll_90",
          "benchmark_change", "peer_price"]


def last_known(features: DataFrame) -> DataFrame:
    """Per market: last price, arrivals and date."""
    return features.groupBy("market").agg(
        F.max("date").alias("last_date"),
        F.max_by("modal", "date").alias("last_modal"),
        F.max_by("arrivals", "date").alias("last_arrivals"))


def frozen_inputs(features: DataFrame, peers: DataFrame | None = None) -> DataFrame:
    """``last_known`` and the factors that every step of a forecast uses.

    Weather is the mean of the market's latest 30 rows.  The peer price is
    the newest of any other market, also when that is newer than the
    market's own last row; of several on one day, the last market by name
    counts, as in training.  Other factors keep their last known value.
    ``peers`` (market, peer_price) gives known peer prices instead.
    """
    last = last_known(features)
    weather = trailing_summary(features).select(
        "market", F.col("rainfall_mean_30").alias("rainfall_mm"), F.col("temp_mean_30").alias("temp_c"))
    kept = [c for c in FROZEN if c not in ("rainfall_mm", "temp_c", "peer_price")]
    factors = features.groupBy("market").agg(*[last_non_null(c).alias(c) for c in kept])
    known = last.join(factors, "market").join(weather, "market")
    if peers is not None:
        return known.join(peers, "market", "left")
    # One of the two newest markets differs from any given one.
    newest = last.select(F.struct("last_date", "market", "last_modal").alias("row")).orderBy(F.desc("row")).limit(2)
    newest = newest.agg(F.sort_array(F.collect_list("row"), asc=False).alias("newest"))
    others = F.filter("newest", lambda row: row["market"] != F.col("market"))
    return (known.crossJoin(F.broadcast(newest))
            .withColumn("peer_price", F.get(others, F.lit(0))["last_modal"]).drop("newest"))


def recent_tail(features: DataFrame, k: int = TAIL_ROWS) -> DataFrame:
    newest = Window.partitionBy("market").orderBy(F.col("date").desc())
    return features.withColumn("rk", F.row_number().over(newest)).where(F.col("rk") <= k) \
        .select("market", "date", "modal", "arrivals")


def step_features(tail: DataFrame, targets: DataFrame, known: DataFrame, markets: DataFrame,
                  origin: DataFrame) -> DataFrame:
    """Model inputs of one future row per market.

    ``tail``: (market, date, modal, arrivals) recent and predicted rows.
    ``targets``: (market, tender_date, is_festival_window) for this step.
    """
    future = targets.join(known.select("market", "last_arrivals"), "market").select(
        "market", F.col("tender_date").alias("date"), F.lit(None).cast("double").alias("modal"),
        F.col("last_arrivals").alias("arrivals"), F.lit(True).alias("is_future"))
    rows = tail.withColumn("is_future", F.lit(False)).unionByName(future)
    feats = history_features(rows).where("is_future").drop("is_future")
    cal = calendar_exprs()
    return (
        feats.join(markets.select("market", "weekdays"), "market", "left")
        .crossJoin(F.broadcast(origin))
        .join(targets.select("market", F.col("tender_date").alias("date"), "is_festival_window"), ["market", "date"])
        .join(known.select("market", *FROZEN), "market")
        .select("market", "date", *LAG_COLUMNS, *ROLLING_COLUMNS, "peer_price",
                *[v.alias(k) for k, v in cal.items()], *[c for c in FROZEN if c != "peer_price"],
                "is_festival_window")
    )


def next_inputs(features: DataFrame, tenders: DataFrame, registry: DataFrame, markets: DataFrame, origin: DataFrame) -> DataFrame:
    """Model inputs of the first of ``tenders`` for each market with a model in ``registry``."""
    ok = registry.where(F.col("model").isNotNull()).select("market")
    first = tenders.where("step = 1").join(ok, "market", "left_semi")
    return step_features(recent_tail(features), first, frozen_inputs(features), markets, origin)


def next_prices(inputs: DataFrame, registry: DataFrame) -> DataFrame:
    """Unrounded forecasts from ``next_inputs``: market, target_date, last_modal, price."""
    inputs = stored_copy(inputs, "next-inputs")  # read twice
    return inputs.select("market", "date", "modal_lag_1").join(score_rows(inputs, registry), ["market", "date"]).select(
        "market", F.col("date").alias("target_date"), F.col("modal_lag_1").alias("last_modal"),
        (F.col("modal_lag_1") * F.exp("score")).alias("price"))


def next_tender_forecast(prices: DataFrame) -> DataFrame:
    """Rounded forecasts with their change from the last price."""
    change = F.bround("price").cast("long") - F.bround("last_modal").cast("long")
    pct = F.when(F.col("last_modal") == 0, F.lit(0.0)).otherwise(
        F.bround((F.col("price") - F.col("last_modal")) / F.col("last_modal") * 100, 1))
    return prices.select(
        "market", "target_date", "last_modal",
        F.bround("price").cast("long").alias("predicted"), change.alias("change"), pct.alias("pct_change"),
        F.when(change >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))


def horizon_forecast(features: DataFrame, horizon: DataFrame, registry: DataFrame, markets: DataFrame,
                     origin: DataFrame, steps: int | None = None,
                     scorer: Callable[[DataFrame], DataFrame] | None = None, peers: DataFrame | None = None) -> DataFrame:
    """Recursive forecast over ``horizon`` (market, step, tender_date, is_festival_window, festival).

    Returns (market, step, tender_date, price, score, festival) with the
    unrounded price; markets without a model are skipped.  ``scorer`` maps
    step feature rows to (market, date, score); by default each market's
    registered model scores them.  ``peers`` is as in ``frozen_inputs``.
    """
    scorer = scorer or (lambda rows: score_rows(rows, registry))
    ok = registry.where(F.col("model").isNotNull()).select("market")
    horizon = horizon.join(ok, "market", "left_semi")
    known = stored_copy(frozen_inputs(features, peers), "known-inputs")
    tail = stored_copy(recent_tail(features).join(ok, "market", "left_semi"), "recent-rows")
    last = known.select("market", F.col("last_modal").alias("price"), "last_arrivals")
    n = steps or 10
    out = None
    for step in range(1, n + 1):
        targets = horizon.where(F.col("step") == step)
        scored = scorer(step_features(tail, targets, known, markets, origin))
        priced = stored_copy(scored.join(last, "market").select(
            "market", "date", (F.col("price") * F.exp("score")).alias("price"), "score", "last_arrivals",
            F.lit(step).alias("step")), "forecast-step")
        out = priced if out is None else out.unionByName(priced)
        last = priced.select("market", "price", "last_arrivals")
        tail = tail.unionByName(priced.select(
            "market", "date", F.col("price").alias("modal"), F.col("last_arrivals").alias("arrivals")))
    return out.join(horizon.select("market", "step", F.col("tender_date").alias("date"), "festival"),
                    ["market", "step", "date"]).select(
        "market", "step", F.col("date").alias("tender_date"), "price", "score", "festival")


def horizon_backtest(features: DataFrame, targets: DataFrame, models: DataFrame, markets: DataFrame, origin: DataFrame,
                     steps: int = 10, scorer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Recursive forecasts from the end of every fold's training rows, next to what came.

    ``models`` has a registry row per market and fold, trained on the fold's
    training rows; ``targets`` are the training rows with their ``position``.
    A market and fold together take the part of a market in
    ``horizon_forecast``, with the history up to their origin alone.  Of the
    test rows only the dates count.
    """
    key = F.concat_ws(":", "fold", "market")
    members = fold_memberships(targets)
    folds = members.where("role = 'train'").groupBy("market", "fold").agg(
        F.max("date").alias("origin_date"), F.max_by("modal", "date").alias("origin_modal")).withColumn("key", key)
    folds = stored_copy(folds, "fold-origins")
    order = Window.partitionBy("market", "fold").orderBy("date")
    tested = members.where("role = 'test'").withColumn("step", F.row_number().over(order)).where(F.col("step") <= steps).select(
        key.alias("market"), "step", F.col("date").alias("tender_date"), F.coalesce("is_festival_window", F.lit(0)).alias("is_festival_window"),
        F.lit("").alias("festival"), F.col("modal").alias("actual"))
    known = features.join(folds.select("market", "key", "origin_date"), "market").where("date <= origin_date")
    as_market = lambda rows: rows.withColumn("market", F.col("key")).drop("key", "origin_date")
    peers = newest_peer_price(features).join(folds.select("market", "key", F.col("origin_date").alias("date")), ["market", "date"])
    schedules = folds.select("market", "key").join(markets.select("market", "weekdays"), "market", "left")
    found = horizon_forecast(as_market(known), tested.drop("actual"), models.withColumn("market", key), as_market(schedules), origin, steps,
                             scorer, peers.select(F.col("key").alias("market"), "peer_price"))
    rows = found.join(tested.select("market", "step", "actual"), ["market", "step"]).withColumnRenamed("market", "key")
    return rows.join(folds, "key").select("market", "fold", "step", "origin_date", F.col("tender_date").alias("date"), "origin_modal", "actual",
                                          F.col("price").alias("predicted"))

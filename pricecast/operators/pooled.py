"""Backtests of one model for all markets, trained by MLlib on the whole panel.

Markets with short histories can't carry a model of their own, and a panel of
many markets doesn't fit into one task.  Here all markets' rows train one
boosted-tree model and one forest per fold, over the cluster.  Targets are log
returns, so cheap and dear markets are comparable.  Folds are cut by date, so
that no market's later rows help to predict another's earlier ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.backtest import fold_errors, with_folds

LEARNERS = ("boosting", "forest")


def learner(kind: str, trees: int, seed: int = 42):
    """An untrained model with the settings of the per-market backtest."""
    columns = dict(featuresCol="inputs", labelCol="target", predictionCol="score", seed=seed)
    if kind == "boosting":
        # The first tree counts in full here, so its leaves must not rest on single mistyped prices.
        return GBTRegressor(maxIter=trees, maxDepth=5, stepSize=0.03, subsamplingRate=0.85, featureSubsetStrategy="0.85",
                            minInstancesPerNode=20, **columns)
    if kind == "forest":
        return RandomForestRegressor(numTrees=trees, maxDepth=10, minInstancesPerNode=3, featureSubsetStrategy="all", **columns)
    raise ValueError(f"unknown learner {kind!r}; choose from {LEARNERS}")


def date_folds(targets: DataFrame) -> DataFrame:
    """First and last test date of each kept fold; the walk-forward rule, applied to distinct dates.

    The calendar bounds the number of dates, so one task can number them.
    """
    dates = targets.select(F.lit("").alias("market"), "date").distinct()
    numbered = dates.withColumn("position", (F.row_number().over(Window.partitionBy("market").orderBy("date")) - 1).cast("int"))
    return with_folds(numbered).where("fold IS NOT NULL").groupBy("fold").agg(F.min("date").alias("first"), F.max("date").alias("last"))


def filled(rows: DataFrame, train: DataFrame, inputs: list[str]) -> DataFrame:
    """``rows`` with ``inputs`` as one vector; missing ones take the training rows' median, 0 if they have none.

    Medians are exact to one row in ten thousand, which bounds their memory.
    """
    medians = train.agg(*(F.coalesce(F.percentile_approx(F.col(c).cast("double"), 0.5, 10_000), F.lit(0.0)).alias(c) for c in inputs)).first()
    whole = rows.select("market", "date", "modal", "modal_lag_1", "target", *(F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(f"_{c}") for c in inputs))
    return VectorAssembler(inputCols=[f"_{c}" for c in inputs], outputCol="inputs").transform(whole).drop(*(f"_{c}" for c in inputs))


def pooled_backtest(targets: DataFrame, inputs: list[str], learners: tuple[str, ...] = LEARNERS, trees: int = 20, parallel_fits: int = 4) -> DataFrame:
    """Predictions of every learner for the test rows of all folds: model, market, date, fold, actual, predicted.

    ``targets`` are training rows of all markets.  They are read several times,
    so give a stored table.  Fits run ``parallel_fits`` at a time, as small ones leave most of a cluster idle.
    """
    folds = date_folds(targets).orderBy("fold").collect()  # five at most

    def backtest(fold) -> list[DataFrame]:
        before = targets.where(F.col("date") < F.lit(fold["first"]))
        tested = targets.where(F.col("date").between(F.lit(fold["first"]), F.lit(fold["last"])))
        train, test = filled(before, before, inputs), filled(tested, before, inputs)
        return [learner(kind, trees).fit(train).transform(test).select(
            F.lit(kind).alias("model"), "market", "date", F.lit(fold["fold"]).alias("fold"), F.col("modal").alias("actual"),
            (F.col("modal_lag_1") * F.exp("score")).alias("predicted")) for kind in learners]

    with ThreadPoolExecutor(parallel_fits) as pool:
        found = [part for parts in pool.map(inheritable_thread_target(targets.sparkSession)(backtest), folds) for part in parts]
    if not found:
        return targets.sparkSession.createDataFrame([], "model string, market string, date date, fold int, actual double, predicted double")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


#: Inputs that come from outside the price history, by the source that supplies them.
SOURCES = {
    "peer": ["peer_price"],
    "benchmark": ["benchmark_usd_per_mt", "benchmark_change"],
    "fx": ["usd_inr_rate"],
    "weather": ["rainfall_mm", "temp_c", "rainfall_roll_90"],
    "festival": ["is_festival_window"],
}


def source_value(targets: DataFrame, inputs: list[str], trees: int = 20, sources: dict[str, list[str]] = SOURCES) -> DataFrame:
    """How much worse the pooled boosting model forecasts without each source: left_out, fold, test_rows, mae, mape, mape_added.

    'none' leaves nothing out.  Fold -1 has the means over the folds.
    """
    errors = None
    for name, left_out in {"none": [], **sources}.items():
        tested = pooled_backtest(targets, [c for c in inputs if c not in left_out], ("boosting",), trees)
        found = fold_errors(tested.withColumn("market", F.lit(name))).withColumnRenamed("market", "left_out")
        errors = found if errors is None else errors.unionByName(found)
    whole = F.max(F.when(F.col("left_out") == "none", F.col("mape"))).over(Window.partitionBy("fold"))
    return errors.withColumn("mape_added", F.col("mape") - whole)

"""Walk-forward backtests, settings selection and the per-market model registry.

Fits run in ``applyInPandas`` groups.  Rows are copied once per fold that uses
them (at most five copies).  The folds of a market share a group, as models cost
less when fitted together; only with a very long history is each fold a group
of its own.  All settings read the same copy.  The only Python is
inside those groups; fold assignment, errors, selection, importances and the
registry are Spark aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators import fitting
from pricecast.operators.backtest import MIN_TRAIN_ROWS, N_FOLDS, edge
from pricecast.session import stored_copy

# Candidate settings in selection order: boosting (trees, depth, rate) and,
# for forests, (trees, depth, rows per leaf).
BOOST_CANDIDATES = [
    dict(kind="boost", n_trees=400, max_depth=5, learning_rate=0.03, subsample=0.85, colsample=0.85, seed=42),
    dict(kind="boost", n_trees=600, max_depth=3, learning_rate=0.05, subsample=0.85, colsample=0.85, seed=42),
    dict(kind="boost", n_trees=300, max_depth=7, learning_rate=0.02, subsample=0.85, colsample=0.85, seed=42),
]
FOREST_CANDIDATES = [
    dict(kind="forest", n_trees=400, max_depth=10, min_leaf=3, seed=42),
    dict(kind="forest", n_trees=600, max_depth=6, min_leaf=5, seed=42),
    dict(kind="forest", n_trees=300, max_depth=14, min_leaf=2, seed=42),
]

#: With more training rows than this (40 years of trading days), each fold of a market is fitted in a group of its own.
SHORT_HISTORY = 10_000

# Columns that identify a row or are not knowable before the tender.
NOT_INPUTS = {"market", "date", "modal", "min_price", "max_price", "arrivals", "position", "target",
              "n", "fold", "role", "candidate", "weight", "part"}


def fit_partitions(df: DataFrame) -> int:
    """Partitions for a stage of Python fits.

    Such groups carry little data but much CPU, so adaptive execution would
    merge them into a few tasks.  An explicit hash repartition on the group
    keys (which the grouping then reuses) keeps them spread over the cores;
    four tasks per core even out groups of very different sizes (a market
    with a long history next to many short ones).
    """
    spark = df.sparkSession
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def model_inputs(features: DataFrame) -> list[str]:
    """Every feature column is a model input unless it identifies or leaks the target."""
    return [c for c in features.columns if c not in NOT_INPUTS]


def fold_memberships(targets: DataFrame) -> DataFrame:
    """Copy each training row into every kept fold that trains or tests on it."""
    n = F.count(F.lit(1)).over(Window.partitionBy("market"))
    rows = targets.withColumn("n", n.cast("int"))
    kept = F.filter(
        F.sequence(F.lit(0), F.lit(N_FOLDS - 1)),
        lambda i: (edge(i, F.col("n")) > MIN_TRAIN_ROWS)
        & (edge(i + 1, F.col("n")) > edge(i, F.col("n")))
        & (F.col("position") < edge(i + 1, F.col("n"))),
    )
    exploded = rows.withColumn("fold", F.explode(kept))
    role = F.when(F.col("position") < edge(F.col("fold"), F.col("n")), F.lit("train")).otherwise(F.lit("test"))
    return exploded.withColumn("role", role)


def _part() -> Column:
    return F.when(F.col("n") > SHORT_HISTORY, F.col("fold")).otherwise(F.lit(-1)).alias("part")


def _fold_groups(members: DataFrame):
    """Rows of ``fold_memberships`` grouped for fitting: by market, and by fold where the history is long."""
    # A group takes seconds to minutes, so few should share a task.
    return members.repartition(4 * fit_partitions(members), "market", "part").groupBy("market", "part")


def fold_predictions(targets: DataFrame, inputs: list[str], candidates: list[dict],
                     use: list[int] | None = None) -> DataFrame:
    """One-step-ahead predictions for every kept fold's test rows.

    ``use`` lists the 1-based candidates to fit (all by default).
    """
    use = use or list(range(1, len(candidates) + 1))
    cols = list(dict.fromkeys(["market", "date", "fold", "role", "modal", "modal_lag_1", "target", *inputs]))
    if "weight" in targets.columns:
        cols.append("weight")
    return _fold_groups(fold_memberships(targets).select(*cols, _part())).applyInPandas(
        fitting.fold_fitter(inputs, candidates, use), fitting.FOLD_PREDICTIONS_SCHEMA)


def seed_ensemble(targets: DataFrame, inputs: list[str], candidate: dict, n_seeds: int) -> DataFrame:
    """``fold_predictions`` of copies of one model trained with consecutive seeds, their predicted returns averaged.

    The copies read the same rows and are fitted together.
    """
    copies = [{**candidate, "seed": candidate.get("seed", 42) + i} for i in range(n_seeds)]
    lag = F.col("predicted") / F.exp("score")
    return fold_predictions(targets, inputs, copies).groupBy("market", "date", "fold").agg(
        F.min("actual").alias("actual"), (F.min(lag) * F.exp(F.avg("score"))).alias("predicted"))


def fold_models(targets: DataFrame, inputs: list[str], candidate: dict) -> DataFrame:
    """A model for every market and kept fold, trained on the fold's training rows: market, fold, and what ``score_rows`` needs."""
    cols = list(dict.fromkeys(["market", "date", "target", *inputs]))
    rows = fold_memberships(targets).where("role = 'train'").select("fold", *cols, _part())
    models = _fold_groups(rows).applyInPandas(fitting.fold_model_fitter(inputs, candidate), f"{fitting.FINAL_SCHEMA}, fold int")
    return models.withColumn("feature_cols", F.array(*[F.lit(c) for c in inputs]))


def candidate_scores(predictions: DataFrame) -> DataFrame:
    """Per market and candidate: unweighted fold means of MAE and MAPE; best flagged."""
    err = F.abs(F.col("actual") - F.col("predicted"))
    per_fold = predictions.groupBy("market", "candidate", "fold").agg(
        F.avg(err).alias("mae"), F.avg(err / F.col("actual") * 100).alias("mape"))
    per_cand = per_fold.groupBy("market", "candidate").agg(F.avg("mae").alias("mae"), F.avg("mape").alias("mape"))
    best = Window.partitionBy("market").orderBy("mape", "candidate")
    return per_cand.withColumn("chosen", F.row_number().over(best) == 1)


def hyperparameter_table(scores: DataFrame, candidates: list[dict]) -> DataFrame:
    spark = scores.sparkSession
    grid = spark.createDataFrame(
        [(i + 1, int(c["n_trees"]), int(c["max_depth"])) for i, c in enumerate(candidates)],
        "candidate int, trees int, depth int")
    return scores.join(F.broadcast(grid), "candidate").select(
        "market", "candidate", "trees", "depth", "mape", "chosen")


def train_registry(targets: DataFrame, inputs: list[str], candidates: list[dict], trained_at,
                   preds: DataFrame | None = None) -> DataFrame:
    """Select settings, refit on all rows and assemble one registry row per market.

    ``trained_at`` is a timestamp column or literal.  ``preds`` are the
    fold predictions of every candidate when already materialised;
    otherwise they are computed and stored here, because selection,
    metrics and residuals all read them.
    """
    if preds is None:
        preds = stored_copy(fold_predictions(targets, inputs, candidates), "fold-predictions")
    scores = candidate_scores(preds)
    chosen = scores.where("chosen").select("market", "candidate", "mae", "mape")
    best_preds = preds.join(chosen.select("market", "candidate"), ["market", "candidate"], "left_semi")

    per_fold = best_preds.groupBy("market", "fold").agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("predicted")) / F.col("actual") * 100).alias("mape"),
        F.count(F.lit(1)).cast("int").alias("test_rows"))
    cv = per_fold.groupBy("market").agg(
        F.sort_array(F.collect_list(F.struct("fold", "mae", "mape", "test_rows"))).alias("cv_folds"),
        F.count(F.lit(1)).cast("int").alias("folds"))
    last_fold = best_preds.withColumn("last", F.max("fold").over(Window.partitionBy("market"))) \
        .where(F.col("fold") == F.col("last"))
    spread = last_fold.groupBy("market").agg(
        F.when(F.count(F.lit(1)) > 1, F.stddev_pop(F.col("target") - F.col("score"))).alias("residual_spread"))

    cols = list(dict.fromkeys(["market", "date", "target", *inputs]))
    final_rows = targets.select(*cols).join(chosen.select("market", "candidate"), "market")
    final = final_rows.repartition(fit_partitions(final_rows), "market") \
        .groupBy("market").applyInPandas(fitting.final_fitter(inputs, candidates), fitting.FINAL_SCHEMA)

    spark = targets.sparkSession
    kinds = spark.createDataFrame(
        [(i + 1, c["kind"], {k: float(v) for k, v in c.items() if k != "kind"}) for i, c in enumerate(candidates)],
        "candidate int, model_type string, hyperparameters map<string,double>")
    train_rows = targets.groupBy("market").agg(F.count(F.lit(1)).cast("int").alias("train_rows"))
    reg = (
        train_rows.join(chosen, "market", "left")
        .join(F.broadcast(kinds), "candidate", "left")
        .join(cv, "market", "left").join(spread, "market", "left").join(final, "market", "left")
    )
    ok = F.col("model").isNotNull()
    feature_cols = F.array(*[F.lit(c) for c in inputs])
    return reg.select(
        "market",
        F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient_history")).alias("status"),
        F.when(ok, F.concat(F.lit("tree_"), F.col("model_type"))).alias("model_type"),
        "train_rows",
        F.coalesce("folds", F.lit(0)).alias("folds"),
        F.when(ok, F.col("mae")).alias("mae"),
        F.when(ok, F.col("mape")).alias("mape"),
        F.when(ok, F.col("residual_spread")).alias("residual_spread"),
        F.when(ok, feature_cols).alias("feature_cols"),
        (trained_at if isinstance(trained_at, Column) else F.lit(trained_at)).cast("timestamp").alias("trained_at"),
        F.when(ok, F.col("hyperparameters")).alias("hyperparameters"),
        "cv_folds",
        F.when(ok, F.col("importances")).alias("importances"),
        F.when(ok, F.col("medians")).alias("medians"),
        F.when(ok, F.map_from_arrays(feature_cols, F.col("medians"))).alias("feature_medians"),
        "model",
    )


REGISTRY_COLUMNS = ["market", "status", "model_type", "train_rows", "folds", "mae", "mape", "residual_spread",
                    "feature_cols", "trained_at"]


def top_feature_ranking(registry: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` most important inputs per market, with share of the strongest."""
    ok = registry.where(F.col("model").isNotNull())
    pairs = ok.select("market", F.explode(F.arrays_zip(
        F.col("feature_cols").alias("feature"), F.col("importances").alias("importance"))).alias("p"))
    rows = pairs.select("market", F.col("p.feature").alias("feature"), F.col("p.importance").alias("importance"))
    w = Window.partitionBy("market").orderBy(F.col("importance").desc(), "feature")
    top = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    peak = F.max("importance").over(Window.partitionBy("market"))
    divisor = F.when(peak == 0, F.lit(1.0)).otherwise(peak)
    return top.select("market", F.col("rank").cast("int"), "feature", "importance",
                      (F.col("importance") / divisor * 100).alias("pct"))


def score_rows(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Score feature rows with each market's registered model (``market, date, score``).

    Scoring takes milliseconds a market, less than a Python task takes to begin, so two tasks per core are enough.
    """
    reg = registry.where(F.col("model").isNotNull()).select("market", "feature_cols", "medians", "model")
    n = 2 * rows.sparkSession.sparkContext.defaultParallelism
    spread = lambda df: df.repartition(n, "market").groupBy("market")
    return spread(rows).cogroup(spread(reg)).applyInPandas(
        fitting.scorer(), fitting.SCORE_SCHEMA)

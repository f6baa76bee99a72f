"""Training rows, walk-forward folds, imputation medians and error tables.

Folds are expanding windows over each market's training rows: with
``n`` rows and ``s = n // 2``, ``edge_i = s + i * (n - s) // 5``; fold i
trains on positions below ``edge_i`` and tests ``[edge_i, edge_{i+1})``.
A fold is dropped when it trains on 10 rows or fewer or tests none.
Rows are assigned to folds with plain arithmetic on their position, so the
split needs one count per market and no per-fold pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.features import LAG_COLUMNS, ROLLING_COLUMNS

N_FOLDS = 5
MIN_TRAIN_ROWS = 10  # a fold must train on more rows than this
PRICE_FEATURES = LAG_COLUMNS + ROLLING_COLUMNS


def training_targets(features: DataFrame) -> DataFrame:
    """Rows with a usable log-return target and their 0-based position."""
    usable = features.where((F.col("modal") > 0) & (F.col("modal_lag_1") > 0))
    w = Window.partitionBy("market").orderBy("date")
    return usable.withColumn("position", (F.row_number().over(w) - 1).cast("int")) \
        .withColumn("target", F.log(F.col("modal") / F.col("modal_lag_1")))


def edge(i, n):
    """Fold boundary ``edge_i`` for a market with ``n`` rows (column expressions)."""
    s = F.floor(n / 2)
    return (s + F.floor((F.lit(i) * (n - s)) / N_FOLDS)).cast("int")


def with_folds(targets: DataFrame) -> DataFrame:
    """Adds ``n`` (rows in the market) and ``fold`` (test fold of the row, else null)."""
    w = Window.partitionBy("market")
    rows = targets.withColumn("n", F.count(F.lit(1)).over(w).cast("int"))
    fold = F.lit(None).cast("int")
    for i in reversed(range(N_FOLDS)):
        inside = (F.col("position") >= edge(i, F.col("n"))) & (F.col("position") < edge(i + 1, F.col("n")))
        fold = F.when(inside & (edge(i, F.col("n")) > MIN_TRAIN_ROWS), F.lit(i)).otherwise(fold)
    return rows.withColumn("fold", fold)


def walk_forward_folds(targets: DataFrame) -> DataFrame:
    tested = with_folds(targets).where(F.col("fold").isNotNull())
    return tested.groupBy("market", "fold").agg(
        F.min("position").alias("train_rows"),
        F.count(F.lit(1)).cast("int").alias("test_rows"),
        F.min("date").alias("test_start"),
        F.max("date").alias("test_end"),
    ).select("market", "fold", F.col("train_rows").cast("int"), "test_rows", "test_start", "test_end")


def fold_errors(predictions: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per market and fold MAE and MAPE (%), plus a fold = -1 row per market.

    The summary row is the unweighted mean of the folds' scores and the
    total number of test rows.
    """
    err = F.abs(F.col(actual) - F.col(predicted))
    per_fold = predictions.groupBy("market", "fold").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(err).alias("mae"),
        F.avg(err / F.col(actual) * 100).alias("mape"),
    )
    overall = per_fold.groupBy("market").agg(
        F.lit(-1).alias("fold"), F.sum("test_rows").alias("test_rows"),
        F.avg("mae").alias("mae"), F.avg("mape").alias("mape"))
    return per_fold.unionByName(overall)


def no_change_predictions(targets: DataFrame) -> DataFrame:
    rows = with_folds(targets).where(F.col("fold").isNotNull())
    return rows.select("market", "date", "fold", F.col("modal").alias("actual"),
                       F.col("modal_lag_1").alias("predicted"))


def median_impute(train_rows: DataFrame, features: list[str] = PRICE_FEATURES) -> DataFrame:
    """Exact per-market median of each feature (0.0 when all are null).

    One aggregation takes the medians of all features, and its few rows are turned to long form.
    """
    wide = train_rows.groupBy("market").agg(*(
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.median(F.col(c).cast("double")), F.lit(0.0)).alias("median"), F.count(c).alias("non_null")).alias(c)
        for c in features))
    return wide.select("market", F.inline(F.array(*features)))

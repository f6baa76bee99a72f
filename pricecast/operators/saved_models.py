"""Trained models in storage, for sessions that only forecast.

The table has one partition per market, so training some markets again
replaces theirs alone.  Next to it lie the forecasts that each model gave when
it was trained.  A later session can compare its own with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.sources.tables import _exists

MODELS = ("trained_at timestamp, feature_cols array<string>, medians array<double>, mae double, mape double, residual_spread double, "
          "model binary, market string")
FORECASTS = "trained_at timestamp, price double, as_of date, market string"


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    (rows.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def save_models(registry: DataFrame, path: str) -> None:
    """Store the models of ``registry``, each with its input order and medians; markets without one keep what they had."""
    columns = [c.split()[0] for c in MODELS.split(", ")]
    _replace(registry.where("model IS NOT NULL").select(*columns), f"{path}/models", "market")


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """The stored models, in the form that ``score_rows`` takes; none if nothing was saved."""
    return _read(spark, f"{path}/models", MODELS)


def save_forecasts(prices: DataFrame, path: str, as_of: str) -> None:
    """Store unrounded forecasts (market, trained_at, price) made on ``as_of``."""
    _replace(prices.select("trained_at", "price", F.to_date(F.lit(as_of)).alias("as_of"), "market"), f"{path}/forecasts", "as_of", "market")


def load_forecasts(spark: SparkSession, path: str, as_of: str) -> DataFrame:
    return _read(spark, f"{path}/forecasts", FORECASTS).where(F.col("as_of") == F.to_date(F.lit(as_of))).drop("as_of")

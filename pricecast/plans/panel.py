"""Queries that train one model on the pooled prices of all markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import pooled
from pricecast.plans import models


def pooled_panel_backtest(spark: SparkSession, data_dir: str, trees: int = 20) -> DataFrame:
    """Walk-forward predictions of a boosted-tree model and a forest that all markets share."""
    return pooled.pooled_backtest(models.stored_targets(spark, data_dir), models.inputs(spark, data_dir), trees=trees)


def factor_value_backtest(spark: SparkSession, data_dir: str, trees: int = 10) -> DataFrame:
    """Errors of the shared boosted-tree model with all inputs, and without those of each outside source."""
    return pooled.source_value(models.stored_targets(spark, data_dir), models.inputs(spark, data_dir), trees)

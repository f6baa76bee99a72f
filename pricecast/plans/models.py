"""Queries that train, backtest and apply the per-market forecasting models.

The feature table and the model registry are written once per input folder
and session (under the checkpoint folder) and read back by every query that
needs them, so training runs once however many reports are built on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import backtest as bt
from pricecast.operators import calendars as cal
from pricecast.operators import factor_store as fs
from pricecast.operators import features as feat
from pricecast.operators import forecast as fc
from pricecast.operators import modeling as mdl
from pricecast.operators import saved_models as saved
from pricecast.operators.panel import feature_table
from pricecast.plans.common import DEFAULT_AS_OF, is_written, shared_daily_prices, written_once
from pricecast.plans.factors import stored_factors
from pricecast.session import lasting_dir, shared_dir
from pricecast.sources.tables import read_table

def _origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.history_origin(features(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        daily = shared_daily_prices(spark, data_dir)
        return build_features(daily, stored_factors(spark, data_dir, daily), read_table(spark, data_dir, "markets"))
    return written_once(spark, data_dir, "market-feature-table", build)


def build_features(daily: DataFrame, factors: DataFrame, markets: DataFrame) -> DataFrame:
    """The feature table from daily prices and the stored factor values."""
    return feature_table(daily, fs.daily_factors(factors), markets, fs.local_weather(factors), feat.peer_market_price(daily, markets),
                         feat.history_origin(daily))


def market_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point-in-time feature table, written once as Parquet."""
    return features(spark, data_dir)


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.training_targets(features(spark, data_dir))


def stored_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of all markets, written once for jobs that read them many times."""
    return written_once(spark, data_dir, "training-targets", lambda: _targets(spark, data_dir))


def inputs(spark: SparkSession, data_dir: str) -> list[str]:
    return mdl.model_inputs(features(spark, data_dir))


def fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward predictions of every candidate setting, written once.

    Settings selection, the registry's metrics and residual spread, and
    the backtest of the default setting all read this one table.
    """
    return written_once(spark, data_dir, "fold-predictions",
                 lambda: mdl.fold_predictions(_targets(spark, data_dir), inputs(spark, data_dir),
                                              mdl.BOOST_CANDIDATES))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead backtest of the first (default) candidate setting.

    Reuses the all-candidate predictions when this session already wrote
    them; otherwise fits only the default setting.
    """
    if is_written(spark, data_dir, "fold-predictions"):
        preds = fold_predictions(spark, data_dir).where(F.col("candidate") == 1)
    else:
        preds = mdl.fold_predictions(_targets(spark, data_dir), inputs(spark, data_dir), mdl.BOOST_CANDIDATES,
                                     use=[1])
    return preds.select("market", "date", "fold", "actual", "predicted")


def backtest_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.fold_errors(walk_forward_backtest(spark, data_dir))


def seed_ensemble_backtest(spark: SparkSession, data_dir: str, n_seeds: int = 5) -> DataFrame:
    return mdl.seed_ensemble(_targets(spark, data_dir), inputs(spark, data_dir), mdl.BOOST_CANDIDATES[0], n_seeds)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        return mdl.train_registry(_targets(spark, data_dir), inputs(spark, data_dir), mdl.BOOST_CANDIDATES,
                                  F.current_timestamp(), fold_predictions(spark, data_dir))
    return written_once(spark, data_dir, "model-registry", build)


def hyperparameter_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.hyperparameter_table(mdl.candidate_scores(fold_predictions(spark, data_dir)), mdl.BOOST_CANDIDATES)


def models_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the models of a data folder are kept for later sessions."""
    return f"{lasting_dir(spark)}/saved-models/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}"


def market_model_training(spark: SparkSession, data_dir: str, metrics_path: str | None = None, models_path: str | None = None,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Train one model per market; save the models with their next forecasts, and export the metrics as JSON."""
    reg = registry(spark, data_dir)
    target = metrics_path or f"{shared_dir(spark)}/model-metrics-{uuid.uuid4().hex}"
    reg.drop("model", "medians", "importances").write.mode("overwrite").json(target)
    path = models_path or models_folder(spark, data_dir)
    saved.save_models(reg, path)
    saved.save_forecasts(next_prices(spark, data_dir, reg, as_of).join(reg.select("market", "trained_at"), "market"), path, as_of)
    return reg.select(*mdl.REGISTRY_COLUMNS)


def top_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.top_feature_ranking(registry(spark, data_dir))


def _until(rows: DataFrame, as_of: str) -> DataFrame:
    """History as it was known on the day of the forecast."""
    return rows.where(F.col("date") <= F.to_date(F.lit(as_of)))


def _horizon(spark, data_dir, as_of, steps=10):
    return cal.tender_horizon(read_table(spark, data_dir, "markets"), read_table(spark, data_dir, "holidays"),
                              as_of, steps)


def _next_inputs(spark: SparkSession, data_dir: str, reg: DataFrame, as_of: str) -> DataFrame:
    return fc.next_inputs(_until(features(spark, data_dir), as_of), _horizon(spark, data_dir, as_of, 1), reg,
                          read_table(spark, data_dir, "markets"), _origin(spark, data_dir))


def future_feature_row(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model inputs of each scheduled, modelled market's next tender."""
    return _next_inputs(spark, data_dir, registry(spark, data_dir), as_of)


def next_prices(spark: SparkSession, data_dir: str, reg: DataFrame, as_of: str) -> DataFrame:
    """Unrounded forecasts of the models in ``reg``."""
    return fc.next_prices(_next_inputs(spark, data_dir, reg, as_of), reg)


def saved_model_forecast(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, models_path: str | None = None) -> DataFrame:
    """Next-tender forecasts from saved models, next to those that they gave when trained.

    Nothing is trained if any model was saved, by whatever session; otherwise that is done first.
    """
    path = models_path or models_folder(spark, data_dir)
    if saved.load_models(spark, path).isEmpty():
        market_model_training(spark, data_dir, models_path=path, as_of=as_of)
    reg = saved.load_models(spark, path)
    trained = saved.load_forecasts(spark, path, as_of).withColumnRenamed("price", "trained_price")
    return next_prices(spark, data_dir, reg, as_of).join(reg.select("market", "trained_at"), "market") \
        .join(trained, ["market", "trained_at"], "left") \
        .select("market", "target_date", "trained_at", "last_modal", "trained_price", F.col("price").alias("loaded_price"))


def horizon_backtest(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Ten-step forecasts from the start of every backtest fold, to see how errors grow with each step ahead."""
    targets, names = stored_targets(spark, data_dir), inputs(spark, data_dir)
    fitted = written_once(spark, data_dir, "fold-models", lambda: mdl.fold_models(targets, names, mdl.BOOST_CANDIDATES[0]))
    return fc.horizon_backtest(features(spark, data_dir), targets, fitted, read_table(spark, data_dir, "markets"), _origin(spark, data_dir), steps)


def horizon(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, steps: int = 10) -> DataFrame:
    def build():
        return fc.horizon_forecast(_until(features(spark, data_dir), as_of), _horizon(spark, data_dir, as_of, steps),
                                   registry(spark, data_dir), read_table(spark, data_dir, "markets"),
                                   _origin(spark, data_dir), steps)
    return written_once(spark, data_dir, f"horizon-{as_of}-{steps}", build)


def recursive_horizon_forecast(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, steps: int = 10) -> DataFrame:
    h = horizon(spark, data_dir, as_of, steps)
    return h.select("market", "step", "tender_date", F.bround("price").cast("long").alias("modal"), "festival")


def next_tender_forecast(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return fc.next_tender_forecast(next_prices(spark, data_dir, registry(spark, data_dir), as_of))


def forecast_price_range(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Next-tender forecasts with a low and a high price, one spread of the model's past errors away."""
    reg = registry(spark, data_dir)
    rows = next_prices(spark, data_dir, reg, as_of).join(reg.select("market", "residual_spread"), "market")
    whole = lambda price: F.bround(price).cast("long")
    return rows.select("market", "target_date", whole(F.col("price")).alias("predicted"),
                       whole(F.col("price") * F.exp(-F.col("residual_spread"))).alias("low"),
                       whole(F.col("price") * F.exp("residual_spread")).alias("high"), "residual_spread")

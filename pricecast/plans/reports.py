"""Queries that publish forecasts: outlook, chart series, reports and messages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import calendars as cal
from pricecast.operators import reports as rep
from pricecast.operators import seasonality as season
from pricecast.operators import summaries as summ
from pricecast.operators.forecast import last_known
from pricecast.plans import models
from pricecast.plans.common import DEFAULT_AS_OF, shared_daily_prices
from pricecast.session import shared_dir
from pricecast.sources.tables import read_table


def _last_modal(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_known(models.features(spark, data_dir)).select("market", "last_modal", "last_date")


def outlook_direction(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.outlook_direction(models.recursive_horizon_forecast(spark, data_dir, as_of),
                                 _last_modal(spark, data_dir).select("market", "last_modal"))


def actual_forecast_series(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    recent = summ.recent_history(shared_daily_prices(spark, data_dir), 60)
    return rep.actual_forecast_series(recent, models.recursive_horizon_forecast(spark, data_dir, as_of))


def _best(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    daily = shared_daily_prices(spark, data_dir)
    index = season.seasonal_index(daily)
    return index, season.best_selling_month(daily)


def market_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                  path: str | None = None) -> DataFrame:
    """One nested record per market; also written as JSON lines to ``path``.

    Without ``path`` the JSON goes to a new folder under the session's
    checkpoint folder.
    """
    daily = shared_daily_prices(spark, data_dir)
    index, best = _best(spark, data_dir)
    horizon_rows = models.horizon(spark, data_dir, as_of).select(
        "market", "step", "tender_date", F.bround("price").cast("long").alias("modal"), "festival")
    tender = cal.tender_horizon(read_table(spark, data_dir, "markets"), read_table(spark, data_dir, "holidays"),
                                as_of)
    report = rep.market_report(
        models.next_tender_forecast(spark, data_dir, as_of),
        models.registry(spark, data_dir),
        models.top_feature_ranking(spark, data_dir),
        summ.recent_history(daily, 60),
        index, best, horizon_rows,
        cal.upcoming_festivals(tender),
        _last_modal(spark, data_dir).select("market", "last_date"),
    )
    target = path or f"{shared_dir(spark)}/market-report-{uuid.uuid4().hex}"
    report.write.mode("overwrite").json(target)
    return spark.read.schema(report.schema).json(target)


def market_card_text(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ready-to-print texts of each market's forecast card."""
    _, best = _best(spark, data_dir)
    return rep.card_text(models.registry(spark, data_dir), models.next_tender_forecast(spark, data_dir, as_of), best)


def localized_message(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    subscribers = read_table(spark, data_dir, "subscribers")
    wanted = subscribers.where(F.col("market").isNotNull() & F.col("locale").isNotNull()) \
        .select("market", "locale").distinct()
    tender = cal.tender_horizon(read_table(spark, data_dir, "markets"), read_table(spark, data_dir, "holidays"),
                                as_of)
    _, best = _best(spark, data_dir)
    return rep.localized_message(models.next_tender_forecast(spark, data_dir, as_of), tender, best,
                                 read_table(spark, data_dir, "locales"), wanted)


def notification_outbox(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        path: str | None = None) -> DataFrame:
    """The outbox table, written to ``path`` (or under the checkpoint folder).

    Nothing is delivered: a separate sender reads the table.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    outbox = rep.notification_outbox(localized_message(spark, data_dir, as_of), subscribers,
                                     summ.recipient_list(subscribers))
    target = path or f"{shared_dir(spark)}/outbox-{uuid.uuid4().hex}"
    outbox.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)

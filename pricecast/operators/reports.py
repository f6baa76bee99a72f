"""Report and notification tables built from forecasts and summaries.

Every table here is keyed by market (or market and locale) and assembled
with joins on that key; per-market arrays (history, horizon, drivers) are
bounded by their definitions (60 points, 10 steps, 8 inputs, 12 months),
so no collected list grows with the size of the price history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.parsing import weekday0
from pricecast.functions.labels import english_month_name, percent, thousands, title_case


def outlook_direction(horizon: DataFrame, last_modal: DataFrame) -> DataFrame:
    """Drift from the rounded last actual price to the final rounded forecast.

    ``horizon``: (market, step, tender_date, modal bigint);
    ``last_modal``: (market, last_modal double).
    """
    final = horizon.groupBy("market").agg(
        F.max_by("modal", "step").alias("final"), F.max_by("tender_date", "step").alias("end_date"))
    last_actual = F.bround("last_modal").cast("long")
    rows = final.join(last_modal, "market").withColumn("last_actual", last_actual) \
        .withColumn("drift", F.col("final") - F.col("last_actual"))
    label = F.when(F.col("drift") > 0, F.lit("up")).when(F.col("drift") < 0, F.lit("down")).otherwise(F.lit("flat"))
    return rows.select("market", "last_actual", "final", "drift", label.alias("label"), "end_date")


def actual_forecast_series(recent: DataFrame, horizon: DataFrame) -> DataFrame:
    """Actual points and forecast points in one long table for charting.

    ``recent``: (market, date, modal) latest actual rows; ``horizon``:
    (market, step, tender_date, modal).  The forecast series starts at the
    last actual point so the two lines meet.
    """
    forecasted = horizon.select("market").distinct()
    actual = recent.join(forecasted, "market", "left_semi").select(
        "market", F.lit("actual").alias("kind"), "date", F.col("modal").cast("double").alias("value"))
    last = actual.groupBy("market").agg(F.max_by(F.struct("date", "value"), "date").alias("p")) \
        .select("market", F.lit("forecast").alias("kind"), "p.date", "p.value")
    ahead = horizon.select("market", F.lit("forecast").alias("kind"), F.col("tender_date").alias("date"),
                           F.col("modal").cast("double").alias("value"))
    rows = actual.unionByName(last).unionByName(ahead)
    w = Window.partitionBy("market", "kind").orderBy("date")
    return rows.select("market", "kind", F.row_number().over(w).cast("int").alias("position"), "date", "value")


def market_report(forecast: DataFrame, registry: DataFrame, drivers: DataFrame, recent: DataFrame,
                  index: DataFrame, best: DataFrame, horizon: DataFrame, festivals: DataFrame,
                  last_seen: DataFrame) -> DataFrame:
    """One nested record per forecast market.

    Inputs are keyed by market: ``forecast`` (next-tender forecast),
    ``registry`` (metrics), ``drivers`` (ranked inputs), ``recent`` (latest
    daily prices), ``index`` (seasonal index), ``best`` (best and worst
    month), ``horizon`` (rounded multi-step forecast), ``festivals``
    (upcoming festivals) and ``last_seen`` (market, last_date).
    """
    def nested(df: DataFrame, name: str, order: str, *fields: str) -> DataFrame:
        return df.groupBy("market").agg(
            F.transform(F.sort_array(F.collect_list(F.struct(F.col(order).alias("_order"), *fields))),
                        lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(name))

    history = nested(recent.select("market", "date", F.col("modal").cast("double").alias("modal")),
                     "history", "date", "date", "modal")
    seasonality = nested(index.select("market", "month", "month_name", "index"), "seasonality", "month",
                         "month", "month_name", "index")
    points = nested(horizon.select("market", "step", F.col("tender_date").alias("date"), "modal", "festival"),
                    "forecast_points", "step", "date", "modal", "festival")
    drv = nested(drivers.select("market", "rank", "feature", "pct"), "top_features", "rank", "feature", "pct")
    fest = nested(festivals.select("market", "rank", F.col("festival").alias("name"),
                                   F.col("first_tender").alias("date")), "festival_hits", "rank", "name", "date")
    months = best.select(
        "market",
        F.when(F.col("best_month").isNotNull(),
               F.struct(F.col("best_month").alias("month"), F.col("best_index").alias("index"))).alias("best_month"),
        F.when(F.col("worst_month").isNotNull(),
               F.struct(F.col("worst_month").alias("month"), F.col("worst_index").alias("index"))).alias("worst_month"))
    metrics = registry.select("market", "model_type", "mae", "mape")
    return (
        forecast.join(last_seen, "market", "left").join(metrics, "market", "left")
        .join(drv, "market", "left").join(history, "market", "left").join(seasonality, "market", "left")
        .join(months, "market", "left").join(points, "market", "left").join(fest, "market", "left")
        .join(horizon.where(F.col("step") == 1).select("market", F.col("festival").alias("festival_note")),
              "market", "left")
        .select(
            "market", "target_date",
            F.date_format("target_date", "EEEE").alias("target_day_name"),
            "predicted", F.bround("last_modal").cast("long").alias("last_actual"), "last_date",
            "change", "pct_change", "direction", "model_type", "mae", "mape",
            F.coalesce("top_features", F.array()).alias("top_features"),
            F.coalesce("history", F.array()).alias("history"),
            F.when(F.length("festival_note") > 0, F.col("festival_note")).alias("festival_note"),
            F.coalesce("seasonality", F.array()).alias("seasonality"),
            "best_month", "worst_month",
            F.coalesce("forecast_points", F.array()).alias("forecast_points"),
            F.coalesce("festival_hits", F.array()).alias("festival_hits"),
        )
    )


def card_text(registry: DataFrame, forecast: DataFrame, best: DataFrame) -> DataFrame:
    """The printed texts of each market's forecast card; those of a missing forecast or month are null."""
    rows = registry.select("market", "mape", "mae").join(forecast, "market", "left").join(best.select("market", "best_month", "best_index"), "market", "left")
    arrow = F.when(F.col("change") < 0, "▼").otherwise("▲")
    return rows.select(
        "market", title_case("market").alias("title"), F.date_format("target_date", "EEEE yyyy-MM-dd").alias("next_tender"),
        thousands("predicted").alias("price"),
        F.when(F.col("change").isNotNull(), F.concat(arrow, F.lit(" Rs "), thousands(F.abs("change")), F.lit(" ("), percent("pct_change"), F.lit(")"))).alias("change"),
        F.when(F.col("mape").isNotNull(), percent("mape")).otherwise("n/a").alias("mape"),
        F.coalesce(thousands(F.floor("mae")), F.lit("0")).alias("mae"),
        F.when(F.col("best_month").isNotNull(), F.concat_ws(" ", english_month_name("best_month"), percent("best_index", signed=True))).alias("best_month"))


def localized_message(forecast: DataFrame, horizon: DataFrame, best: DataFrame, locales: DataFrame,
                      wanted: DataFrame) -> DataFrame:
    """Compose each market's message in each wanted locale.

    ``wanted``: distinct (market, locale) pairs to write for.  Lines are the
    locale's templates 'title', 'next', 'best' (only with a best month),
    'festival' (only when the target date is in a window) and 'disclaimer';
    a template the locale lacks drops its line.
    """
    loc = locales.select(
        "locale", "day_names", "month_names",
        F.map_from_entries(F.transform("templates", lambda t: F.struct(t["name"], t["text"]))).alias("tpl"))
    fest = horizon.where(F.col("step") == 1).select(
        "market", F.when(F.col("is_festival_window") == 1, F.col("festival")).alias("festival"))
    rows = (
        wanted.join(forecast.select("market", "target_date", "predicted"), "market")
        .join(F.broadcast(loc), "locale")
        .join(best.select("market", "best_month", "best_index"), "market", "left")
        .join(fest, "market", "left")
    )
    month_name = F.element_at("month_names", F.month("target_date"))
    fields = {
        "market": F.col("market"),
        "weekday": F.element_at("day_names", weekday0("target_date") + 1),
        "date": F.concat_ws(" ", F.dayofmonth("target_date").cast("string"), month_name,
                            F.year("target_date").cast("string")),
        "price": thousands("predicted"),
        "month": F.element_at("month_names", F.col("best_month")),
        "index": F.format_string("%+.1f", F.col("best_index")),
        "festival": F.col("festival"),
    }

    def fill(name: str, when=None):
        text = F.col("tpl")[name]
        for key, value in fields.items():
            text = F.replace(text, F.lit("{" + key + "}"), F.coalesce(value, F.lit("")))
        return text if when is None else F.when(when, text)

    lines = [
        fill("title"),
        fill("next"),
        fill("best", F.col("best_month").isNotNull()),
        fill("festival", F.col("festival").isNotNull()),
        fill("disclaimer"),
    ]
    return rows.select("market", "locale", F.concat_ws("\n", *lines).alias("message"))


def notification_outbox(messages: DataFrame, subscribers: DataFrame, recipients: DataFrame) -> DataFrame:
    """Messages with their recipients as a JSON payload; nothing without recipients.

    ``recipients``: (subscriber_id, position, recipient).  Recipients are
    ordered by subscriber then position, repeats kept.
    """
    subs = subscribers.where(F.col("market").isNotNull() & F.col("locale").isNotNull()) \
        .select("subscriber_id", "market", "locale")
    per_pair = recipients.join(subs, "subscriber_id").groupBy("market", "locale").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("subscriber_id", "position", "recipient"))),
                    lambda s: s["recipient"]).alias("recipients"))
    rows = messages.join(per_pair, ["market", "locale"]).where(F.size("recipients") > 0)
    payload = F.to_json(F.struct(F.col("message"), F.col("recipients")))
    return rows.select("market", "locale", "recipients", "message", payload.alias("payload"))

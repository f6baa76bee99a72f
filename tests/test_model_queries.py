"""The model queries with the simplest estimator: no trees, so that every forecast is the mean past return.

Their values then follow from the training rows, and SQL states them.
"""

import datetime as dt
import math
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from pricecast.operators import modeling
from pricecast.operators import pooled
from pricecast.operators.reports import card_text
from pricecast.plans import features as price_queries
from pricecast.plans import common, factors, models, panel, reports
from tests.compare import assert_same, duck

MEAN = [dict(kind="boost", n_trees=0, max_depth=depth) for depth in (1, 2, 3)]

T_SQL = f"SELECT *, count(*) OVER (PARTITION BY market) AS n FROM ({price_queries.TRAINING_TARGETS_SQL}) x"
#: Per market and kept fold: the mean return of its training rows, and where its test rows begin and end.
FOLD_SQL = f"""
SELECT e.market, CAST(e.fold AS INTEGER) AS fold, lo, hi, avg(target) AS score, arg_max(modal, date) AS origin_modal, max(date) AS origin_date
FROM (SELECT DISTINCT market, i AS fold, n // 2 + (i * (n - n // 2)) // 5 AS lo, n // 2 + ((i + 1) * (n - n // 2)) // 5 AS hi
      FROM ({T_SQL}) t, range(0, 5) g(i)) e JOIN ({T_SQL}) t ON t.market = e.market AND t.position < e.lo
WHERE lo > 10 AND hi > lo GROUP BY ALL
"""
BACKTEST_SQL = f"""
SELECT t.market, t.date, f.fold, t.modal AS actual, t.modal_lag_1 * exp(f.score) AS predicted
FROM ({FOLD_SQL}) f JOIN ({T_SQL}) t ON t.market = f.market AND t.position >= f.lo AND t.position < f.hi
"""
ERROR_SQL = f"""
WITH p AS (SELECT market, fold, count(*) AS test_rows, avg(abs(actual - predicted)) AS mae, avg(abs(actual - predicted) / actual * 100) AS mape
           FROM ({BACKTEST_SQL}) GROUP BY market, fold)
SELECT * FROM p UNION ALL SELECT market, -1, sum(test_rows), avg(mae), avg(mape) FROM p GROUP BY market
"""
TRAINING_SQL = f"""
SELECT t.market, CASE WHEN e.mae IS NULL THEN 'insufficient_history' ELSE 'ok' END AS status, CAST(count(*) AS INTEGER) AS train_rows, e.mae, e.mape
FROM ({T_SQL}) t LEFT JOIN (SELECT * FROM ({ERROR_SQL}) WHERE fold = -1) e USING (market) GROUP BY ALL
"""
NEXT_SQL = f"""
WITH last AS (SELECT market, arg_max(modal, date) AS last_modal FROM ({price_queries.DAILY_SQL}) GROUP BY market),
s AS (SELECT market, avg(target) AS score FROM ({T_SQL}) WHERE market IN (SELECT market FROM ({FOLD_SQL})) GROUP BY market)
SELECT market, target_date, last_modal, last_modal * exp(score) AS price
FROM last JOIN s USING (market) JOIN (SELECT market, next_tender AS target_date FROM ({price_queries.NEXT_TENDER_DATE_SQL})) USING (market)
"""
HORIZON_SQL = f"""
WITH t AS (SELECT f.*, t.date, t.modal, row_number() OVER (PARTITION BY f.market, f.fold ORDER BY t.date) AS step
           FROM ({FOLD_SQL}) f JOIN ({T_SQL}) t ON t.market = f.market AND t.position >= f.lo AND t.position < f.hi)
SELECT market, fold, CAST(step AS INTEGER) AS step, origin_date, date, origin_modal, modal AS actual, origin_modal * exp(step * score) AS predicted
FROM t WHERE step <= 10
"""


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(autouse=True)
def mean_return(monkeypatch):
    monkeypatch.setattr(modeling, "BOOST_CANDIDATES", MEAN)


def test_backtests(spark, data):
    assert_same(models.walk_forward_backtest(spark, data), duck(data, BACKTEST_SQL), ["market", "date"])
    assert_same(models.seed_ensemble_backtest(spark, data, n_seeds=2), duck(data, BACKTEST_SQL), ["market", "date"])
    assert_same(models.backtest_error(spark, data), duck(data, ERROR_SQL), ["market", "fold"])
    assert_same(models.horizon_backtest(spark, data), duck(data, HORIZON_SQL), ["market", "fold", "step"])


def test_training_and_selection(spark, data):
    trained = models.market_model_training(spark, data)
    assert trained.columns == modeling.REGISTRY_COLUMNS
    assert_same(trained.select("market", "status", "train_rows", "mae", "mape"), duck(data, TRAINING_SQL), ["market"])
    settings = models.hyperparameter_selection(spark, data).collect()
    for market in {r.market for r in settings}:
        scores = {r.candidate: (r.mape, r.chosen) for r in settings if r.market == market}
        assert len(scores) == 3 and [mape for mape, chosen in scores.values() if chosen] == [min(scores.values())[0]]
    ranked = models.top_feature_ranking(spark, data).collect()
    assert len(ranked) == 8 * len({r.market for r in settings}) and all(r.importance == 0 for r in ranked)


def test_forecasts(spark, data):
    want = duck(data, NEXT_SQL).set_index("market")
    assert len(want)
    found = {r.market: r for r in models.next_tender_forecast(spark, data).collect()}
    assert set(found) == set(want.index) == {r.market for r in models.future_feature_row(spark, data).collect()}
    for market, row in found.items():
        price, last = want.price[market], want.last_modal[market]
        assert (row.target_date, row.last_modal) == (want.target_date[market].date(), pytest.approx(last))
        assert abs(row.predicted - price) <= 0.5 + 1e-6
        assert row.pct_change == pytest.approx((price / last - 1) * 100, abs=0.051)
        assert row.direction == ("up" if row.change >= 0 else "down")
    for r in models.forecast_price_range(spark, data).collect():
        assert r.low <= r.predicted <= r.high
        assert math.log(r.high / r.low) == pytest.approx(2 * r.residual_spread, abs=2 / r.low)
    for r in models.recursive_horizon_forecast(spark, data).collect():
        growth = math.log(want.price[r.market] / want.last_modal[r.market])
        assert r.modal == pytest.approx(want.last_modal[r.market] * math.exp(r.step * growth), abs=0.51)


LATER = """
import sys
from pricecast.operators.learner import TreeEnsemble
from pricecast.plans import models
from pricecast.session import build_session, ensure_checkpoint_dir

def fit(*args):
    raise AssertionError("a later session must not train")

TreeEnsemble.fit = fit
spark = build_session("local[2]", 2)
ensure_checkpoint_dir(spark, sys.argv[3])
models.saved_model_forecast(spark, sys.argv[1], models_path=sys.argv[2]).write.json(sys.argv[4])
"""


def test_a_later_process_forecasts_from_saved_models(spark, data, tmp_path):
    store = f"{tmp_path}/models"
    models.market_model_training(spark, data, models_path=store)
    gone = duck(data, NEXT_SQL).market.min()
    (tmp_path / "models" / "models" / f"market={gone}").rename(tmp_path / "one")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = f"{tmp_path}/forecasts"
    subprocess.run([sys.executable, "-c", LATER, data, store, f"{tmp_path}/scratch", out], check=True, timeout=300,
                   env={**os.environ, "PYTHONPATH": f"{repo}:{os.environ.get('PYTHONPATH', '')}"})
    found = {r.market: r for r in spark.read.json(out).collect()}
    want = duck(data, NEXT_SQL).set_index("market")
    assert set(found) == set(want.index) - {gone}
    assert all(r.trained_price == r.loaded_price == pytest.approx(want.price[m]) for m, r in found.items())


def test_reports(spark, data):
    report = {r.market: r for r in reports.market_report(spark, data).collect()}
    forecast = {r.market: r for r in models.next_tender_forecast(spark, data).collect()}
    assert {m: r.predicted for m, r in report.items()} == {m: r.predicted for m, r in forecast.items()}
    assert all(len(r.forecast_points) == 10 and r.forecast_points[0].modal == r.predicted and r.history[-1].modal == forecast[m].last_modal
               for m, r in report.items())
    cards = {r.market: r for r in reports.market_card_text(spark, data).collect()}
    assert {m for m, r in cards.items() if r.price} == set(report)
    assert len(cards) == len(duck(data, TRAINING_SQL))


def test_reports_and_features_share_one_pass_over_the_quotes(spark, data, monkeypatch):
    passes = []
    merged = common.daily_prices
    monkeypatch.setattr(common, "daily_prices", lambda *args: passes.append(args) or merged(*args))
    monkeypatch.setattr(common, "_WRITTEN", {})
    monkeypatch.setattr(reports, "daily_prices", common.daily_prices, raising=False)
    monkeypatch.setattr(models, "recursive_horizon_forecast", lambda *args: spark.createDataFrame([], "market string, step int, tender_date date, modal long"))
    common.shared_daily_prices(spark, data)  # as the features do
    series = reports.actual_forecast_series(spark, data)
    index, _ = reports._best(spark, data)
    assert len(passes) == 1
    assert not [f for df in (series, index) for f in df.inputFiles() if "quotes.parquet" in f]


def test_card_texts(spark):
    registry = spark.createDataFrame([("K.R. PETE (new)", 2.06, 1234.9), ("ÉLAN", None, None), ("o'neil", 0.0, 0.4)], "market string, mape double, mae double")
    forecast = spark.createDataFrame([("K.R. PETE (new)", dt.date(2026, 8, 24), 31376, 1376, 4.6), ("o'neil", dt.date(2026, 8, 25), 900, -1000, -52.6)],
                                     "market string, target_date date, predicted long, change long, pct_change double")
    best = spark.createDataFrame([("K.R. PETE (new)", 7, 3.2), ("ÉLAN", 1, -0.04), ("o'neil", None, None)], "market string, best_month int, best_index double")
    assert {tuple(r)[1:] for r in card_text(registry, forecast, best).collect()} == {
        ("K.R. Pete (New)", "Monday 2026-08-24", "31,376", "▲ Rs 1,376 (4.6%)", "2.1%", "1,234", "July +3.2%"),
        ("Élan", None, None, None, "n/a", "0", "January +0.0%"),
        ("O'Neil", "Tuesday 2026-08-25", "900", "▼ Rs 1,000 (-52.6%)", "0.0%", "0", None)}


def test_summaries_and_source_problems(spark, data):
    last = {r.market: r for r in price_queries.latest_known_values(spark, data).collect()}
    mean = {r.market: r for r in price_queries.trailing_summary(spark, data).collect()}
    want = duck(data, f"""SELECT market, arg_max(modal, date) AS modal, max(date) AS date, list(modal ORDER BY date DESC)[:4] AS four
                          FROM ({price_queries.DAILY_SQL}) GROUP BY market""")
    for row in want.itertuples():
        assert (last[row.market].last_modal, last[row.market].last_date) == (pytest.approx(row.modal), row.date.date())
        assert mean[row.market].mean_4 == pytest.approx(sum(row.four) / len(row.four))
    assert factors.benchmark_sheet_problems(spark, data).count() == 0
    lengths = duck(data, """SELECT payload_id FROM weather_payloads WHERE json_array_length(body, '$.daily.time') != json_array_length(body, '$.daily.precipitation_sum')
                            OR json_array_length(body, '$.daily.time') != json_array_length(body, '$.daily.temperature_2m_mean')""")
    assert sorted(r.payload_id for r in factors.weather_payload_mismatch(spark, data).collect()) == sorted(lengths.payload_id)


def planted_panel(spark, markets=12, days=60):
    """Prices that rise after a signal of one and fall after zero; the last market has just begun."""
    rows = []
    for m in range(markets):
        price = 100.0 * (m + 1)
        for d in range(days - 15 if m == markets - 1 else 0, days):
            signal = float((d * 7 + m * 3) % 5 < 2)
            before, price = price, price * math.exp(0.1 if signal else -0.05)
            rows.append((f"m{m}", dt.date(2024, 1, 1) + dt.timedelta(d), price, before, math.log(price / before), signal, None if d % 2 else 1.0, None))
    return spark.createDataFrame(rows, "market string, date date, modal double, modal_lag_1 double, target double, signal double, gaps double, empty double")


def test_pooled_models_find_a_planted_signal(spark):
    targets = planted_panel(spark)
    found = pooled.pooled_backtest(targets, ["signal", "gaps", "empty"], trees=5).checkpoint()
    folds = {r.fold: r for r in pooled.date_folds(targets).collect()}
    edges = [30, 36, 42, 48, 54, 60]
    assert {f: ((r["first"] - dt.date(2024, 1, 1)).days, (r["last"] - dt.date(2024, 1, 1)).days) for f, r in folds.items()} == {
        i: (edges[i], edges[i + 1] - 1) for i in range(5)}
    for model in pooled.LEARNERS:
        rows = found.where(F.col("model") == model)
        assert rows.count() == targets.where(F.col("date") >= folds[0]["first"]).count() and rows.where("market = 'm11'").count() == 15
        error, no_change = rows.join(targets, ["market", "date"]).agg(F.avg(F.abs(F.log(F.col("actual") / F.col("predicted")))), F.avg(F.abs("target"))).first()
        assert error < no_change / 3
    value = {(r.left_out, r.fold): r.mape_added for r in pooled.source_value(targets, ["signal", "gaps"], 3, {"s": ["signal"], "g": ["gaps"]}).collect()}
    assert value["none", -1] == 0 and value["s", -1] > 3 and abs(value["g", -1]) < 1
    assert pooled.pooled_backtest(targets.limit(0), ["signal"]).count() == 0


def test_pooled_query(spark, data):
    got = panel.pooled_panel_backtest(spark, data, trees=2)
    assert got.columns == ["model", "market", "date", "fold", "actual", "predicted"]
    assert got.where("NOT predicted > 0 OR predicted = double('inf')").isEmpty()
    assert got.groupBy("market", "date").count().where("count != 2").isEmpty()


def test_later_prices_change_no_horizon(spark):
    """Doubling all prices after an origin leaves that fold's forecasts alone; trees are fitted here."""
    from pricecast.operators import backtest as bt
    from pricecast.operators import features as feat
    from pricecast.operators import forecast as fc

    rows = [(m, dt.date(2024, 1, 1) + dt.timedelta(2 * d + k), 100.0 + 20 * k + 10 * math.sin(d / 3), 5.0) for k, m in enumerate("AB") for d in range(40)]
    daily = spark.createDataFrame(rows, "market string, date date, modal double, arrivals double")
    markets = spark.createDataFrame([("A", [0]), ("B", None)], "market string, weekdays array<int>")
    setting = dict(kind="boost", n_trees=10, max_depth=2, learning_rate=0.3)

    def forecasts(daily):
        known = feat.history_features(daily).join(feat.peer_market_price(daily).select("market", "date", "peer_price"), ["market", "date"])
        table = known.select("*", *[F.lit(1.0).alias(c) for c in fc.FROZEN if c != "peer_price"], F.lit(0).alias("is_festival_window")).checkpoint()
        targets = bt.training_targets(table)
        fitted = modeling.fold_models(targets, ["modal_lag_1", "modal_roll_mean_4", "peer_price"], setting).checkpoint()
        return {(r.market, r.fold, r.step): r for r in fc.horizon_backtest(table, targets, fitted, markets, feat.history_origin(table), 4).collect()}

    before = forecasts(daily)
    assert len(before) == 2 * 5 * 4
    origin = before["A", 2, 1].origin_date
    after = forecasts(daily.withColumn("modal", F.when(F.col("date") > F.lit(origin), F.col("modal") * 2).otherwise(F.col("modal"))))
    for step in range(1, 5):
        assert after["A", 2, step].predicted == pytest.approx(before["A", 2, step].predicted)
        assert after["A", 2, step].actual == pytest.approx(2 * before["A", 2, step].actual)

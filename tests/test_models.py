"""Learner, walk-forward split, look-ahead and recursive-forecast properties."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.operators import backtest as bt
from pricecast.operators import features as feat
from pricecast.operators import forecast as fc
from pricecast.operators import modeling as mdl
from pricecast.operators.learner import TreeEnsemble, fit_together

D = dt.date


def _planted(n=600, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 6))
    X[rng.random(X.shape) < 0.05] = np.nan
    y = 0.5 * np.nan_to_num(X[:, 2]) + 0.05 * rng.normal(size=n)
    return X, y


@pytest.mark.parametrize("kind", ["boost", "forest"])
def test_learner_finds_planted_signal(kind):
    X, y = _planted()
    params = dict(kind=kind, n_trees=60, max_depth=4, learning_rate=0.1, min_leaf=3)
    model = TreeEnsemble(**params).fit(X[:400], y[:400])
    pred = model.predict(X[400:])
    no_change = np.mean(y[400:] ** 2)           # a zero log return
    assert np.mean((pred - y[400:]) ** 2) < 0.3 * no_change
    assert int(np.argmax(model.importances)) == 2
    again = TreeEnsemble.from_bytes(model.to_bytes())
    assert np.allclose(again.predict(X[400:]), pred)


def _series(spark, n=40, markets=("A", "B")):
    rows = []
    for m_i, m in enumerate(markets):
        for i in range(n):
            rows.append((m, D(2020, 1, 1) + dt.timedelta(days=3 * i + m_i), 100.0 + 10 * m_i + (i % 7) * 3.0,
                         float(i % 5)))
    return spark.createDataFrame(rows, "market string, date date, modal double, arrivals double")


def test_features_never_look_ahead(spark):
    daily = _series(spark)
    cut = D(2020, 2, 15)
    before = feat.history_features(daily).where(F.col("date") <= cut)
    changed = daily.withColumn("modal", F.when(F.col("date") > cut, F.col("modal") * 7).otherwise(F.col("modal")))
    after = feat.history_features(changed).where(F.col("date") <= cut)
    cols = ["market", "date"] + feat.LAG_COLUMNS + feat.ROLLING_COLUMNS
    assert sorted(before.select(cols).collect()) == sorted(after.select(cols).collect())


def test_folds_train_strictly_before_they_test(spark):
    daily = _series(spark, n=60)
    targets = bt.training_targets(feat.history_features(daily))
    members = mdl.fold_memberships(targets)
    spans = members.groupBy("market", "fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("date"))).alias("last_train"),
        F.min(F.when(F.col("role") == "test", F.col("date"))).alias("first_test"),
        F.count_if(F.col("role") == "train").alias("n_train")).collect()
    assert spans and all(r.last_train < r.first_test and r.n_train > 10 for r in spans)
    # with 59 usable rows: s = 29, edges 29, 35, 41, 47, 53, 59
    per_fold = {(r.market, r.fold): r.n_train for r in spans}
    assert per_fold[("A", 0)] == 29 and per_fold[("A", 4)] == 53


def test_recursive_forecast_with_constant_scorer(spark):
    # One market whose last price is 125; a scorer always returning a log
    # return of 0.01 must give 126, 128, 129 after rounding each step.
    rows = [("M", D(2026, 8, 1) + dt.timedelta(days=i), 120.0 + i, 5.0) for i in range(6)]
    daily = spark.createDataFrame(rows, "market string, date date, modal double, arrivals double")
    features = daily.select(
        "*", *[F.lit(1.0).alias(c) for c in fc.FROZEN])
    horizon = spark.createDataFrame(
        [("M", k, D(2026, 8, 24) + dt.timedelta(days=7 * (k - 1)), 0, "") for k in range(1, 4)],
        "market string, step int, tender_date date, is_festival_window int, festival string")
    registry = spark.createDataFrame([("M", "fixed")], "market string, model string")
    markets = spark.createDataFrame([("M", [0])], "market string, weekdays array<int>")
    origin = spark.createDataFrame([(D(2002, 1, 1),)], "origin date")

    def scorer(step_rows):
        return step_rows.select("market", "date", F.lit(0.01).alias("score"))

    out = fc.horizon_forecast(features, horizon, registry, markets, origin, steps=3, scorer=scorer)
    got = [(r.step, int(round(r.price))) for r in out.orderBy("step").collect()]
    prices = [r.price for r in out.orderBy("step").collect()]
    assert [round(p) for p in prices] == [126, 128, 129]
    assert prices[0] == pytest.approx(125 * np.exp(0.01))
    assert prices[2] == pytest.approx(125 * np.exp(0.03))
    assert [g[0] for g in got] == [1, 2, 3]


def test_recursive_steps_feed_unrounded_lags(spark):
    rows = [("M", D(2026, 8, 1) + dt.timedelta(days=i), 100.0 + i, 2.0) for i in range(13)]
    daily = spark.createDataFrame(rows, "market string, date date, modal double, arrivals double")
    features = daily.select("*", *[F.lit(1.0).alias(c) for c in fc.FROZEN])
    horizon = spark.createDataFrame(
        [("M", k, D(2026, 8, 24) + dt.timedelta(days=7 * (k - 1)), 0, "") for k in (1, 2)],
        "market string, step int, tender_date date, is_festival_window int, festival string")
    registry = spark.createDataFrame([("M", "fixed")], "market string, model string")
    markets = spark.createDataFrame([("M", [0])], "market string, weekdays array<int>")
    origin = spark.createDataFrame([(D(2002, 1, 1),)], "origin date")
    seen = []

    def scorer(step_rows):
        seen.append(step_rows)
        return step_rows.select("market", "date", F.lit(0.123).alias("score"))

    out = fc.horizon_forecast(features, horizon, registry, markets, origin, steps=2, scorer=scorer)
    first = out.where("step = 1").first().price
    second_inputs = seen[1].first()
    assert second_inputs.modal_lag_1 == pytest.approx(first)      # unrounded prediction fed back
    assert second_inputs.modal_lag_2 == pytest.approx(112.0)
    assert second_inputs.arrivals_lag_1 == pytest.approx(2.0)     # last arrivals repeat


def test_frozen_inputs_of_a_forecast(spark):
    start = D(2026, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), 100.0 + i, 5.0, float(i), None if i == 39 else 20.0, 7.0 if i < 30 else None) for i in range(40)]
    rows += [("B", start + dt.timedelta(days=i), 200.0 + i, 6.0, None, 10.0, 8.0) for i in (0, 50)]
    rows += [("C", start + dt.timedelta(days=50), 300.0, 7.0, 1.0, 10.0, 9.0)]
    features = spark.createDataFrame(
        rows, "market string, date date, modal double, arrivals double, rainfall_mm double, temp_c double, usd_inr_rate double")
    features = features.select("*", *[F.lit(1.0).alias(c) for c in fc.FROZEN if c not in features.columns])
    got = {r.market: r for r in fc.frozen_inputs(features).collect()}
    assert got["A"].rainfall_mm == pytest.approx(sum(range(10, 40)) / 30)  # the latest 30 rows
    assert got["A"].temp_c == 20.0 and got["A"].usd_inr_rate == 7.0
    assert got["B"].rainfall_mm is None
    # A's own last row is older than the peers' newest; on a tie the last name counts.
    assert {m: r.peer_price for m, r in got.items()} == {"A": 300.0, "B": 300.0, "C": 250.0}
    alone = fc.frozen_inputs(features.where("market = 'A'")).first()
    assert alone.last_modal == 139.0 and alone.peer_price is None


def test_seed_ensemble_averages_returns(spark):
    targets = bt.training_targets(feat.history_features(_series(spark, n=40, markets=("A",))))
    setting = dict(kind="boost", n_trees=5, max_depth=2, learning_rate=0.3, subsample=0.5, seed=7)
    inputs = ["modal_lag_1", "modal_roll_mean_4"]
    single = [{r.date: r for r in mdl.fold_predictions(targets, inputs, [{**setting, "seed": 7 + i}]).collect()} for i in range(2)]
    for r in mdl.seed_ensemble(targets, inputs, setting, 2).collect():
        a, b = (copy[r.date] for copy in single)
        assert r.actual == a.actual and r.predicted == pytest.approx((a.predicted * b.predicted) ** 0.5)
    assert any(single[0][d].score != single[1][d].score for d in single[0])


@pytest.mark.parametrize("kind", ["boost", "forest"])
def test_models_fitted_together_equal_those_fitted_alone(kind):
    setting = dict(kind=kind, n_trees=20, max_depth=4, min_leaf=2)
    data = [(*_planted(n, seed), None if seed % 2 else np.linspace(0, 2, n)) for seed, n in enumerate((40, 75, 300, 11))]
    together = [TreeEnsemble(**setting, seed=i) for i in range(4)]
    fit_together(together, data)
    for i, (model, (X, y, weight)) in enumerate(zip(together, data)):
        alone = TreeEnsemble(**setting, seed=i).fit(X, y, weight)
        assert np.array_equal(model.predict(X), alone.predict(X)) and model.importances == alone.importances


def test_only_the_lighter_side_of_a_split_is_summed(monkeypatch):
    X, y = _planted(4000)
    summed, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *a, **k: summed.append(len(x)) or count(x, *a, **k))
    model = TreeEnsemble(n_trees=1, max_depth=6, subsample=1, colsample=1, min_leaf=5).fit(X, y)
    monkeypatch.undo()
    assert X.size < sum(summed) < 0.75 * 6 * X.size  # every row at every level would be 6 * X.size
    reached, rest = next(model._leaf_values(X)), y - model.base
    assert len(np.unique(reached)) > 30
    assert all(np.isclose(rest[reached == v].mean(), v) for v in np.unique(reached))


def test_a_short_history_is_fitted_in_one_group(spark, monkeypatch):
    targets = bt.training_targets(feat.history_features(_series(spark, n=40)))
    candidates = [dict(n_trees=5, max_depth=2, seed=i) for i in (1, 2)]
    inputs = ["modal_lag_1", "modal_roll_mean_4"]
    members = mdl.fold_memberships(targets)
    assert {(r.n, r.fold, r.part) for r in members.select("n", "fold", mdl._part()).distinct().collect()} == {(39, fold, -1) for fold in range(5)}
    rows = lambda: sorted(map(tuple, mdl.fold_predictions(targets, inputs, candidates).collect()))
    short = rows()
    monkeypatch.setattr(mdl, "SHORT_HISTORY", 10)
    assert rows() == short and {r[3] for r in short} == {1, 2}


def test_scoring_takes_two_tasks_per_core(spark):
    models = [TreeEnsemble(n_trees=0) for _ in range(40)]
    for i, model in enumerate(models):
        model.base = i / 100
    registry = spark.createDataFrame([(f"M{i}", ["x"], [0.0], m.to_bytes()) for i, m in enumerate(models)],
                                     "market string, feature_cols array<string>, medians array<double>, model binary")
    rows = spark.createDataFrame([(f"M{i}", D(2026, 8, 24), 1.0) for i in range(40)], "market string, date date, x double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        scored = mdl.score_rows(rows, registry)
        assert scored.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
        assert {r.market: r.score for r in scored.collect()} == {f"M{i}": i / 100 for i in range(40)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

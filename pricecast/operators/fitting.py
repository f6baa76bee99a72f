"""Worker-side fitting and scoring of per-market models (pandas in, pandas out).

These functions run inside ``applyInPandas`` / ``cogroup`` groups.  Each
receives one market's rows for some fits (one or all of its walk-forward
folds, or the final refit) and returns predictions or serialised models.
"""

from __future__ import annotations

import json
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from pricecast.operators.learner import TreeEnsemble, fit_together

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def medians_of(frame: pd.DataFrame, inputs: list[str]) -> dict[str, float]:
    """Exact median of each input over the given rows, 0.0 when all are missing."""
    out = {}
    for c in inputs:
        v = pd.to_numeric(frame[c], errors="coerce").astype(float).dropna()
        out[c] = float(v.median()) if len(v) else 0.0
    return out


def design(frame: pd.DataFrame, inputs: list[str], medians: dict[str, float]) -> np.ndarray:
    X = frame[inputs].apply(pd.to_numeric, errors="coerce").astype(float)
    return X.fillna(value=medians).to_numpy()


def _by_fold(pdf: pd.DataFrame):
    """Each fold's rows by date."""
    return [(int(fold), rows.sort_values("date")) for fold, rows in pdf.groupby("fold")]


def fold_fitter(inputs: list[str], candidates: list[dict], use: list[int]):
    """Group function: fit the candidates of ``use`` (counted from 1) on each fold of one market, and score its test rows.

    Settings that differ only in their seed are fitted together, on all folds of the group.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        fits, tests = {}, {}
        for fold, rows in _by_fold(pdf):
            train, test = rows[rows["role"] == "train"], rows[rows["role"] == "test"]
            meds = medians_of(train, inputs)
            weight = train["weight"].to_numpy(float) if "weight" in train else None
            data = design(train, inputs, meds), train["target"].to_numpy(float), weight
            tests[fold] = test, design(test, inputs, meds)
            for i in use:
                setting = params_json({k: v for k, v in candidates[i - 1].items() if k != "seed"})
                fits.setdefault(setting, []).append((fold, i, TreeEnsemble(**candidates[i - 1]), data))
        out = []
        for same in fits.values():
            fit_together([model for _, _, model, _ in same], [data for *_, data in same])
            for fold, i, model, _ in same:
                test, X = tests[fold]
                score = model.predict(X)
                out.append(pd.DataFrame({
                    "market": test["market"].to_numpy(), "date": test["date"].to_numpy(),
                    "fold": np.full(len(test), fold, dtype="int32"), "candidate": np.full(len(test), i, dtype="int32"),
                    "actual": test["modal"].to_numpy(float), "predicted": test["modal_lag_1"].to_numpy(float) * np.exp(score),
                    "target": test["target"].to_numpy(float), "score": score,
                }))
        return pd.concat(out)
    return run


FOLD_PREDICTIONS_SCHEMA = ("market string, date date, fold int, candidate int, actual double, "
                           "predicted double, target double, score double")


def _model_row(market: str, model: TreeEnsemble, medians: dict[str, float]) -> dict:
    return {"market": market, "model": model.to_bytes(), "importances": list(map(float, model.importances)), "medians": list(medians.values())}


def final_fitter(inputs: list[str], candidates: list[dict]):
    """Group function: refit a market on all its training rows with its chosen settings."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values("date")
        params = candidates[int(rows["candidate"].iloc[0]) - 1]
        meds = medians_of(rows, inputs)
        model = TreeEnsemble(**params).fit(design(rows, inputs, meds), rows["target"].to_numpy(float))
        return pd.DataFrame([_model_row(rows["market"].iloc[0], model, meds)])
    return run


def fold_model_fitter(inputs: list[str], candidate: dict):
    """Group function: a model for each fold of one market, trained on the fold's rows."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        folds = [(fold, medians_of(rows, inputs), rows) for fold, rows in _by_fold(pdf)]
        models = [TreeEnsemble(**candidate) for _ in folds]
        fit_together(models, [(design(rows, inputs, meds), rows["target"].to_numpy(float), None) for _, meds, rows in folds])
        return pd.DataFrame([_model_row(pdf["market"].iloc[0], model, meds) | {"fold": fold}
                             for model, (fold, meds, _) in zip(models, folds)])
    return run


FINAL_SCHEMA = "market string, model binary, importances array<double>, medians array<double>"


def scorer():
    """Cogroup function: score feature rows with the market's registered model.

    Inputs missing from a row take the stored training median, else 0.
    """
    def run(rows: pd.DataFrame, reg: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or reg.empty or reg["model"].iloc[0] is None:
            return pd.DataFrame({"market": pd.Series([], dtype=object),
                                 "date": pd.Series([], dtype="datetime64[ns]").dt.date,
                                 "score": pd.Series([], dtype=float)})
        r = reg.iloc[0]
        cols = list(r["feature_cols"])
        meds = dict(zip(cols, [float(x) for x in r["medians"]]))
        frame = rows.copy()
        for c in cols:
            if c not in frame:
                frame[c] = np.nan
        model = TreeEnsemble.from_bytes(r["model"])
        score = model.predict(design(frame, cols, meds))
        return pd.DataFrame({"market": frame["market"].to_numpy(), "date": frame["date"].to_numpy(),
                             "score": score})
    return run


SCORE_SCHEMA = "market string, date date, score double"


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)

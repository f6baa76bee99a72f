"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["quotes", "report_pages", "subscribers", "markets", "sheet_cells", "fx_payloads",
          "weather_payloads", "holidays", "locales", "landing_pages"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, duck_pdf: pd.DataFrame, key, rel: float = 1e-9, repeats: bool = False):
    """Same columns (by name), same keys, values equal within ``rel``.

    With ``repeats`` a key may occur several times; its occurrences are
    numbered in order, so rows equal on the whole key match as a multiset.
    """
    columns = spark_df.columns
    got = spark_df.toPandas()
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    assert len(got) == len(duck_pdf), (len(got), len(duck_pdf))
    kidx = [columns.index(k) for k in key]

    def keyed(rows):
        d, seen = {}, {}
        for r in sorted(rows, key=lambda r: tuple(str(x) for x in r)):
            k = tuple(str(r[i]) for i in kidx)
            if repeats:
                seen[k] = seen.get(k, 0) + 1
                k = k + (seen[k],)
            assert k not in d, f"duplicate key {k}"
            d[k] = r
        return d

    a = keyed(rows_of(got, columns))
    b = keyed(rows_of(duck_pdf, columns))
    assert a.keys() == b.keys(), (sorted(a.keys() - b.keys())[:5], sorted(b.keys() - a.keys())[:5])
    bad = []
    for k, ra in a.items():
        rb = b[k]
        for c, x, y in zip(columns, ra, rb):
            if not _close(x, y, rel):
                bad.append((k, c, x, y))
    assert not bad, bad[:10]

"""The stored factor table and its refreshes."""

import datetime as dt

from pyspark.sql import functions as F

from pricecast.operators import factor_store as fs
from pricecast.plans import factors
from tests.compare import duck

D = dt.date


def values(spark, rows):
    return spark.createDataFrame([(f, place, D(*day), v) for f, place, day, v in rows], "factor string, location string, date date, value double")


def test_refresh_replaces_changed_years_only(spark, tmp_path):
    path, scratch = f"{tmp_path}/values", f"{tmp_path}/scratch"
    old = [("fx", "", (2023, 5, 1), 80.0), ("fx", "", (2024, 5, 1), 82.0), ("rainfall", "Tiptur", (2024, 5, 1), 3.0), ("festival", "", (2024, 5, 1), 0.0)]
    fs.write_factors(values(spark, old), path)
    files = lambda: {(f.name, f.stat().st_mtime_ns) for f in (tmp_path / "values" / "year=2023").glob("*.parquet")}
    before = files()
    new = [old[0], ("fx", "", (2024, 5, 1), 83.0), old[3], ("fx", "", (2025, 1, 1), 84.0)]
    changes = fs.refresh_factors(spark, values(spark, new), path, scratch).collect()
    assert {tuple(r) for r in changes} == {("fx", "", D(2024, 5, 1), 82.0, 83.0), ("rainfall", "Tiptur", D(2024, 5, 1), 3.0, None), ("fx", "", D(2025, 1, 1), None, 84.0)}
    assert files() == before
    assert sorted(map(tuple, fs.read_factors(spark, path).collect())) == sorted(map(tuple, values(spark, new).collect()))
    assert fs.refresh_factors(spark, values(spark, new), path, scratch).count() == 0


def test_a_year_that_lost_all_values(spark, tmp_path):
    """A refresh that takes a year's last value away empties that year."""
    path = f"{tmp_path}/values"
    fs.write_factors(values(spark, [("fx", "", (2023, 5, 1), 80.0), ("fx", "", (2024, 5, 1), 82.0)]), path)
    fs.refresh_factors(spark, values(spark, [("fx", "", (2024, 5, 1), 82.0)]), path, f"{tmp_path}/scratch")
    assert [r.value for r in fs.read_factors(spark, path).collect()] == [82.0]


def test_refreshed_values_follow_the_daily_table(spark, data_root):
    data = f"{data_root}/sf0.001"
    changes = factors.factor_table_refresh(spark, data).toPandas()
    assert not changes.duplicated(["factor", "location", "date"]).any()
    table = duck(data, factors.DAILY_FACTOR_TABLE_SQL).set_index("date")
    for factor, column in (("benchmark", "benchmark_usd_per_mt"), ("fx", "usd_inr_rate"), ("festival", "is_festival_window")):
        rows = changes[changes.factor == factor]
        assert len(rows[rows.date >= D(2026, 1, 4)]) == table[table.index >= "2026-01-04"][column].notna().sum()
        want = table[column].reindex(rows.date.astype("datetime64[us]"))
        assert (abs(rows.new_value.to_numpy() - want.to_numpy(float)) < 1e-9).all()
    assert set(changes[changes.factor == "rainfall"].location) == set(duck(data, "SELECT DISTINCT location FROM weather_payloads").location)


def test_wide_form_is_the_daily_table(spark, data_root):
    data = f"{data_root}/sf0.001"
    table = factors.daily_factor_table(spark, data)
    back = fs.daily_factors(fs.factor_values(table, factors.weather(spark, data)))
    assert back.exceptAll(table.select(back.columns)).isEmpty() and back.count() == table.count()


def test_skipped_inputs_are_reported(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    factors.weather_flatten(spark, data, f"{tmp_path}/weather")
    found = factors.weather_payload_mismatch(spark, data)
    assert spark.read.parquet(f"{tmp_path}/weather").select(F.sort_array(F.collect_list("payload_id"))).first() == \
        found.select(F.sort_array(F.collect_list("payload_id"))).first()
    factors.benchmark_sheet_extract(spark, data, f"{tmp_path}/sheets")
    assert spark.read.parquet(f"{tmp_path}/sheets").count() == factors.benchmark_sheet_problems(spark, data).count()

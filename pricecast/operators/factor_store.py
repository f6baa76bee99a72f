"""The stored table of outside factors: one value per factor, location and day.

A refresh compares new values with the stored ones and replaces only the
years in which any changed.  Feature jobs read the table back in wide form.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.sources.tables import _exists

VALUES = "factor string, location string, date date, value double, year int"
KEY = ["factor", "location", "date"]

#: Factors of the whole country and of single weather locations, with their column in wide tables.
GENERAL = {"benchmark": "benchmark_usd_per_mt", "fx": "usd_inr_rate", "festival": "is_festival_window"}
LOCAL = {"rainfall": "rainfall_mm", "temperature": "temp_c"}


def factor_values(factors: DataFrame, weather: DataFrame) -> DataFrame:
    """The daily factor table and the weather in long form, without missing values; general factors have an empty location."""
    def unpivoted(rows: DataFrame, names: dict[str, str], location) -> DataFrame:
        values = F.array(*(F.struct(F.lit(name).alias("factor"), F.col(c).cast("double").alias("value")) for name, c in names.items()))
        return rows.select(location.alias("location"), "date", F.inline(values)).where("value IS NOT NULL").select(*KEY, "value")

    return unpivoted(factors, GENERAL, F.lit("")).unionByName(unpivoted(weather, LOCAL, F.col("location")))


def _pivoted(values: DataFrame, names: dict[str, str], *keys: str) -> DataFrame:
    rows = values.where(F.col("factor").isin(list(names)))
    return rows.groupBy(*keys).agg(*(F.max(F.when(F.col("factor") == name, F.col("value"))).alias(c) for name, c in names.items()))


def daily_factors(values: DataFrame) -> DataFrame:
    """Benchmark, exchange rate and festival flag per day."""
    return _pivoted(values, GENERAL, "date").withColumn("is_festival_window", F.col("is_festival_window").cast("int"))


def local_weather(values: DataFrame) -> DataFrame:
    """Rainfall and temperature per location and day."""
    return _pivoted(values, LOCAL, "location", "date")


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """The stored values; none if nothing was written yet."""
    rows = spark.read.schema(VALUES).parquet(path) if _exists(spark, path) else spark.createDataFrame([], VALUES)
    return rows.where("value IS NOT NULL").select(*KEY, "value")


def write_factors(values: DataFrame, path: str) -> None:
    """Replace the years that ``values`` has, and no others."""
    (values.withColumn("year", F.year("date")).repartition("year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))


def changed_values(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per factor, location and day whose value differs: ``old_value`` and ``new_value``, null where there is none."""
    both = stored.withColumnRenamed("value", "old_value").unionByName(fresh.withColumnRenamed("value", "new_value"), allowMissingColumns=True)
    merged = both.groupBy(*KEY).agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    return merged.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def refresh_factors(spark: SparkSession, fresh: DataFrame, path: str, scratch: str) -> DataFrame:
    """Bring the table at ``path`` to the values of ``fresh`` and return what changed.

    The new years are complete in ``scratch`` before any is replaced.  A job that
    dies in between is repaired by the next refresh, as it compares with what is there.
    """
    run = f"{scratch}/factors-{uuid.uuid4().hex}"
    changed_values(read_factors(spark, path), fresh).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    years = changes.select(F.year("date").alias("year")).distinct()
    # Values that are gone stay as nulls, so that a year which lost its last one is replaced too.
    gone = changes.where("new_value IS NULL").select(*KEY, F.col("new_value").alias("value"))
    rows = fresh.select(*KEY, "value").withColumn("year", F.year("date")).join(F.broadcast(years), "year", "left_semi").select(*KEY, "value")
    rows.unionByName(gone).write.parquet(f"{run}/years")
    write_factors(spark.read.parquet(f"{run}/years"), path)
    return changes

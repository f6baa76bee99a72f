"""Explicit schemas and readers for the landed input tables.

Nothing is inferred: every table is read with the schema below, so a
changed upstream file fails loudly instead of silently changing types.
Optional factor sources may be absent; ``read_optional`` then returns an
empty table with the right schema and downstream joins yield nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("arrivals", T.StringType()),
    T.StructField("min_price", T.StringType()),
    T.StructField("max_price", T.StringType()),
    T.StructField("modal", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("query_market", T.StringType()),
    T.StructField("query_month", T.StringType()),
    T.StructField("query_year", T.IntegerType()),
])

REPORT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("query_market", T.StringType()),
    T.StructField("query_year", T.IntegerType()),
    T.StructField("query_month", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

SUBSCRIBERS = T.StructType([
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("primary_recipient", T.StringType()),
    T.StructField("extra_recipients", T.StringType()),
])

MARKETS = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("portal_code", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("peer_group", T.StringType()),
    T.StructField("weekdays", T.ArrayType(T.IntegerType())),
])

SHEET_CELLS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_pos", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

FX_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

LOCALES = T.StructType([
    T.StructField("locale", T.StringType()),
    T.StructField("day_names", T.ArrayType(T.StringType())),
    T.StructField("month_names", T.ArrayType(T.StringType())),
    T.StructField("templates", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("text", T.StringType()),
    ]))),
])

LANDING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "quotes": QUOTES,
    "report_pages": REPORT_PAGES,
    "subscribers": SUBSCRIBERS,
    "markets": MARKETS,
    "sheet_cells": SHEET_CELLS,
    "fx_payloads": FX_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "holidays": HOLIDAYS,
    "locales": LOCALES,
    "landing_pages": LANDING_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def files_version(spark: SparkSession, data_dir: str) -> int:
    """A number that changes when any file of the landed tables is added, removed or rewritten."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = []
    for name in SCHEMAS:
        if _exists(spark, table_path(data_dir, name)):
            files = fs.listFiles(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name)), True)
            while files.hasNext():
                f = files.next()
                seen.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(seen)))


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that may be missing; a missing one is an empty table."""
    path = table_path(data_dir, name)
    if _exists(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return spark.createDataFrame([], SCHEMAS[name])

"""Flatten landed API payloads, workbook cells and landing pages into tables.

JSON is decoded by ``from_json`` with a declared schema (no inference), and
arrays are zipped and exploded by built-in expressions, so payload parsing
stays in the JVM.  Revised responses win by ``fetched_at`` then
``payload_id``, chosen with a pre-aggregating ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.functions.parsing import parse_number, strip

FX_BODY = T.StructType([
    T.StructField("rates", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
])

WEATHER_BODY = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_mean", T.ArrayType(T.DoubleType())),
    ])),
])


def fx_rate_flatten(payloads: DataFrame, currency: str = "INR") -> DataFrame:
    """One rate per business day; the latest response for a day wins."""
    body = F.from_json("body", FX_BODY)
    rows = payloads.select("payload_id", "fetched_at", F.explode(body["rates"]).alias("day", "rates")).select(
        "payload_id", "fetched_at",
        F.try_to_date(F.col("day"), "yyyy-MM-dd").alias("rate_date"),
        F.try_element_at("rates", F.lit(currency)).alias("rate"),
    ).where(F.col("rate_date").isNotNull())
    best = F.max_by(F.struct("rate", "payload_id"), F.struct("fetched_at", "payload_id"))
    return rows.groupBy("rate_date").agg(best.alias("b")).select(
        "rate_date", F.col("b.rate").alias("rate"), F.col("b.payload_id").alias("payload_id"))


def _weather_arrays(payloads: DataFrame) -> DataFrame:
    daily = F.from_json("body", WEATHER_BODY)["daily"]
    return payloads.select(
        "payload_id", "location", "fetched_at",
        daily["time"].alias("time"),
        daily["precipitation_sum"].alias("rain"),
        daily["temperature_2m_mean"].alias("temp"),
    )


def weather_flatten(payloads: DataFrame) -> DataFrame:
    """One row per location and day from the parallel daily arrays.

    Position i of ``time`` pairs with position i of each value array; a
    shorter value array yields nulls.  Later responses win per day.
    """
    arrays = _weather_arrays(payloads)
    zipped = F.transform("time", lambda t, i: F.struct(
        t.alias("day"),
        F.try_element_at("rain", i + 1).alias("rain"),
        F.try_element_at("temp", i + 1).alias("temp"),
    ))
    rows = arrays.select("payload_id", "location", "fetched_at", F.inline(zipped)).select(
        "payload_id", "location", "fetched_at",
        F.try_to_date(F.col("day"), "yyyy-MM-dd").alias("date"), "rain", "temp",
    ).where(F.col("date").isNotNull())
    best = F.max_by(F.struct("rain", "temp"), F.struct("fetched_at", "payload_id"))
    return rows.groupBy("location", "date").agg(best.alias("b")).select(
        "location", "date", F.col("b.rain").alias("rainfall_mm"), F.col("b.temp").alias("temp_c"))


def weather_array_mismatches(payloads: DataFrame) -> DataFrame:
    """Payloads whose value arrays differ in length from their date array; an absent array has length 0."""
    length = lambda name: F.coalesce(F.array_size(name), F.lit(0))
    return _weather_arrays(payloads).select(
        "payload_id", "location",
        length("time").alias("days"), length("rain").alias("rainfall_values"), length("temp").alias("temperature_values"),
    ).where((F.col("rainfall_values") != F.col("days")) | (F.col("temperature_values") != F.col("days")))


def _chosen_sheet_cells(cells: DataFrame, sheet: str) -> DataFrame:
    """Cells of the named sheet per workbook, else of its first sheet."""
    cells = cells.dropDuplicates(["workbook", "sheet", "row_idx", "col_idx"])
    pick = cells.groupBy("workbook").agg(
        F.max(F.col("sheet") == F.lit(sheet)).alias("has_named"),
        F.min_by("sheet", "sheet_pos").alias("first_sheet"),
    ).select("workbook", F.when(F.col("has_named"), F.lit(sheet)).otherwise(F.col("first_sheet")).alias("sheet"))
    return cells.join(pick, ["workbook", "sheet"], "left_semi")


def benchmark_label_cells(cells: DataFrame, sheet: str = "Monthly Prices", label: str = "coconut oil") -> DataFrame:
    """Per workbook, the first cell (row-major) whose text contains ``label``."""
    chosen = _chosen_sheet_cells(cells, sheet)
    hits = chosen.where(F.lower("value").contains(label.lower()))
    first = hits.groupBy("workbook").agg(F.min(F.struct("row_idx", "col_idx")).alias("cell"))
    return first.select("workbook", F.col("cell.row_idx").alias("label_row"), F.col("cell.col_idx").alias("label_col"))


def benchmark_sheet_extract(cells: DataFrame, sheet: str = "Monthly Prices", label: str = "coconut oil") -> DataFrame:
    """Period labels (column 0) paired with the benchmark column below its label."""
    chosen = _chosen_sheet_cells(cells, sheet)
    anchor = benchmark_label_cells(cells, sheet, label)
    below = chosen.join(anchor, "workbook").where(F.col("row_idx") > F.col("label_row"))
    pairs = below.groupBy("workbook", "row_idx").agg(
        F.max(F.when(F.col("col_idx") == 0, F.col("value"))).alias("period"),
        F.max(F.when(F.col("col_idx") == F.col("label_col"), F.col("value"))).alias("value"),
    )
    return pairs.where(F.col("period").isNotNull() & F.col("value").isNotNull()) \
        .select("workbook", "row_idx", "period", "value")


def benchmark_missing_label(cells: DataFrame, sheet: str = "Monthly Prices", label: str = "coconut oil") -> DataFrame:
    """Workbooks in which the label is not found: reported, and they give no rows."""
    anchor = benchmark_label_cells(cells, sheet, label)
    return cells.select("workbook").distinct().join(anchor, "workbook", "left_anti") \
        .withColumn("problem", F.lit(f"no cell contains '{label}'"))


PERIOD = r"^([0-9]{4})M([0-9]{1,2})"


def benchmark_monthly_prices(extracted: DataFrame) -> DataFrame:
    """``yyyyMmm`` labels to month dates; later rows win for a repeated month."""
    p = strip("period")
    year = F.regexp_extract(p, PERIOD, 1)
    month = F.regexp_extract(p, PERIOD, 2)
    rows = extracted.where(p.rlike(PERIOD)).select(
        "workbook", "row_idx",
        year.cast("int").alias("y"), month.cast("int").alias("m"),
        parse_number("value").alias("price_usd_per_mt"),
    ).where((F.col("m") >= 1) & (F.col("m") <= 12))
    rows = rows.withColumn("month", F.make_date("y", "m", F.lit(1)))
    best = F.max_by("price_usd_per_mt", "row_idx")
    return rows.groupBy("workbook", "month").agg(best.alias("price_usd_per_mt"))


#: An attribute of that very name, in any case, whose value ends at the quote that began it.
HREF = r"""(?is)(?<![\w-])href\s*=\s*(["'])(.*?)\1"""
HOST = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)"


def download_link_extract(pages: DataFrame, file_name: str, fallback: str | None = None) -> DataFrame:
    """First ``href`` ending with ``file_name``, made absolute against the page url."""
    hrefs = F.regexp_extract_all("html", F.lit(HREF), 2)
    hit = F.try_element_at(F.filter(hrefs, lambda h: h.endswith(F.lit(file_name))), F.lit(1))
    absolute = (
        F.when(hit.startswith("//"), F.concat(F.lit("https:"), hit))
        .when(hit.startswith("/"), F.concat(F.regexp_extract("url", HOST, 1), hit))
        .otherwise(hit)
    )
    return pages.select("page_id", F.coalesce(absolute, F.lit(fallback).cast("string")).alias("download_url"))

"""Price-history maintenance: parse landed quotes, merge corrections, audit.

Landed quote rows carry ``(batch, seq)``, which orders every landing.  The
history keeps, per key ``(date, market, variety, grade)``, the version with
the greatest ``(batch, seq)``; exact replays therefore change nothing and
re-running a merge over its own output plus the same landings is a no-op.

Scale notes: the merge is one aggregation keyed by the history key.  Spark
sorts rows to find the latest of whole versions, so ``by_market_day`` shuffles
them first; otherwise each task that reads a file would sort all its rows, and again
after the shuffle.  Keys include the date, so no key group can
grow with the data even when one market holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.parsing import clean_market, parse_date, parse_number, strip
from pricecast.session import stored_copy
from pricecast.sources.exports import CSV_FORMAT

KEY = ["date", "market", "variety", "grade"]
MEASURES = ["arrivals", "min_price", "max_price", "modal"]
HISTORY_COLUMNS = [
    "date", "market", "variety", "grade", "district", "arrivals", "min_price",
    "max_price", "modal", "unit", "query_market", "query_month", "query_year",
    "batch", "seq",
]
# Columns compared when deciding whether an incoming row changes its key.
AUDIT_VALUES = ["district", "unit", "query_market", "query_month", "query_year"] + MEASURES


def parse_quotes(quotes: DataFrame, order: tuple[str, ...] = ("batch", "seq")) -> DataFrame:
    """Typed view of landed rows; keeps the raw date and market for rejects, and the columns that ``order`` the landings."""
    return quotes.select(
        *order,
        parse_date("date").alias("date"),
        clean_market("market").alias("market"),
        "variety", "grade", "district",
        *[parse_number(m).alias(m) for m in MEASURES],
        "unit", "query_market", "query_month", "query_year",
        F.col("date").alias("raw_date"),
        F.col("market").alias("raw_market"),
    )


def valid_quotes(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("date").isNotNull() & F.col("market").isNotNull())


def quote_rejects(quotes: DataFrame) -> DataFrame:
    """Landed rows that cannot enter the history, once per ``(batch, seq)``."""
    return rejected(parse_quotes(quotes))


def rejected(parsed: DataFrame) -> DataFrame:
    """``quote_rejects`` of rows that are parsed already."""
    bad = parsed.where(F.col("date").isNull() | F.col("market").isNull())
    return (
        bad.select(
            "batch", "seq",
            F.col("raw_date").alias("date"),
            F.col("raw_market").alias("market"),
            F.when(F.col("date").isNull(), F.lit("bad_date")).otherwise(F.lit("no_market")).alias("reason"),
        )
        .dropDuplicates(["batch", "seq"])
    )


def by_market_day(rows: DataFrame) -> DataFrame:
    """``rows`` shuffled so that those of a history key share a task."""
    return rows.repartition("market", "date")


def latest_per_key(rows: DataFrame, columns: list[str] = HISTORY_COLUMNS) -> DataFrame:
    """Keep, per history key, the row with the greatest ``(batch, seq)``.

    ``rows`` holds typed history columns (parsed landings, stored history
    or both); ``columns`` (key, values, batch and seq) are kept, so a
    caller needing few values lets the scan prune the rest.  Large ``rows``
    should come from ``by_market_day``.
    """
    value_cols = [c for c in columns if c not in KEY]
    latest = F.max_by(F.struct(*value_cols), F.struct("batch", "seq")).alias("v")
    return rows.groupBy(*KEY).agg(latest).select(*KEY, *[F.col(f"v.{c}").alias(c) for c in value_cols]) \
        .select(*columns)


def merge_history(quotes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Current history from landed quotes, optionally on top of a stored history."""
    incoming = valid_quotes(parse_quotes(quotes)).select(*HISTORY_COLUMNS)
    if stored is not None:
        incoming = incoming.unionByName(stored.select(*HISTORY_COLUMNS))
    return latest_per_key(by_market_day(incoming))


def high_water_mark(quotes: DataFrame) -> DataFrame:
    """Latest parseable date per cleaned market."""
    parsed = valid_quotes(parse_quotes(quotes))
    return parsed.groupBy("market").agg(F.max("date").alias("last_date"))


def refresh_plan(markets: DataFrame, marks: DataFrame, as_of: str) -> DataFrame:
    """Months to reload per market, from two months before its mark to ``as_of``.

    A market without history starts at month ``max(1, month(as_of) - 3)`` of
    the as-of year.  A mark after the as-of month gives no rows.
    """
    as_of_c = F.to_date(F.lit(as_of))
    end = F.trunc(as_of_c, "month")
    cold_start = F.make_date(F.year(as_of_c), F.greatest(F.lit(1), F.month(as_of_c) - 3), F.lit(1))
    joined = markets.select("market").join(marks, "market", "left")
    start = F.when(F.col("last_date").isNotNull(),
                   F.add_months(F.trunc("last_date", "month"), -2)).otherwise(cold_start)
    return (
        joined.select("market", start.alias("start"))
        .where(F.col("start") <= end)
        .select("market", F.explode(F.sequence("start", end, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    )


def replayed_landings(quotes: DataFrame) -> DataFrame:
    """Batches that landed some ``(batch, seq)`` more than once."""
    per_seq = quotes.groupBy("batch", "seq").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_seq.groupBy("batch")
        .agg(F.sum("n").alias("rows"), (F.sum("n") - F.count(F.lit(1))).alias("copies"))
        .where(F.col("copies") > 0)
    )


def correction_history(quotes: DataFrame) -> DataFrame:
    """Per key landed more than once: versions and first versus latest modal."""
    rows = valid_quotes(parse_quotes(quotes)).select(*KEY, "batch", "seq", "modal").dropDuplicates(KEY + ["batch", "seq"])
    order = F.struct("batch", "seq")
    agg = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("batch", "modal"), order).alias("first"),
        F.max_by(F.struct("batch", "modal"), order).alias("latest"),
    )
    return agg.where(F.col("versions") >= 2).select(
        *KEY, "versions",
        F.col("first.batch").alias("first_batch"),
        F.col("latest.batch").alias("latest_batch"),
        F.col("first.modal").alias("first_modal"),
        F.col("latest.modal").alias("latest_modal"),
        (~F.col("first.modal").eqNullSafe(F.col("latest.modal"))).alias("changed"),
    )


def classify_changes(quotes: DataFrame) -> DataFrame:
    """Tag every valid landed row (copies included) as added, updated or unchanged.

    Each row is compared with the previous row of its key in ``(batch, seq)``
    order, i.e. with the key's running state just before it landed.
    """
    rows = valid_quotes(parse_quotes(quotes))
    w = Window.partitionBy(*KEY).orderBy("batch", "seq")
    prev = F.lag(F.struct(*AUDIT_VALUES)).over(w)
    cur = F.struct(*AUDIT_VALUES)
    status = (F.when(prev.isNull(), F.lit("added"))
              .when(cur.eqNullSafe(prev), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return rows.select("batch", "seq", *KEY, status.alias("status"))


def change_audit(classified: DataFrame) -> DataFrame:
    return classified.groupBy("batch").agg(
        F.count_if(F.col("status") == "added").alias("added"),
        F.count_if(F.col("status") == "updated").alias("updated"),
        F.count_if(F.col("status") == "unchanged").alias("unchanged"),
    )


def touched_months(classified: DataFrame) -> DataFrame:
    """History month partitions each batch changes (added or updated rows)."""
    return (
        classified.where(F.col("status") != "unchanged")
        .select("batch", F.trunc("date", "month").alias("month_start"))
        .distinct()
    )


EXPORT_COLUMNS = [
    "date", "market", "district", "variety", "grade", "arrivals", "min_price",
    "max_price", "modal", "unit", "query_market", "query_month", "query_year",
]


def history_export(history: DataFrame, partitions: int | None = None) -> DataFrame:
    """History in export column order with a 1-based position.

    Spark string ordering is binary (UTF-8 bytes), which equals code-point
    order.  Rows are range-partitioned on the sort key and stored, so
    each partition holds one contiguous slice; positions are a row number
    within the slice plus the sizes of all earlier slices (one small row per
    partition).  No single task ever sees the whole history.
    """
    order = ["market", "date", "variety", "grade"]
    spark = history.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored_copy(
        history.select(*EXPORT_COLUMNS)
        .repartitionByRange(n, *order)
        .withColumn("slice", F.spark_partition_id()), "export-slices")
    sizes = ranged.groupBy("slice").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "slice",
        (F.sum("n").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).fillna(0, ["offset"])
    within = F.row_number().over(Window.partitionBy("slice").orderBy(*order))
    return (
        ranged.withColumn("within", within)
        .join(F.broadcast(offsets), "slice")
        .select(*EXPORT_COLUMNS, (F.col("offset") + F.col("within")).cast("long").alias("position"))
    )


def write_csv_export(exported: DataFrame, path: str) -> None:
    """Replace the CSV export folder: header row, fixed column order, ISO dates; see ``sources.exports``."""
    exported.orderBy("position").write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def refresh_from_pages(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """``stored`` with the valid rows of report pages merged in by key.

    A page row replaces whatever else has its key, with all its values.  Of
    several, the page fetched last counts, then the greater ``page_id`` and
    ``row_pos``.  These three columns stay with the row, null for rows that no
    page supplied, so a repeated or an older page changes nothing later.
    ``extracted`` has parsed rows with the same columns.
    """
    columns = [c for c in HISTORY_COLUMNS if c not in ("batch", "seq")]
    rows = valid_quotes(extracted).select(*columns, *PAGE_ORDER)
    if set(PAGE_ORDER) <= set(stored.columns):
        rows = rows.unionByName(stored.select(*columns, *PAGE_ORDER))
    else:
        rows = rows.unionByName(stored.select(*columns), allowMissingColumns=True)
    values = [c for c in [*columns, *PAGE_ORDER] if c not in KEY]
    order = F.struct(F.col("page_id").isNotNull(), *PAGE_ORDER)
    return by_market_day(rows).groupBy(*KEY).agg(F.max_by(F.struct(*values), order).alias("row")).select(*KEY, "row.*")


#: What decides between rows of several pages, most important first.
PAGE_ORDER = ("fetched_at", "page_id", "row_pos")


def refresh_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many keys a refresh ``added`` and ``updated``.

    Rows of ``after`` that no page supplied are those of ``before``, so they stay out of the comparison.
    Both tables meet in one aggregation, where null varieties or grades are keys like others.
    """
    state = lambda rows, name: rows.select(*KEY, F.struct(*AUDIT_VALUES).alias(name))
    after = after.where(F.col("page_id").isNotNull())
    both = state(before, "before").unionByName(state(after, "after"), allowMissingColumns=True)
    merged = by_market_day(both).groupBy(*KEY).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    from_page = F.col("after").isNotNull()
    return merged.agg(F.count_if(F.col("before").isNull()).alias("added"),
                      F.count_if(F.col("before").isNotNull() & from_page & ~F.col("before").eqNullSafe(F.col("after"))).alias("updated"))
